"""Landed search responses: JSON bodies whose ``hits.hits`` hold records.

Bodies are parsed with one fixed schema, never an inferred one, so every
run yields the same columns and a body without hits yields no rows. Scalar
payload fields are read as text and converted here: counts accept JSON
integers and strings of decimal digits; anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_FIELDS = ["leitosClinicos", "leitosUti", "ocupadosClinicos", "ocupadosUti", "altas", "obitos"]
TEXT_FIELDS = ["estadoSigla", "municipio", "cnes", "nomeEstabelecimento"]
ORIGIN = T.StructType([T.StructField("sistema", T.StringType()), T.StructField("versao", T.StringType())])

SOURCE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TEXT_FIELDS + COUNT_FIELDS + ["notificadoEm", "excluido"]]
    + [T.StructField("origem", ORIGIN)]
)
HIT_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_source", SOURCE_SCHEMA)])
#: Spark's reader also takes single quotes and NaN, which are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAYLOAD = [
    "estadoSigla", "municipio", "cnes", "nomeEstabelecimento", *COUNT_FIELDS, "notificadoEm", "excluido", "origem",
]
HIT_COLUMNS = ["resposta_id", "hit_id", *PAYLOAD]


def is_json(body: Column) -> Column:
    """Whether the text is exactly one JSON value. Repeated keys are allowed; text after the value is not."""
    inside = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string, _corrupt_record string", STRICT)
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(inside["_corrupt_record"].isNull() & (F.size(alone) == 1), F.lit(False)) & body.isNotNull()


def elements(body: Column) -> Column:
    """The elements of ``hits.hits`` as JSON texts, null where there is no such array.

    Elements are kept as text, so one that is not an object does not spoil the others.
    """
    return F.from_json(body, "hits struct<hits: array<string>>", STRICT)["hits"]["hits"]


def parsed(responses: DataFrame, body: str = "corpo") -> DataFrame:
    """Responses with ``hits``, the elements of the hits array, ``error``, whether there is a field of that name, and ``valid``.

    ``valid`` tells whether the body is one JSON value. A body whose
    ``hits.hits`` is missing or not an array has null hits.
    """
    return responses.select(
        "*",
        is_json(F.col(body)).alias("valid"),
        elements(F.col(body)).alias("hits"),
        F.coalesce(F.array_contains(F.json_object_keys(F.col(body)), "error"), F.lit(False)).alias("error"),
    )


def to_count(c: Column) -> Column:
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def to_flag(c: Column) -> Column:
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def hits(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per returned hit with its typed payload.

    Unparsable bodies, bodies without ``hits.hits`` and empty arrays give no
    rows. A hit without ``_source``, or an element that is no object, has null
    payload and ``has_source`` false.
    """
    keep = keep or []
    p = responses.where(is_json(F.col("corpo")))
    h = p.select("resposta_id", *keep, F.explode(elements(F.col("corpo"))).alias("h"))
    h = h.withColumn("h", F.from_json("h", HIT_SCHEMA, STRICT))
    s = F.col("h._source")
    return h.select(
        "resposta_id",
        *keep,
        F.col("h._id").alias("hit_id"),
        s.isNotNull().alias("has_source"),
        *[s[f].alias(f) for f in TEXT_FIELDS],
        *[to_count(s[f]).alias(f) for f in COUNT_FIELDS],
        s["notificadoEm"].alias("notificadoEm"),
        to_flag(s["excluido"]).alias("excluido"),
        s["origem"].alias("origem"),
    )


def flatten_payload(responses: DataFrame, payload: T.StructType, body: str = "corpo",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per ``hits.hits`` element with the ``_source`` fields of ``payload`` as columns.

    The payload schema is given, never inferred, so a body without hits
    yields no rows and no error, and every run has the same columns.
    """
    keep = keep or []
    hit = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_source", payload)])
    valid = responses.where(is_json(F.col(body)))
    h = valid.select(*keep, F.explode(elements(F.col(body))).alias("__h")).withColumn("__h", F.from_json("__h", hit, STRICT))
    return h.select(*keep, F.col("__h._id").alias("_id"), *[F.col(f"__h._source.{f.name}").alias(f.name)
                                                            for f in payload.fields])


def flatten(responses: DataFrame) -> DataFrame:
    return hits(responses).select(*HIT_COLUMNS)


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses without usable hits and why: unparsable, error or no_hits.

    Copies of a landed row count once. An empty hits array is not quarantined.
    """
    p = parsed(responses)
    reason = (
        F.when(~F.col("valid"), "unparsable")
        .when(F.col("error") | (F.col("status_http") != 200), "error")
        .when(F.col("hits").isNull(), "no_hits")
    )
    return p.select("resposta_id", "status_http", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()
