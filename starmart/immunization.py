"""The vaccination-records star: staging fills, five dimensions and the fact.

Column names of the feed are the source system's own, including the
misspelt ``estalecimento_nofantasia``.
"""

from __future__ import annotations

from starmart.spec import ForeignKey, StarSpec, TableSpec

# Null fills applied to staging: the category code becomes the text '0',
# seven descriptive columns become 'N/A'.
FILLS = {
    "vacina_categoria_codigo": "0",
    "vacina_categoria_nome": "N/A",
    "vacina_grupoatendimento_nome": "N/A",
    "paciente_enumsexobiologico": "N/A",
    "paciente_endereco_nmmunicipio": "N/A",
    "paciente_endereco_nmpais": "N/A",
    "paciente_endereco_uf": "N/A",
    "estalecimento_nofantasia": "N/A",
}

PATIENT_ID = "paciente_id"

VACCINES = TableSpec(
    "vaccines",
    (("id", "vacina_codigo"), ("name", "vacina_nome"), ("supplier", "vacina_fabricante_nome")),
    order_by=("supplier",),
)
HEALTH_INSTITUTION = TableSpec(
    "health_institution",
    (
        ("id", "estabelecimento_valor"),
        ("name", "estalecimento_nofantasia"),
        ("organization", "estabelecimento_razaosocial"),
        ("state", "estabelecimento_uf"),
        ("city", "estabelecimento_municipio_nome"),
    ),
    order_by=("name",),
)
CATEGORY = TableSpec(
    "category",
    (("id", "vacina_categoria_codigo"), ("name", "vacina_categoria_nome")),
    order_by=("name",),
)
POPULATION_GROUP = TableSpec(
    "population_group",
    (("id", "vacina_grupoatendimento_codigo"), ("name", "vacina_grupoatendimento_nome")),
    order_by=("name",),
)
PATIENT = TableSpec(
    "patient",
    (
        ("id", "paciente_id"),
        ("age", "paciente_idade"),
        ("birthdate", "paciente_datanascimento"),
        ("gender", "paciente_enumsexobiologico"),
        ("country", "paciente_endereco_nmpais"),
        ("state", "paciente_endereco_uf"),
        ("city", "paciente_endereco_nmmunicipio"),
    ),
    required=PATIENT_ID,
    order_by=("id",),
)
IMMUNIZATION = TableSpec(
    "immunization",
    (
        ("patient_id", "paciente_id"),
        ("health_institution_id", "estabelecimento_valor"),
        ("category_id", "vacina_categoria_codigo"),
        ("population_group_id", "vacina_grupoatendimento_codigo"),
        ("vaccines_id", "vacina_codigo"),
        ("vaccines_dose", "vacina_descricao_dose"),
        ("jab_date", "vacina_dataaplicacao"),
    ),
    required=PATIENT_ID,
    order_by=("jab_date",),
    key=None,
)

STAR = StarSpec(
    fills=FILLS,
    dimensions=(VACCINES, HEALTH_INSTITUTION, CATEGORY, POPULATION_GROUP, PATIENT),
    fact=IMMUNIZATION,
    foreign_keys=(
        ForeignKey("patient_id", "patient"),
        ForeignKey("health_institution_id", "health_institution"),
        ForeignKey("category_id", "category"),
        ForeignKey("population_group_id", "population_group"),
        ForeignKey("vaccines_id", "vaccines"),
    ),
    # A null here stops the load on any row.
    always_fatal=(
        "estabelecimento_valor",
        "estabelecimento_razaosocial",
        "estabelecimento_uf",
        "estabelecimento_municipio_nome",
        "vacina_grupoatendimento_codigo",
        "vacina_fabricante_nome",
        "vacina_codigo",
        "vacina_nome",
    ),
    # A null here stops the load only on rows that carry a patient id.
    fatal_with_required=(
        "paciente_idade",
        "paciente_datanascimento",
        "vacina_dataaplicacao",
        "vacina_descricao_dose",
    ),
)

# Feed columns that are not part of the allowlist but travel with each record.
RECORD_ID = "documento_id"
BATCH = "lote"
RECEIVED_AT = "recebido_em"

# Canonical dose labels, as the feed writes them once trimmed and NFC-normalised.
FIRST_DOSE = "1ª Dose"
SECOND_DOSE = "2ª Dose"
SINGLE_DOSE = "Dose Única"
BOOSTERS = ("Reforço", "2º Reforço")

# The allowlisted feed columns in the source system's own order; published
# tables list them in this order whatever the order of the manifest rows.
SOURCE_ORDER = (
    "paciente_id",
    "paciente_idade",
    "paciente_datanascimento",
    "paciente_enumsexobiologico",
    "paciente_endereco_nmpais",
    "paciente_endereco_uf",
    "paciente_endereco_nmmunicipio",
    "estabelecimento_valor",
    "estabelecimento_razaosocial",
    "estalecimento_nofantasia",
    "estabelecimento_uf",
    "estabelecimento_municipio_nome",
    "vacina_categoria_codigo",
    "vacina_categoria_nome",
    "vacina_grupoatendimento_codigo",
    "vacina_grupoatendimento_nome",
    "vacina_fabricante_nome",
    "vacina_codigo",
    "vacina_nome",
    "vacina_dataaplicacao",
    "vacina_descricao_dose",
)


def in_source_order(names: list[str]) -> list[str]:
    """``names`` in source order; names the source order lacks keep their order at the end."""
    rank = {c: i for i, c in enumerate(SOURCE_ORDER)}
    return sorted(names, key=lambda c: (rank.get(c, len(rank)), names.index(c)))
