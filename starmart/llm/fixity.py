"""Locate damaged records in copies of a web archive without comparing all of their content.

Each copy of an archive file gets a hash tree. Leaves are its records; above them stand ranges
of byte offsets, each hashing what it holds in order, up to one root per file. Where the
roots of two copies agree, the files are equal. Where they differ, only the ranges that differ are
followed down, to the records that are damaged, missing or extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import run_path
from starmart.sources.parquet import stage

#: A range of the lowest level spans 2^16 bytes, and one of each level above 256 times as many.
LOWEST, FAN = 16, 8
LEVELS = 4


def warc_records(pages: DataFrame, per_file: int = 1000) -> DataFrame:
    """Web pages as WARC records in files: file, offset, length and content.

    ``pages`` has page_id, url and html. A file holds the pages whose ids have the same quotient by ``per_file``,
    by id; null text counts as empty, and pages without an id are dealt to files by their content's hash.
    """
    body = F.coalesce("html", F.lit(""))
    url = F.coalesce("url", F.lit(""))
    page = F.coalesce(F.col("page_id").cast("long"), F.xxhash64("url", "html"))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Record-ID: <urn:page:"), page,
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    rows = pages.select(F.floor(page / per_file).alias("file"), page.alias("page"), F.concat(head, body, F.lit("\r\n\r\n")).alias("content"))
    rows = rows.withColumn("length", F.octet_length("content").cast("long"))
    before = Window.partitionBy("file").orderBy("page", F.xxhash64("content"), "length").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")).alias("offset"), "length", "content")


def _digest(rows: Column) -> Column:
    """Hash of the sorted (place, hash) pairs that a range holds."""
    return F.sha2(F.array_join(F.transform(F.sort_array(rows), lambda r: F.concat_ws(":", r.place, r.hash)), ","), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """(file, place, hash) of every node by level; level 0 holds the records, by offset, and the last level the roots.

    Equal rows at one offset count once. A range of the lowest level holds at most 65,536 offsets.
    """
    leaf = F.sha2(F.concat_ws(":", "length", F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256)), 256)
    keep = lambda df: stage(df, run_path(records.sparkSession, "fixity_tree"))
    tree = [keep(records.select("file", F.col("offset").alias("place"), leaf.alias("hash")).distinct())]
    for n in range(1, LEVELS + 1):
        up = F.lit(0).cast("long") if n == LEVELS else F.shiftright("place", LOWEST if n == 1 else FAN)
        nodes = tree[-1].groupBy("file", up.alias("up")).agg(_digest(F.collect_list(F.struct("place", "hash"))).alias("hash"))
        tree.append(keep(nodes.select("file", F.col("up").alias("place"), "hash")))
    return tree


def fixity_audit(copy: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two copies of an archive differ: file, offset, fault, hash and other_hash.

    Both have file, offset, length and content. ``fault`` is damaged where both have a record at
    the offset, missing where only ``copy`` has one, and extra where only ``other`` has one. Rows without file or offset
    are not compared. Equal copies, and empty ones, give no rows. Where a copy repeats
    an offset with different content, each pair of different hashes is reported.
    """
    spark = copy.sparkSession
    known = lambda df: df.where("file is not null and offset is not null")
    a, b = (hash_tree(known(df)) for df in (copy, other))
    differ = None
    for n in range(LEVELS, -1, -1):
        left, right = (t[n].select("file", "place", F.col("hash").alias(name))
                       for t, name in ((a, "hash"), (b, "other_hash")))
        if differ is not None:
            up = F.lit(0).cast("long") if n == LEVELS - 1 else F.shiftright("place", LOWEST if n == 0 else FAN)
            left, right = (x.withColumn("up", up).join(differ, ["file", "up"], "left_semi").drop("up") for x in (left, right))
        pairs = left.join(right, ["file", "place"], "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))
        if n:
            differ = stage(pairs.select("file", F.col("place").alias("up")).distinct(), run_path(spark, "fixity_differences"))
    fault = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("damaged")
    return pairs.select("file", F.col("place").alias("offset"), fault.alias("fault"), "hash", "other_hash")
