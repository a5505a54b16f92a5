"""Turn raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its result is written as Parquet and read
again as the next stage's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.ngram_join import keep_one_per_group
from starmart.llm.packing import pack, word_tokenizer_path
from starmart.llm.pseudonyms import with_pseudonyms
from starmart.llm.sentence_spans import without_repeated_passages
from starmart.llm.toxicity import learn, without_toxic
from starmart.session import run_path
from starmart.sources.parquet import stage
from starmart.sources.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, if they have it, brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds free of insults."""
    return without_toxic(docs, learn(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return keep_one_per_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; passages that occurred in an earlier one are cut out."""
    return _counted(without_repeated_passages(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; personal numbers, dates and addresses have pseudonyms."""
    return _counted(with_pseudonyms(docs, spark.conf.get("starmart.pseudonym.key", "starmart")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, by training sequence."""
    return pack(docs, word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), run_path(spark, f"corpus_{name}"))
    return docs
