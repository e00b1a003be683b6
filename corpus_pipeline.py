"""From raw documents to packed training sequences: one stage after another, each stored.

    run(spark, "/data/tables")

takes the table ``documents`` (and ``labels`` for the trusted texts) through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import mixing, near_duplicates, packing, privacy, quality
from tidewater.llm.sides import join_small
from tidewater.plans.output import materialize
from tidewater.sources.tables import read_table


def keep_trusted_style(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted texts of their language."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return quality.classify(docs, trusted).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates, the first one stored.

    Document ids may be missing, repeated or shared by different texts, so rows get numbers of their own.
    """
    rows = materialize(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "corpus_pipeline", "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    others = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return join_small(rows, others, "_row", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return privacy.redact(docs, privacy.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that small sources weigh more, and shuffle them."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place each piece of each document in sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_trusted_style),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each one's result for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
