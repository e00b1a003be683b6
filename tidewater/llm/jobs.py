"""Corpus jobs: each reads a folder of Parquet tables and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import centroids, mixing, near_duplicates, near_vectors, packing, phrases, privacy, quality, repetition, secrets, sharding, token_files, toxicity
from tidewater.sources.tables import read_table


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus remixed so that small sources weigh more, each document with its copies, shuffled."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as shards of at most 32 MB of text; the shard and size of each document."""
    return sharding.write_shards(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "n_bytes", "shard")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 1024 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def token_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as files of token ids, and what the files hold of each document."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"))
    return token_files.read_documents(files)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    return repetition.repetition(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others measure it."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.fit(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted texts, and whether it is kept."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    judged = quality.classify(read_table(spark, tables_dir, "documents"), trusted)
    return judged.select("doc_id", "lang", "perplexity", "most", "kept")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    return _span_report(privacy.find_personal_data(docs, privacy.fit(docs)), privacy.KINDS)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those in known formats, and all spans."""
    return _span_report(secrets.find_secrets(read_table(spark, tables_dir, "documents")), secrets.KINDS[:3])


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the spans in strict formats, and all spans as text."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    strict = F.transform("strict", lambda x: x["kind"])
    counts = [(F.size(strict) - F.size(F.array_remove(strict, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, size=3)


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one of each group to keep."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped around 16 centroids after three rounds, with how tight each group is."""
    return centroids.cluster(read_table(spark, tables_dir, "embeddings"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.phrases(read_table(spark, tables_dir, "documents"))
