"""Applying streams of writes, row mutations and messages to the key-value, hash and cell tables.

What arrives is appended to a log of changes. Which of several writes to a key wins doesn't depend on
their order, so the tables at any point are the base tables merged with that log, whatever the
micro-batches were. A write that arrives twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import cells as cell_ops
from tidewater.operators import keyed
from tidewater.streaming.runner import append, combined

WRITES = "cmd string, key string, field string, value string, seq long"
CELLS = "row_key binary, family binary, qualifier binary, version long, value binary"


def start_store_writes(writes: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take in a streaming DataFrame of ``store_writes`` rows."""
    return append(writes.select("cmd", "key", "field", "value", "seq"), out_dir, checkpoint, trigger)


def current_stores(spark: SparkSession, out_dir: str, kv: DataFrame, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both stores: the base tables with every write so far."""
    return keyed.apply_write_log(kv, hashes, spark.read.schema(WRITES).parquet(out_dir))


def start_cell_puts(mutations: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take in a streaming DataFrame of ``cell_mutations`` rows."""
    return append(cell_ops.mutation_cells(mutations), out_dir, checkpoint, trigger)


def start_message_cells(log: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take in a streaming DataFrame of log rows, each message as a cell version of its key's row."""
    return append(cell_ops.message_cells(log), out_dir, checkpoint, trigger)


def current_cells(spark: SparkSession, out_dir: str, store: DataFrame) -> DataFrame:
    """The cell table: the base table with every cell so far."""
    return cell_ops.put_cells(store, spark.read.schema(CELLS).parquet(out_dir))


def start_message_counts(log: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the messages of each key in a streaming DataFrame of log rows, with the newest time in milliseconds.

    Counts are added up within each batch of rows before they are stored, so a hot key leaves few of them.
    """
    millis = F.floor(F.unix_micros("timestamp") / F.lit(1000))
    keyed_rows = log.where(F.col("key").isNotNull()).select(F.col("key").alias("row_key"), F.lit(1).cast("bigint").alias("n"), millis.alias("at"))
    return append(combined(keyed_rows, ["row_key"], {"n": "sum", "at": "max"}), out_dir, checkpoint, trigger)


def message_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``row_key, n, at``: the messages of each key so far and the newest one's time."""
    return spark.read.schema("row_key binary, n long, at long").parquet(out_dir).groupBy("row_key").agg(F.sum("n").alias("n"), F.max("at").alias("at"))
