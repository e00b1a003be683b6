"""The message log as a stream: retry-copy removal, per-minute counts and an archive.

* Retry copies: messages are stored as they arrive, and each is judged against the one before it
  in its partition when the result is read, so the order of arrival doesn't matter.
* Minute counts: counts per topic, minute and key are stored as they come and added up when read,
  so a late message still counts in its window however late it is.
* Archive: the file sink, partitioned by topic and UTC day of message time; its commit
  log makes every message appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.functions import epoch_bucket
from tidewater.operators import log as log_ops
from tidewater.streaming.runner import append, combined, run


def start_dedup(log: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store a streaming DataFrame of log rows for :func:`deduplicated`.

    Messages may arrive in any order. The file sink's commit log makes each count once.
    """
    return append(log, f"{out_dir}/messages", checkpoint, trigger)


def deduplicated(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Every message that arrived so far, without retry copies."""
    return log_ops.without_retry_copies(spark.read.schema(schema).parquet(f"{out_dir}/messages"))


KEY_COUNTS = "topic string, window_start timestamp, key binary, n long"


def start_minute_counts(
    log: DataFrame, out_dir: str, checkpoint: str, seconds: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Run per-topic, per-window message counts by key over a streaming DataFrame of log rows.

    Messages count however late they are, so no window ever becomes final. What is stored are counts
    that add up, per topic, window and key (keyless messages under a null key).
    """
    one = log.select("topic", epoch_bucket("timestamp", seconds).alias("window_start"), "key", F.lit(1).cast("long").alias("n"))
    return append(combined(one, ["topic", "window_start", "key"], {"n": "sum"}), out_dir, checkpoint, trigger)


def minute_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages and distinct non-null keys per topic and window, as of the last micro-batch."""
    per_key = spark.read.schema(KEY_COUNTS).parquet(out_dir).groupBy("topic", "window_start", "key").agg(F.sum("n").alias("n"))
    return per_key.groupBy("topic", "window_start").agg(
        F.sum("n").alias("messages"),
        F.count("key").alias("keys"),
    )


ARCHIVE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "day"]
# Stated, because a topic named 007 would be read back from its folder's name as a number.
ARCHIVE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, day date"


def start_archive(log: DataFrame, archive_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the log stream to a Parquet folder table partitioned by topic and UTC day."""
    writer = (
        log_ops.with_day(log)
        .select(*ARCHIVE_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("topic", "day")
        .option("path", archive_dir)
    )
    return run(writer, checkpoint, trigger)


def archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived messages; only files committed by the sink are read."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir).select(*ARCHIVE_COLUMNS)
