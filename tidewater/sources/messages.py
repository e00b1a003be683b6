"""Publishing to and reading from a message log: a Kafka topic, or a Parquet log table with
the same columns (``topic, partition, offset, key, value, timestamp``).

The Kafka paths need the Spark Kafka connector on the classpath and a reachable broker;
the table paths need neither.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.output import materialize
from tidewater.sources.tables import is_missing

LOG_COLUMNS = ["topic", "partition", "offset", "key", "value"]
# Stated, because a topic named 007 would be read back from its folder's name as a number.
TABLE_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def keyless_messages(lines: DataFrame, topic: str, value: Column | str = "value") -> DataFrame:
    """One keyless message per row: ``topic, key (null), value`` (the UTF-8 bytes of the text)."""
    text = F.col(value) if isinstance(value, str) else value
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode(text, "UTF-8").alias("value"))


def assign_offsets(messages: DataFrame, partitions: int, base: DataFrame | None = None) -> DataFrame:
    """Spread the messages of one topic evenly over ``partitions`` log partitions and number them.

    Every task deals its rows to the log partitions in turn, so a row's place in its task tells its
    log partition and its number there; counts per task tell where each task's numbers begin. So
    any number of tasks fills a log partition, and messages are not shuffled. They are stored with
    their places first, so that a task that runs again gives them the same numbers. ``base``
    (``topic, partition, latest_offset``) shifts the offsets of partitions that already
    hold messages so that they continue after them.
    """
    spark = messages.sparkSession
    # The id holds the task's number above 33 bits of the row's.
    placed = materialize(spark, messages.withColumn("_place", F.monotonically_increasing_id()), "publish", "messages")
    placed = placed.withColumns({"_task": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))})
    placed = placed.withColumn("partition", F.pmod(F.col("_task") + F.col("_row"), F.lit(int(partitions))).cast("int"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("partition", "_task").agg(F.count("*").alias("_n"))
    begins = counts.select("partition", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"))
    begins = materialize(spark, begins, "publish", "begins")  # its size is known then, and the planner can send it to every task
    offset = F.col("_begin") + F.floor(F.col("_row") / int(partitions))
    numbered = placed.join(begins, ["partition", "_task"])
    if base is not None:
        numbered = numbered.join(base.select("topic", "partition", "latest_offset"), ["topic", "partition"], "left")
        offset = offset + F.coalesce("latest_offset", F.lit(0))
    return numbered.select("topic", "partition", offset.cast("bigint").alias("offset"), "key", "value")


def publish_to_table(
    spark: SparkSession, lines: DataFrame, topic: str, log_dir: str, partitions: int = 8, value: str = "value"
) -> DataFrame:
    """Append every line as a keyless message of ``topic`` to the log table at
    ``log_dir`` (partitioned by topic) and return the appended rows."""
    ends = "topic string, partition int, latest_offset bigint"
    try:
        existing = spark.read.schema(TABLE_SCHEMA).parquet(log_dir).where(F.col("topic") == topic)
        # One row per log partition, taken before the append changes the table.
        base = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("latest_offset")).collect()
    except AnalysisException as err:
        if not is_missing(err):
            raise
        base = []
    base = spark.createDataFrame(base, ends)
    rows = assign_offsets(keyless_messages(lines, topic, value), partitions, base)
    stamped = rows.withColumn("timestamp", F.current_timestamp())
    stamped.write.mode("append").partitionBy("topic").parquet(log_dir)
    written = spark.read.schema(TABLE_SCHEMA).parquet(log_dir).where(F.col("topic") == topic).join(base, ["topic", "partition"], "left")
    return written.where(F.col("offset") >= F.coalesce("latest_offset", F.lit(0))).drop("latest_offset")


def publish_to_kafka(lines: DataFrame, topic: str, bootstrap_servers: str, value: str = "value", **options: str) -> None:
    """Send every line as a keyless message of ``topic`` to Kafka (offsets are assigned by
    the brokers)."""
    writer = keyless_messages(lines, topic, value).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for key, val in options.items():
        writer = writer.option(key, val)
    writer.save()


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting: str | None = None, **options: str) -> DataFrame:
    """A batch read of Kafka topics with Spark's Kafka columns; ``starting`` is a JSON map
    of start offsets per topic and partition (see :func:`starting_offsets_json`)."""
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", ",".join(topics))
    if starting:
        reader = reader.option("startingOffsets", starting)
    for key, val in options.items():
        reader = reader.option(key, val)
    return reader.load()


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], starting: str | None = None, **options: str) -> DataFrame:
    """A streaming read of Kafka topics; ``starting`` applies only to a new checkpoint."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", ",".join(topics))
    if starting:
        reader = reader.option("startingOffsets", starting)
    for key, val in options.items():
        reader = reader.option(key, val)
    return reader.load()


#: Kafka's number for the earliest offset of a partition.
EARLIEST = -2


def starting_offsets_json(positions: DataFrame, partitions: Mapping[str, int] | None = None) -> str:
    """Kafka's ``startingOffsets`` JSON from ``topic, partition, start_offset``.

    Kafka wants every partition of the subscribed topics in it. ``partitions`` names each topic's
    number of partitions; those without a position, such as empty ones, start at their earliest offset.

    This is the one place where positions go to the driver: one small number per log
    partition, which the connector needs as an option string.
    """
    starts = {topic: {str(i): EARLIEST for i in range(n)} for topic, n in (partitions or {}).items()}
    for row in positions.select("topic", "partition", "start_offset").collect():
        starts.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(starts, sort_keys=True)
