"""Consuming a message log for a consumer group from its stored positions.

Start positions are resolved once and stored. Every non-empty micro-batch is processed first and only
then are its end offsets committed, so delivery is at-least-once; both are written per micro-batch,
and a replayed one replaces what it wrote before. Empty micro-batches process and commit nothing. A
commit stores only the positions that it changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import log as ops
from tidewater.plans.output import write_new_table
from tidewater.sources.messages import starting_offsets_json, stream_kafka
from tidewater.streaming.runner import BATCH, run, write_batch, written

STARTS = "topic string, partition int, start_offset long"
ENDS = "topic string, partition int, next_offset long"


def start_positions(
    log: DataFrame, commits: DataFrame, group: str, topics: Iterable[str] | None, reset: str
) -> DataFrame:
    """Start offsets of ``group`` in every partition of the topics (default all)."""
    bounds = ops.log_bounds(log, topics)
    mine = commits.where(F.col("group_id") == group)
    named = log.sparkSession.createDataFrame([(group,)], "group_id string")
    positions = ops.resume_positions(bounds, mine, reset, groups=named)
    return positions.select(*ops.TP, "start_offset")


def decoded_rows(rows: DataFrame) -> DataFrame:
    """The default processing: the messages with key and value decoded as UTF-8."""
    return ops.decode_messages(rows).select("topic", "partition", "offset", "key", "value")


def prepare_consumer(
    spark: SparkSession,
    log_table: DataFrame,
    commits: DataFrame,
    group: str,
    run_dir: str,
    topics: Iterable[str] | None = None,
    reset: str = "largest",
) -> DataFrame:
    """Resolve ``group``'s start positions and store them, once per ``run_dir``; later calls return them
    unchanged. They are one row per log partition in one file, which is there as a whole or not at all."""
    if written(spark, f"{run_dir}/starts", STARTS).isEmpty():
        write_batch(start_positions(log_table, commits, group, topics, reset).coalesce(1), f"{run_dir}/starts", 0)
    return written(spark, f"{run_dir}/starts", STARTS).drop(BATCH)


def committed(spark: SparkSession, run_dir: str, commits: DataFrame, group: str) -> DataFrame:
    """The commit table ``commits`` with the positions that the consumer of ``run_dir`` has reached.

    Positions never move back, even if files bring older offsets after newer ones.
    """
    starts = written(spark, f"{run_dir}/starts", STARTS).select(*ops.TP, F.col("start_offset").alias("next_offset"))
    ends = written(spark, f"{run_dir}/commits", ENDS).select(*ops.TP, "next_offset")
    reached = starts.unionByName(ends).groupBy(*ops.TP).agg(F.max("next_offset").alias("next_offset"))
    return ops.store_positions(commits, group, reached)


def process_and_commit(batch: DataFrame, batch_id: int, starts: DataFrame, run_dir: str, handler: Callable[[DataFrame], DataFrame]) -> None:
    """One micro-batch: keep messages at or past the start, skip if none, process, then commit one past the
    greatest offset of each partition.

    A partition without a stored start is one that appeared later; it is read from its beginning.
    """
    known = batch.join(starts, ops.TP, "left")
    rows = known.where(F.col("offset") >= F.coalesce("start_offset", F.lit(0))).drop("start_offset").persist()
    try:
        if not rows.isEmpty():
            write_batch(handler(rows), f"{run_dir}/output", batch_id)
            write_batch(ops.end_offsets(rows).coalesce(1), f"{run_dir}/commits", batch_id)
    finally:
        rows.unpersist()


def start_consumer(
    spark: SparkSession,
    log_stream: DataFrame,
    log_table: DataFrame,
    commits: DataFrame,
    group: str,
    run_dir: str,
    topics: Iterable[str] | None = None,
    reset: str = "largest",
    handler: Callable[[DataFrame], DataFrame] = decoded_rows,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Consume ``log_stream`` for ``group`` from its stored positions.

    ``log_table`` is the log as a batch table (for the partition bounds); ``log_stream``
    the same log as a stream (a file stream of the log table, or
    :func:`kafka_stream_from`). On a restart with the same ``run_dir`` the stored
    positions and the checkpoint are reused, so nothing is lost or read twice.
    """
    starts = prepare_consumer(spark, log_table, commits, group, run_dir, topics, reset)
    stream = ops.only_topics(log_stream, topics)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: process_and_commit(batch, batch_id, starts, run_dir, handler))
    return run(writer, f"{run_dir}/checkpoint", trigger)


def kafka_stream_from(spark: SparkSession, bootstrap_servers: str, partitions: Mapping[str, int], run_dir: str) -> DataFrame:
    """The Kafka stream for a consumer whose start positions are stored in ``run_dir`` by
    :func:`prepare_consumer`, starting each partition at its position so older messages
    are not fetched at all. ``partitions`` names the topics with their numbers of partitions. Pass it to :func:`start_consumer` as ``log_stream``; the
    checkpoint governs restarts after that."""
    starts = written(spark, f"{run_dir}/starts", STARTS)
    return stream_kafka(spark, bootstrap_servers, list(partitions), starting=starting_offsets_json(starts, partitions))


def consumed(spark: SparkSession, run_dir: str, schema) -> DataFrame:
    """Everything processed so far."""
    return written(spark, f"{run_dir}/output", schema).drop(BATCH)


ROUNDS_PER_BLOCK = 256


def drain_backlog(
    spark: SparkSession,
    log: DataFrame,
    commits: DataFrame,
    group: str,
    run_dir: str,
    m: int = 1000,
    handler: Callable[[DataFrame], DataFrame] = decoded_rows,
) -> DataFrame:
    """Read ``group``'s backlog in rounds of at most ``m`` offsets per partition,
    committing each round's end offsets after processing it, and return the rounds.

    The rounds start from the group's positions resolved with reset ``smallest``. They are planned
    before the first one: the rounds table, and the backlog itself, every unread message tagged with its
    round and written in folders of ``ROUNDS_PER_BLOCK`` rounds. Each round then reads only its folder and
    stores only the positions that it moves, so the log is scanned once however many rounds there are. A
    rerun with the same ``run_dir`` resumes after the last committed round.
    """
    starts = prepare_consumer(spark, log, commits, group, run_dir, reset="smallest")
    last = written(spark, f"{run_dir}/commits", ENDS).agg(F.max(BATCH)).first()[0]
    if last is None:
        write_new_table(ops.drain_rounds(log, starts, m), f"{run_dir}/rounds")
        m_lit = F.lit(int(m)).cast("bigint")
        unread = log.join(starts, ops.TP, "inner").where(F.col("offset") >= F.col("start_offset"))
        tagged = unread.withColumn(
            "round", F.floor((F.col("offset") - F.col("start_offset")) / m_lit).cast("int")
        ).withColumn("block", F.floor(F.col("round") / F.lit(ROUNDS_PER_BLOCK)).cast("int"))
        write_new_table(tagged.drop("start_offset"), f"{run_dir}/backlog", partition_by=["block"])
    rounds = spark.read.parquet(f"{run_dir}/rounds")
    backlog = spark.read.parquet(f"{run_dir}/backlog")
    end = rounds.agg(F.max("round")).first()[0]
    for r in range(0 if last is None else last + 1, (end if end is not None else -1) + 1):
        messages = backlog.where((F.col("block") == r // ROUNDS_PER_BLOCK) & (F.col("round") == r)).drop("block", "round")
        write_batch(handler(messages), f"{run_dir}/output", r)
        ends = rounds.where(F.col("round") == r).select(*ops.TP, F.col("until_offset").alias("next_offset"))
        write_batch(ends.coalesce(1), f"{run_dir}/commits", r)
    return rounds
