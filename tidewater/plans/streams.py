"""Streaming jobs over a folder of tables.

Each job reads its input table as a file stream, runs it until the input available now
is used up (in micro-batches, with a checkpoint in a fresh run folder under
``spark.checkpoint.dir``) and returns the stream's result as a DataFrame. Run with the
same folders and another trigger, the same functions in ``tidewater.streaming`` keep a
stream running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import cells, keyed
from tidewater.plans.log import COMMIT_WRITES_APPLY_SQL, first_group
from tidewater.plans.output import write_new_table
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import consume, log as log_streams, partitions, purchases as purchase_streams
from tidewater.streaming import stores as store_streams, tokens as token_streams

# Input files per micro-batch when a table is stored as many files: bounds the work (and
# the per-partition state updates) of one micro-batch.
FILES_PER_BATCH = 100


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return stream_table(spark, tables_dir, name, maxFilesPerTrigger=str(int(files_per_batch)))


def purchase_stream_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second arrival batch of the feed, read as a stream: purchases, distinct
    users, revenue and top product."""
    run = new_run_dir(spark, "purchase_stream_summary")
    lines = _stream(spark, tables_dir, "purchase_lines")
    purchase_streams.start_quarantine(lines, f"{run}/quarantine", f"{run}/quarantine_checkpoint")
    purchase_streams.start_summaries(lines, f"{run}/out", f"{run}/checkpoint")
    return purchase_streams.batch_summaries(spark, f"{run}/out")


def purchase_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running purchases, distinct users and revenue after each 10-second batch of the
    feed, read as a stream."""
    run = new_run_dir(spark, "purchase_running_totals")
    purchase_streams.start_totals(_stream(spark, tables_dir, "purchase_lines"), f"{run}/out", f"{run}/checkpoint")
    return purchase_streams.running_totals(spark, f"{run}/out")


def token_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts kept up to date while text lines arrive as a stream."""
    run = new_run_dir(spark, "token_count_stream")
    token_streams.start_token_counts(_stream(spark, tables_dir, "text_lines"), f"{run}/out", f"{run}/checkpoint")
    return token_streams.current_counts(spark, f"{run}/out")


def store_writes_stream_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores after the write log arrives as a stream, written as a new table."""
    run = new_run_dir(spark, "store_writes_stream_apply")
    store_streams.start_store_writes(_stream(spark, tables_dir, "store_writes"), f"{run}/out", f"{run}/checkpoint")
    kv, hashes = store_streams.current_stores(
        spark, f"{run}/out", read_table(spark, tables_dir, "kv_entries"), read_table(spark, tables_dir, "hash_fields")
    )
    write_new_table(keyed.both_stores(kv, hashes), f"{run}/stores", partition_by=["store"])
    return spark.read.parquet(f"{run}/stores").select("store", "key", "field", "value")


def cell_stream_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after row mutations arrive as a stream, written as a new table."""
    run = new_run_dir(spark, "cell_stream_put")
    store_streams.start_cell_puts(_stream(spark, tables_dir, "cell_mutations"), f"{run}/out", f"{run}/checkpoint")
    write_new_table(store_streams.current_cells(spark, f"{run}/out", read_table(spark, tables_dir, "cell_store")), f"{run}/cells")
    return spark.read.parquet(f"{run}/cells")


def log_history_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after the message log arrives as a stream, each message a cell version of its key's row."""
    run = new_run_dir(spark, "log_history_to_cells")
    store_streams.start_message_cells(_stream(spark, tables_dir, "message_log"), f"{run}/out", f"{run}/checkpoint")
    write_new_table(store_streams.current_cells(spark, f"{run}/out", read_table(spark, tables_dir, "cell_store")), f"{run}/cells")
    return spark.read.parquet(f"{run}/cells")


def message_counter_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's message counter after the log arrives as a stream; the cell table with them is written too."""
    run = new_run_dir(spark, "message_counter_cells")
    store_streams.start_message_counts(_stream(spark, tables_dir, "message_log"), f"{run}/out", f"{run}/checkpoint")
    store = read_table(spark, tables_dir, "cell_store")
    write_new_table(cells.raised_counters(store, store_streams.message_counts(spark, f"{run}/out")), f"{run}/counters")
    counters = spark.read.parquet(f"{run}/counters")
    write_new_table(cells.put_cells(store, cells.counter_cells(counters)), f"{run}/cells")
    return counters.select("row_key", "counter")


def dedup_retried_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log streamed onward without producer-retry copies."""
    run = new_run_dir(spark, "dedup_retried_messages")
    log = _stream(spark, tables_dir, "message_log")
    log_streams.start_dedup(log, f"{run}/out", f"{run}/checkpoint")
    return log_streams.deduplicated(spark, f"{run}/out", log.schema)


def late_message_stream(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages stamped more than the threshold before earlier ones of their partition, as the log streams in."""
    run = new_run_dir(spark, "late_message_stream")
    partitions.start_late_messages(_stream(spark, tables_dir, "message_log"), f"{run}/out", f"{run}/checkpoint", threshold_seconds)
    return partitions.late_messages(spark, f"{run}/out")


def consumer_lag_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag and unread messages of each group, updated as messages and commits stream in."""
    run = new_run_dir(spark, "consumer_lag_stream")
    partitions.start_lag_report(
        _stream(spark, tables_dir, "message_log"), _stream(spark, tables_dir, "commit_writes"),
        read_table(spark, tables_dir, "group_commits"), f"{run}/out", f"{run}/checkpoint",
    )
    return partitions.lag_report(spark, f"{run}/out")


def topic_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct keys per topic and minute, updated as the log streams in."""
    run = new_run_dir(spark, "topic_minute_counts")
    log_streams.start_minute_counts(_stream(spark, tables_dir, "message_log"), f"{run}/out", f"{run}/checkpoint")
    return log_streams.minute_counts(spark, f"{run}/out")


def log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message stream archived by topic and UTC day."""
    run = new_run_dir(spark, "log_archive")
    log_streams.start_archive(_stream(spark, tables_dir, "message_log"), f"{run}/archive", f"{run}/checkpoint")
    return log_streams.archive(spark, f"{run}/archive")


def _group(spark: SparkSession, tables_dir: str, group: str | None) -> str:
    if group is not None:
        return group
    commits = read_table(spark, tables_dir, "group_commits")
    return commits.select(first_group(commits).alias("g")).first()["g"]


def resumable_consume_commit(
    spark: SparkSession, tables_dir: str, group: str | None = None, topics=None, reset: str = "largest"
) -> DataFrame:
    """Messages a group consumes from its stored positions, committing after each
    non-empty micro-batch (default group: the first in the commit table)."""
    g = _group(spark, tables_dir, group)
    run = new_run_dir(spark, "resumable_consume_commit")
    consume.start_consumer(
        spark,
        _stream(spark, tables_dir, "message_log"),
        read_table(spark, tables_dir, "message_log"),
        read_table(spark, tables_dir, "group_commits"),
        g,
        run,
        topics,
        reset,
    )
    schema = "topic string, partition int, offset bigint, key string, value string"
    return consume.consumed(spark, run, spark.createDataFrame([], schema).schema)


def backlog_drain_batches(spark: SparkSession, tables_dir: str, group: str | None = None, m: int = 1000) -> DataFrame:
    """The rounds in which a group drains its backlog, committing after each round."""
    g = _group(spark, tables_dir, group)
    run = new_run_dir(spark, "backlog_drain_batches")
    rounds = consume.drain_backlog(
        spark, read_table(spark, tables_dir, "message_log"), read_table(spark, tables_dir, "group_commits"), g, run, m
    )
    return rounds.select("round", "topic", "partition", "from_offset", "until_offset", "messages")



# DuckDB: the log without retry copies.
DEDUP_RETRIED_MESSAGES_SQL = """
WITH l AS (
  SELECT *, lag("offset") OVER w IS NOT NULL
              AND key IS NOT DISTINCT FROM lag(key) OVER w
              AND value IS NOT DISTINCT FROM lag(value) OVER w AS is_copy
  FROM message_log WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT key, value, topic, partition, "offset", "timestamp" FROM l WHERE NOT is_copy
"""

# DuckDB: every message with the UTC day of its timestamp.
LOG_ARCHIVE_SQL = """
SELECT topic, partition, "offset", key, value, "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM message_log
"""

# DuckDB: the first group's backlog in rounds of 1000 offsets from its earliest-reset start.
BACKLOG_DRAIN_BATCHES_SQL = """
WITH b AS (
  SELECT topic, partition, min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset
  FROM message_log GROUP BY 1, 2),
g AS (SELECT min(group_id) AS g FROM group_commits),
p AS (
  SELECT b.*, c.next_offset FROM b
  LEFT JOIN group_commits c
    ON c.group_id = (SELECT g FROM g) AND c.topic = b.topic AND c.partition = b.partition),
k AS (SELECT *, bool_and(next_offset IS NOT NULL) OVER (PARTITION BY topic) AS known FROM p),
s AS (
  SELECT topic, partition, latest_offset,
         CASE WHEN known THEN greatest(next_offset, earliest_offset) ELSE earliest_offset END AS s
  FROM k),
r AS (
  SELECT topic, partition, s, latest_offset,
         unnest(range(0, CAST(ceil((latest_offset - s) / 1000.0) AS BIGINT))) AS round
  FROM s WHERE s < latest_offset),
w AS (
  SELECT CAST(round AS INTEGER) AS round, topic, partition, s + round * 1000 AS from_offset,
         least(s + (round + 1) * 1000, latest_offset) AS until_offset
  FROM r)
SELECT round, topic, partition, from_offset, until_offset,
       (SELECT count(*) FROM message_log m
         WHERE m.topic = w.topic AND m.partition = w.partition
           AND m."offset" >= w.from_offset AND m."offset" < w.until_offset) AS messages
FROM w
"""

# DuckDB: messages stamped over a minute before the newest one at lower offsets.
LATE_MESSAGE_STREAM_SQL = """
WITH m AS (SELECT topic, partition, "offset", timestamp, max(timestamp) OVER (PARTITION BY topic, partition
  ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM message_log)
SELECT *, (epoch_us(newest_before) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds FROM m
WHERE epoch_us(newest_before) - epoch_us(timestamp) > 60000000
"""

# DuckDB: lag of every position after all commits.
CONSUMER_LAG_STREAM_SQL = f"""
WITH c AS ({COMMIT_WRITES_APPLY_SQL})
SELECT group_id, topic, partition, next_offset, min("offset") AS earliest_offset, max("offset") + 1 AS latest_offset,
       greatest(max("offset") + 1 - greatest(next_offset, min("offset")), 0) AS lag, count(*) FILTER ("offset" >= next_offset) AS pending_messages
FROM c JOIN message_log USING (topic, partition) GROUP BY group_id, topic, partition, next_offset
"""

# DuckDB: the cell table with each message as a cell version.
LOG_HISTORY_TO_CELLS_SQL = """
WITH c AS (
  SELECT row_key, family, qualifier, version, value FROM cell_store UNION ALL
  SELECT key, 'f'::BLOB, encode(topic), CAST(floor(epoch_us(timestamp) / 1000) AS BIGINT), value FROM message_log WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT row_key, family, qualifier, version, max(value) AS value FROM c GROUP BY 1, 2, 3, 4
"""
