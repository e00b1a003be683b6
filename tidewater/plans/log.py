"""Message-log jobs over ``message_log`` and ``group_commits``.

Defaults that depend on time or on a group are taken from the data itself as scalar
subqueries (for instance the midpoint of the log's time range, or the first group name),
so the jobs run on any log without hard-coded values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import utf8_text
from tidewater.operators import log as ops
from tidewater.plans.output import write_new_table
from tidewater.session import new_run_dir
from tidewater.sources.messages import LOG_COLUMNS, publish_to_table
from tidewater.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_log")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "group_commits")


def log_midpoint(log: DataFrame) -> Column:
    """The middle of the log's time range, as a scalar subquery."""
    lo, hi = F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
    return log.agg(F.timestamp_micros(lo + F.floor((hi - lo) / 2))).scalar()


def first_group(commits: DataFrame) -> Column:
    """The smallest group name, as a scalar subquery."""
    return commits.agg(F.min("group_id")).scalar()


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with key and value decoded as UTF-8 text."""
    return ops.decode_messages(_log(spark, tables_dir))


def log_bounds(spark: SparkSession, tables_dir: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Earliest and latest offsets of each partition of the given (default all) topics."""
    return ops.log_bounds(_log(spark, tables_dir), topics)


def log_offsets_before(spark: SparkSession, tables_dir: str, before=None, n: int = 1) -> DataFrame:
    """Per partition, the ``n`` newest offsets stamped before ``before`` (default: the
    middle of the log's time range)."""
    log = _log(spark, tables_dir)
    t = log_midpoint(log) if before is None else F.lit(before).cast("timestamp")
    return ops.offsets_before(log, t, n)


def log_pending(spark: SparkSession, tables_dir: str, groups: Iterable[str] | None = None) -> DataFrame:
    """Unread messages of each group at its committed positions."""
    return ops.pending_messages(_log(spark, tables_dir), _commits(spark, tables_dir), groups)


def resume_positions(spark: SparkSession, tables_dir: str, reset: str = "largest") -> DataFrame:
    """Start offsets of every group in every log partition; the positions are also stored
    as the groups' commits in a new commit table."""
    log, commits = _log(spark, tables_dir), _commits(spark, tables_dir)
    run = new_run_dir(spark, "resume_positions")
    write_new_table(ops.resume_positions(ops.log_bounds(log), commits, reset), f"{run}/positions")
    positions = spark.read.parquet(f"{run}/positions")
    stored = ops.store_positions(
        commits, F.col("group_id"), positions.select("group_id", *ops.TP, F.col("start_offset").alias("next_offset"))
    )
    write_new_table(stored, f"{run}/commits")
    return positions


def subscription_start_offsets(
    spark: SparkSession, tables_dir: str, reset: str = "largest", groups: Iterable[str] | None = None
) -> DataFrame:
    """Where each group starts in every partition, empty ones included (default: all groups with commits).

    Also stores the start offsets as the groups' commits, and as the option text that a stream reader takes.
    """
    log, commits = _log(spark, tables_dir), _commits(spark, tables_dir)
    named = commits if groups is None else spark.createDataFrame([(g,) for g in sorted(set(groups))], "group_id string")
    bounds = ops.subscription_bounds(log, read_table(spark, tables_dir, "log_partitions"))
    run = new_run_dir(spark, "subscription_start_offsets")
    write_new_table(ops.resume_positions(bounds, commits, reset, groups=named), f"{run}/starts")
    starts = spark.read.parquet(f"{run}/starts")
    taken = starts.select("group_id", *ops.TP, F.col("start_offset").alias("next_offset"))
    write_new_table(ops.store_positions(commits, F.col("group_id"), taken), f"{run}/commits")
    write_new_table(ops.reader_offsets(starts), f"{run}/reader_options")
    return starts


def group_seek_to_time(
    spark: SparkSession, tables_dir: str, since=None, groups: Iterable[str] | None = None, topics: Iterable[str] | None = None
) -> DataFrame:
    """The commit table after moving groups (default all) to a point in time, written as a new table.

    Each group then next reads every message of the topics (default all) stamped since that time, by
    default the last 24 hours of the log. There is one row per moved group and partition by definition.
    """
    log, commits = _log(spark, tables_dir), _commits(spark, tables_dir)
    if since is None:
        since = log.agg(F.max("timestamp") - F.expr("INTERVAL 24 HOURS")).scalar()
    else:
        since = F.lit(since).cast("timestamp")
    partitions = ops.only_topics(read_table(spark, tables_dir, "log_partitions"), topics)
    places = ops.positions_since(ops.only_topics(log, topics), partitions, since)
    named = commits.select("group_id").distinct()
    if groups is not None:
        named = spark.createDataFrame([(g,) for g in sorted(set(groups))], "group_id string")
    path = f"{new_run_dir(spark, 'group_seek_to_time')}/commits"
    write_new_table(ops.store_positions(commits, F.col("group_id"), named.crossJoin(places)), path)
    return spark.read.parquet(path)


def commit_writes_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit table after all commits that groups sent, written as a new table."""
    path = f"{new_run_dir(spark, 'commit_writes_apply')}/commits"
    write_new_table(ops.apply_commits(_commits(spark, tables_dir), read_table(spark, tables_dir, "commit_writes")), path)
    return spark.read.parquet(path)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of messages that groups read again after their position was moved back."""
    return ops.redelivered_ranges(_log(spark, tables_dir), _commits(spark, tables_dir), read_table(spark, tables_dir, "commit_writes"))


def topic_repartition(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """The message log with ``n`` partitions per topic, written as a new table."""
    path = f"{new_run_dir(spark, 'topic_repartition')}/message_log"
    write_new_table(ops.repartitioned(_log(spark, tables_dir), n), path)
    return spark.read.parquet(path)


def meter_readings_ingest(
    spark: SparkSession, tables_dir: str, value: Callable[[str], Column] = ops.meter_reading, key: Callable[[str], Column] = utf8_text
) -> DataFrame:
    """The meter readings as typed records, with the reason where a message doesn't decode.

    Rejected messages are also written as they are to a quarantine table.
    """
    readings = ops.only_topics(_log(spark, tables_dir), ["meter.readings"])
    write_new_table(ops.quarantined(readings, value), f"{new_run_dir(spark, 'meter_readings_ingest')}/quarantine")
    return ops.ingest(readings, value, key)


def alarm_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device alarm with the device's newest meter reading at that time."""
    log = _log(spark, tables_dir)
    return ops.last_readings(ops.only_topics(log, ["meter.alarms"]), ops.only_topics(log, ["meter.readings"]))


def commit_offsets(
    spark: SparkSession, tables_dir: str, group: str | None = None, start=None, end=None, metadata: str | None = None
) -> DataFrame:
    """The commit table after storing the end offsets of the batch ``start <= timestamp <
    end`` for ``group``. Defaults: the first group and the first hour of the log."""
    log, commits = _log(spark, tables_dir), _commits(spark, tables_dir)
    if start is None:
        a = log.agg(F.min("timestamp")).scalar()
    else:
        a = F.lit(start).cast("timestamp")
    b = a + F.expr("INTERVAL 1 HOUR") if end is None else F.lit(end).cast("timestamp")
    batch = log.where((F.col("timestamp") >= a) & (F.col("timestamp") < b))
    gid = first_group(commits) if group is None else F.lit(group)
    new = ops.store_positions(commits, gid, ops.end_offsets(batch), metadata)
    path = f"{new_run_dir(spark, 'commit_offsets')}/commits"
    write_new_table(new, path)
    return spark.read.parquet(path)


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, bounds, lag and unread messages per group and partition."""
    return ops.lag_report(_log(spark, tables_dir), _commits(spark, tables_dir))


def log_compacted_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest message per key and partition, deleted keys removed."""
    return ops.compacted_view(_log(spark, tables_dir))


def retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer-retry copies with the offset of their original."""
    return ops.retry_copies(_log(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages stamped more than the threshold behind earlier offsets of their partition."""
    return ops.late_messages(_log(spark, tables_dir), threshold_seconds)


def hot_message_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest keys of each topic with their share of its messages."""
    return ops.hot_keys(_log(spark, tables_dir), k)


def approx_message_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per log partition."""
    return ops.approx_key_cardinality(_log(spark, tables_dir))


def message_log_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct keys per topic and minute, over the whole log at once."""
    return ops.minute_counts(_log(spark, tables_dir))


def topic_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions, messages and the busiest partition's share per topic."""
    return ops.partition_skew(_log(spark, tables_dir))


def publish_messages(spark: SparkSession, tables_dir: str, topic: str = "purchase-feed", partitions: int = 8) -> DataFrame:
    """Every raw purchase line published as a keyless text message of ``topic`` to a
    file-backed log table in a fresh run folder; returns the appended log rows."""
    lines = read_table(spark, tables_dir, "purchase_lines")
    log_dir = f"{new_run_dir(spark, 'publish_messages')}/log"
    return publish_to_table(spark, lines, topic, log_dir, partitions).select(*LOG_COLUMNS)


_BOUNDS = "SELECT topic, partition, min(\"offset\") AS earliest_offset, max(\"offset\") + 1 AS latest_offset FROM message_log GROUP BY 1, 2"

# DuckDB: partition bounds.
LOG_BOUNDS_SQL = _BOUNDS

# DuckDB: newest offset per partition before the middle of the log's time range.
LOG_OFFSETS_BEFORE_SQL = """
WITH r AS (SELECT min(epoch_us("timestamp")) AS lo, max(epoch_us("timestamp")) AS hi FROM message_log),
t AS (SELECT make_timestamptz(lo + (hi - lo) // 2) AS t FROM r)
SELECT topic, partition, "offset" FROM message_log, t
WHERE "timestamp" < t.t
QUALIFY row_number() OVER (PARTITION BY topic, partition ORDER BY "offset" DESC) <= 1
"""

# DuckDB: unread messages of every group.
LOG_PENDING_SQL = """
SELECT c.group_id, m.topic, m.partition, m."offset", c.next_offset, c.metadata, m.key, m.value
FROM message_log m JOIN group_commits c
  ON m.topic = c.topic AND m.partition = c.partition AND m."offset" >= c.next_offset
"""

# DuckDB: start positions with the topic-wide reset to the latest offset.
RESUME_POSITIONS_SQL = f"""
WITH b AS ({_BOUNDS}),
g AS (SELECT DISTINCT group_id FROM group_commits),
p AS (
  SELECT g.group_id, b.topic, b.partition, b.earliest_offset, b.latest_offset, c.next_offset
  FROM g CROSS JOIN b
  LEFT JOIN group_commits c
    ON c.group_id = g.group_id AND c.topic = b.topic AND c.partition = b.partition),
k AS (SELECT *, bool_and(next_offset IS NOT NULL) OVER (PARTITION BY group_id, topic) AS known FROM p)
SELECT group_id, topic, partition,
       CASE WHEN known THEN greatest(next_offset, earliest_offset) ELSE latest_offset END AS start_offset,
       CASE WHEN NOT known THEN 'reset_latest'
            WHEN next_offset < earliest_offset THEN 'raised_to_earliest' ELSE 'committed' END AS reason
FROM k
"""

# DuckDB: the first group's commits after the first hour of the log.
COMMIT_OFFSETS_SQL = """
WITH w AS (SELECT min("timestamp") AS a FROM message_log),
g AS (SELECT min(group_id) AS g FROM group_commits),
e AS (
  SELECT topic, partition, max("offset") + 1 AS next_offset FROM message_log, w
  WHERE "timestamp" >= w.a AND "timestamp" < w.a + INTERVAL 1 HOUR GROUP BY 1, 2)
SELECT c.group_id, c.topic, c.partition, c.next_offset, c.metadata
FROM group_commits c, g
WHERE NOT (c.group_id = g.g AND EXISTS (SELECT 1 FROM e WHERE e.topic = c.topic AND e.partition = c.partition))
UNION ALL
SELECT g.g, e.topic, e.partition, e.next_offset, CAST(NULL AS VARCHAR) FROM e, g
"""

# DuckDB: lag and unread messages per position.
CONSUMER_LAG_REPORT_SQL = f"""
WITH b AS ({_BOUNDS}),
p AS (
  SELECT c.group_id, c.topic, c.partition, c.next_offset, b.earliest_offset, b.latest_offset,
         greatest(c.next_offset, b.earliest_offset) AS f
  FROM group_commits c JOIN b ON c.topic = b.topic AND c.partition = b.partition)
SELECT group_id, p.topic, p.partition, next_offset, earliest_offset, latest_offset,
       greatest(latest_offset - f, 0) AS lag,
       (SELECT count(*) FROM message_log m
         WHERE m.topic = p.topic AND m.partition = p.partition AND m."offset" >= p.f) AS pending_messages
FROM p
"""

# DuckDB: compacted view of the log.
LOG_COMPACTED_VIEW_SQL = """
SELECT topic, partition, key, "offset", value, "timestamp" FROM message_log
WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1
    AND value IS NOT NULL
"""

# DuckDB: retry copies and the offset of their original.
RETRY_DUPLICATES_SQL = """
WITH l AS (
  SELECT topic, partition, "offset",
         lag("offset") OVER w IS NOT NULL
           AND key IS NOT DISTINCT FROM lag(key) OVER w
           AND value IS NOT DISTINCT FROM lag(value) OVER w AS is_copy
  FROM message_log WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")),
o AS (
  SELECT *, max(CASE WHEN NOT is_copy THEN "offset" END)
              OVER (PARTITION BY topic, partition ORDER BY "offset") AS original_offset
  FROM l)
SELECT topic, partition, "offset", original_offset FROM o WHERE is_copy
"""

# DuckDB: messages more than 60 seconds behind earlier offsets of their partition.
LATE_MESSAGE_REPORT_SQL = """
WITH l AS (
  SELECT topic, partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM message_log)
SELECT topic, partition, "offset", "timestamp",
       (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM l WHERE (epoch_us(m) - epoch_us("timestamp")) / 1e6 > 60
"""

# DuckDB: ten busiest keys per topic and their share.
HOT_MESSAGE_KEYS_SQL = """
WITH k AS (SELECT topic, key, count(*) AS messages FROM message_log WHERE key IS NOT NULL GROUP BY 1, 2),
t AS (SELECT topic, count(*) AS n FROM message_log GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key) AS INTEGER) AS rank FROM k)
SELECT r.topic, rank, key, messages, messages / n AS share FROM r JOIN t USING (topic) WHERE rank <= 10
"""

# DuckDB: busiest partition per topic.
TOPIC_PARTITION_SKEW_SQL = """
WITH p AS (SELECT topic, partition, count(*) AS n FROM message_log GROUP BY 1, 2)
SELECT topic, count(*) AS partitions, sum(n) AS messages,
       arg_min(partition, (-n, partition)) AS busiest_partition, max(n) AS busiest_messages,
       max(n) / sum(n) AS busiest_share
FROM p GROUP BY topic
"""

# DuckDB: messages and distinct keys per topic and minute.
TOPIC_MINUTE_COUNTS_SQL = """
SELECT topic, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       count(*) AS messages, count(DISTINCT key) AS keys
FROM message_log GROUP BY 1, 2
"""

# DuckDB: the newest reading of its key at the time of each alarm.
ALARM_LAST_READING_SQL = """
SELECT a.partition, a."offset", a.key, a.timestamp, r.timestamp AS reading_time, r.partition AS reading_partition,
       r."offset" AS reading_offset, r.value AS reading_value
FROM (SELECT * FROM message_log WHERE topic = 'meter.alarms') a
LEFT JOIN (SELECT * FROM message_log WHERE topic = 'meter.readings' AND value IS NOT NULL) r
  ON a.key = r.key AND r.timestamp <= a.timestamp
QUALIFY row_number() OVER (PARTITION BY a.partition, a."offset" ORDER BY r.timestamp DESC, r.partition DESC, r."offset" DESC) = 1
"""

# DuckDB: the commit table after all commits that groups sent.
COMMIT_WRITES_APPLY_SQL = """
SELECT group_id, topic, partition, next_offset, metadata FROM (
  SELECT *, 1 AS new FROM commit_writes
  UNION ALL BY NAME SELECT *, 0 AS new FROM group_commits)
QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition
  ORDER BY new DESC, seq DESC, next_offset DESC, metadata DESC NULLS LAST) = 1
"""

# DuckDB: start offsets of every group in every partition, empty ones included.
SUBSCRIPTION_START_OFFSETS_SQL = f"""
WITH held AS ({_BOUNDS}),
bounds AS (
  SELECT topic, partition, coalesce(earliest_offset, log_start) AS earliest_offset, coalesce(latest_offset, log_start) AS latest_offset
  FROM held FULL JOIN log_partitions USING (topic, partition)),
grid AS (
  SELECT g.group_id, b.*, c.next_offset FROM (SELECT DISTINCT group_id FROM group_commits) g CROSS JOIN bounds b
  LEFT JOIN group_commits c ON c.group_id = g.group_id AND c.topic = b.topic AND c.partition = b.partition),
known AS (SELECT *, count(next_offset) OVER t = count(*) OVER t AS complete FROM grid WINDOW t AS (PARTITION BY group_id, topic))
SELECT group_id, topic, partition,
       CASE WHEN complete THEN greatest(next_offset, earliest_offset) ELSE latest_offset END AS start_offset,
       CASE WHEN NOT complete THEN 'reset_latest' WHEN next_offset < earliest_offset THEN 'raised_to_earliest' ELSE 'committed' END AS reason
FROM known
"""

# DuckDB: the commit table after moving every group back to the last 24 hours of the log.
GROUP_SEEK_TO_TIME_SQL = """
WITH t AS (SELECT max(timestamp) - INTERVAL 24 HOURS AS since FROM message_log),
held AS (
  SELECT topic, partition, coalesce(min("offset") FILTER (timestamp >= since), max("offset") + 1) AS next_offset
  FROM message_log, t GROUP BY topic, partition),
places AS (SELECT topic, partition, coalesce(next_offset, log_start) AS next_offset FROM held FULL JOIN log_partitions USING (topic, partition)),
moved AS (SELECT group_id, places.*, NULL AS metadata FROM (SELECT DISTINCT group_id FROM group_commits), places)
SELECT group_id, topic, partition, next_offset, metadata FROM moved UNION ALL
SELECT group_id, topic, partition, next_offset, metadata FROM group_commits c
WHERE NOT EXISTS (SELECT 1 FROM places p WHERE p.topic = c.topic AND p.partition = c.partition)
"""

# DuckDB: each stretch between two commits with the steps that cover it, joined where the number is equal.
REDELIVERED_MESSAGES_SQL = """
WITH c AS (
  SELECT group_id, topic, partition, 0 AS written, 0 AS seq, next_offset FROM group_commits UNION ALL
  SELECT group_id, topic, partition, 1, seq, next_offset FROM commit_writes),
s AS (
  SELECT group_id, topic, partition, next_offset AS b,
         lag(next_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY written, seq, next_offset) AS a FROM c),
x AS (SELECT DISTINCT group_id, topic, partition, unnest([a, b]) AS x FROM s WHERE b > a),
e AS (SELECT *, lead(x) OVER (PARTITION BY group_id, topic, partition ORDER BY x) AS y FROM x),
r AS (
  SELECT group_id, topic, partition, x, y, count(*) AS reads
  FROM e JOIN s USING (group_id, topic, partition) WHERE a <= x AND b >= y GROUP BY ALL),
k AS (
  SELECT *, lag(y) OVER w IS DISTINCT FROM x OR lag(reads) OVER w <> reads AS new FROM r
  WINDOW w AS (PARTITION BY group_id, topic, partition ORDER BY x)),
g AS (SELECT *, sum(new::INT) OVER (PARTITION BY group_id, topic, partition ORDER BY x) AS g FROM k),
f AS (
  SELECT group_id, topic, partition, min(x) AS from_offset, max(y) AS until_offset, reads
  FROM g WHERE reads >= 2 GROUP BY group_id, topic, partition, g, reads)
SELECT f.*, count(*) AS messages FROM f JOIN message_log m
  ON m.topic = f.topic AND m.partition = f.partition AND m."offset" >= from_offset AND m."offset" < until_offset
GROUP BY ALL
"""
