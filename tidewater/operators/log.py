"""Questions about a partitioned message log and consumer-group positions, answered with
aggregations and joins over the log as a table.

The log has Spark's Kafka columns ``key, value, topic, partition, offset, timestamp``; it
can be a batch read of a broker or an archive of files. Group positions are a table
``group_id, topic, partition, next_offset, metadata`` where ``next_offset`` is the next
offset to read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import epoch_bucket, typed_members, utc_day, utf8_text
from tidewater.operators.ordered import CHUNK, DEFAULT_CHUNK, as_of, numbered, previous_values, rows_before, running_max, with_chunk
from tidewater.session import new_run_dir

TP = ["topic", "partition"]
GTP = ["group_id", "topic", "partition"]
COMMIT_COLUMNS = ["group_id", "topic", "partition", "next_offset", "metadata"]

# Positions and bounds are one row per (group, partition) or per partition: small
# dimension tables next to the log. Broadcasting them is left to the planner's size check
# (``spark.sql.autoBroadcastJoinThreshold`` and adaptive re-planning), which falls back to
# a sort-merge join when they are larger.


def only_topics(log: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Rows of the named topics (exact, case-sensitive), or all rows for None."""
    if topics is None:
        return log
    return log.where(F.col("topic").isin(sorted(set(topics))))


def decode_messages(
    log: DataFrame, key: Callable[[str], Column] = utf8_text, value: Callable[[str], Column] = utf8_text
) -> DataFrame:
    """Keys and values decoded from bytes by the functions ``key`` and ``value``, which take a column's
    name; by default from UTF-8 (invalid bytes become U+FFFD)."""
    return log.select("topic", "partition", "offset", key("key").alias("key"), value("value").alias("value"), "timestamp")


def meter_reading(value: str) -> Column:
    """The value decoder for meter readings: a JSON object with device, energy and sequence number."""
    return typed_members(value, {"dev": "string", "kwh": "double", "seq": "bigint"})


def ingest(
    log: DataFrame, value: Callable[[str], Column] = meter_reading, key: Callable[[str], Column] = utf8_text
) -> DataFrame:
    """Messages as typed records: ``partition, offset, key, timestamp``, the fields that the decoder
    ``value`` gives, and ``reject_reason``.

    Decoders take a column's name. The one for values returns a struct, or null for bytes that it
    rejects: such messages stay, with null fields and the reason ``bad_value``. A null value gives
    ``deleted``. Works on a batch or a stream of log rows; :func:`quarantined` has the rejected bytes.
    """
    decoded = log.select("partition", "offset", key("key").alias("key"), "timestamp", value("value").alias("_record"), F.col("value").isNull().alias("_deleted"))
    reason = F.when(F.col("_deleted"), F.lit("deleted")).when(F.col("_record").isNull(), F.lit("bad_value"))
    return decoded.select("partition", "offset", "key", "timestamp", "_record.*", reason.alias("reject_reason"))


def quarantined(log: DataFrame, value: Callable[[str], Column] = meter_reading) -> DataFrame:
    """The messages that :func:`ingest` rejects, as they are, with the reason."""
    reason = F.when(F.col("value").isNull(), F.lit("deleted")).when(value("value").isNull(), F.lit("bad_value"))
    return log.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def last_readings(alarms: DataFrame, readings: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Each alarm with the newest reading of its key that is stamped no later than the alarm.

    Of readings with equal timestamps the one in the greatest partition counts, then the greatest offset."""
    known = readings.where(F.col("value").isNotNull()).select(
        "key", "timestamp", "partition", "offset",
        F.col("timestamp").alias("reading_time"), F.col("partition").alias("reading_partition"),
        F.col("offset").alias("reading_offset"), F.col("value").alias("reading_value"),
    )
    asked = alarms.select("partition", "offset", "key", "timestamp")
    found = ["reading_time", "reading_partition", "reading_offset", "reading_value"]
    return as_of(asked, known, "key", "timestamp", ["partition", "offset"], found, slot_seconds)


def log_bounds(log: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Per partition holding messages: the least offset and one past the greatest."""
    return only_topics(log, topics).groupBy(*TP).agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
    )


def offsets_before(log: DataFrame, before: Column, n: int = 1) -> DataFrame:
    """Per partition, the ``n`` greatest offsets of messages stamped strictly before
    ``before``. A literal time reaches the scan as a pushed filter; the per-partition
    limit is a window group limit that trims each task's rows before the shuffle."""
    newest = Window.partitionBy(*TP).orderBy(F.col("offset").desc())
    return (
        log.where(F.col("timestamp") < before)
        .select(*TP, "offset", F.row_number().over(newest).alias("_rank"))
        .where(F.col("_rank") <= n)
        .select(*TP, "offset")
    )


def pending_messages(log: DataFrame, commits: DataFrame, groups: Iterable[str] | None = None) -> DataFrame:
    """Per group, every message at or after its position, for partitions it has a
    position in. The join is on ``(topic, partition)`` with the offset condition applied
    in the join, so only unread messages are produced."""
    positions = commits if groups is None else commits.where(F.col("group_id").isin(sorted(set(groups))))
    positions = positions.select(*GTP, "next_offset", "metadata")
    cond = [
        log["topic"] == positions["topic"],
        log["partition"] == positions["partition"],
        log["offset"] >= positions["next_offset"],
    ]
    return log.join(positions, cond, "inner").select(
        positions["group_id"], log["topic"], log["partition"], log["offset"],
        positions["next_offset"], positions["metadata"], log["key"], log["value"],
    )


def resume_positions(
    bounds: DataFrame,
    commits: DataFrame,
    reset: str = "largest",
    reset_scope: str = "topic",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Where each group starts in each log partition.

    A commit counts only for a partition that exists in ``bounds``. When a group has a
    commit for every partition of a topic, it starts at its commit raised to the earliest
    retained offset (a commit past the end stays). Otherwise every partition of that
    topic resets (``reset_scope="partition"`` resets only those without a commit): to the
    earliest offset when ``reset`` is ``smallest`` in any case, else to the latest.

    The output has one row per group and partition by definition; it is formed from the
    distinct group names (``groups``, default those in ``commits``) and the per-partition
    bounds, two small dimension tables.
    """
    groups = (commits if groups is None else groups).select("group_id").distinct()
    grid = groups.crossJoin(bounds.select(*TP, "earliest_offset", "latest_offset"))
    valid = commits.select(*GTP, "next_offset")
    pos = grid.join(valid, GTP, "left")
    per_topic = Window.partitionBy("group_id", "topic")
    has = F.col("next_offset").isNotNull()
    if reset_scope == "topic":
        known = F.min(has.cast("int")).over(per_topic) == 1
    elif reset_scope == "partition":
        known = has
    else:
        raise ValueError(f"reset_scope must be 'topic' or 'partition', not {reset_scope!r}")
    smallest = reset.lower() == "smallest"
    reset_to = F.col("earliest_offset") if smallest else F.col("latest_offset")
    reset_reason = F.lit("reset_earliest" if smallest else "reset_latest")
    raised = F.col("next_offset") < F.col("earliest_offset")
    return pos.select(
        *GTP,
        F.when(known, F.greatest("next_offset", "earliest_offset")).otherwise(reset_to).alias("start_offset"),
        F.when(known, F.when(raised, F.lit("raised_to_earliest")).otherwise(F.lit("committed")))
        .otherwise(reset_reason)
        .alias("reason"),
    )


def subscription_bounds(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Bounds of every partition, also of those without messages, which begin and end at their
    ``log_start``. ``partitions`` has ``topic, partition, log_start``; the log may hold further ones."""
    held = log_bounds(log).select(*TP, "earliest_offset", "latest_offset", F.lit(None).cast("bigint").alias("log_start"))
    named = partitions.select(*TP, F.lit(None).cast("bigint").alias("earliest_offset"), F.lit(None).cast("bigint").alias("latest_offset"), "log_start")
    start = F.max("log_start")
    return held.unionByName(named).groupBy(*TP).agg(
        F.coalesce(F.max("earliest_offset"), start).alias("earliest_offset"),
        F.coalesce(F.max("latest_offset"), start).alias("latest_offset"),
    )


def reader_offsets(starts: DataFrame) -> DataFrame:
    """``group_id, starting_offsets``: each group's start offsets as the JSON text that a stream reader
    takes, with every partition named. One row holds a number for each log partition."""
    per_topic = starts.groupBy("group_id", "topic").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("partition").cast("string"), "start_offset"))).alias("offsets")
    )
    return per_topic.groupBy("group_id").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("topic", "offsets")))).alias("starting_offsets")
    )


def positions_since(log: DataFrame, partitions: DataFrame, since: Column) -> DataFrame:
    """Per partition the offset from which to read every message stamped at or after ``since``.

    It is the least offset of such a message, or else the end of the partition, which for one without
    messages is its ``log_start``. Late messages count by their own timestamps.
    """
    held = log.select(*TP, "offset", (F.col("timestamp") >= since).alias("_recent")).groupBy(*TP).agg(
        F.coalesce(F.min(F.when(F.col("_recent"), F.col("offset"))), F.max("offset") + 1).alias("next_offset")
    )
    both = held.withColumn("log_start", F.lit(None).cast("bigint")).unionByName(partitions.select(*TP, "log_start"), allowMissingColumns=True)
    return both.groupBy(*TP).agg(F.coalesce(F.max("next_offset"), F.max("log_start")).alias("next_offset"))


def apply_commits(commits: DataFrame, writes: DataFrame) -> DataFrame:
    """The commit table after the commits that groups sent (``writes``, with a sequence number ``seq``).

    Each position takes offset and metadata from its newest commit; between equal numbers the greater
    offset wins, then the greater metadata, null being the least. A lower offset than before is stored
    too, and null metadata clears the old. Positions that no commit names stay. One aggregate that
    combines within tasks does it all, so a group that sends most commits doesn't load one task.
    """
    new = writes.select(*GTP, F.lit(1).alias("_new"), "seq", "next_offset", "metadata")
    old = commits.select(*GTP, F.lit(0).alias("_new"), F.lit(None).cast("bigint").alias("seq"), "next_offset", "metadata")
    newest = old.unionByName(new).groupBy(*GTP).agg(F.max(F.struct("_new", "seq", "next_offset", "metadata")).alias("_p"))
    return newest.select(*GTP, "_p.next_offset", "_p.metadata")


def end_offsets(batch: DataFrame) -> DataFrame:
    """One past the greatest offset of each partition in a consumed batch."""
    return batch.groupBy(*TP).agg((F.max("offset") + 1).alias("next_offset"))


def store_positions(commits: DataFrame, group: str | Column, positions: DataFrame, metadata: str | None = None) -> DataFrame:
    """The commit table with ``positions`` (``topic, partition, next_offset``) stored for
    ``group``: those rows are replaced (also backwards) or added, others are unchanged.

    ``metadata`` goes to every position, unless ``positions`` has a column ``metadata`` of its own.
    """
    gid = F.lit(group) if isinstance(group, str) else group
    note = F.col("metadata") if "metadata" in positions.columns else F.lit(metadata)
    new = positions.select(gid.alias("group_id"), *TP, F.lit(1).alias("_new"), "next_offset", note.cast("string").alias("metadata"))
    both = commits.select(*GTP, F.lit(0).alias("_new"), "next_offset", "metadata").unionByName(new)
    merged = both.groupBy(*GTP).agg(F.max(F.struct("_new", "next_offset", "metadata")).alias("_p"))
    return merged.select(*GTP, "_p.next_offset", "_p.metadata")


def commit_batch(commits: DataFrame, batch: DataFrame, group: str, metadata: str | None = None) -> DataFrame:
    """The commit table after storing ``batch``'s end offsets as ``group``'s positions.
    An empty batch changes nothing; committing the same batch twice equals once."""
    return store_positions(commits, group, end_offsets(batch), metadata)


def lag_report(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per position in an existing partition: bounds, lag and unread message count.

    ``lag`` is the offset distance from ``max(next_offset, earliest)`` to the end;
    ``pending_messages`` counts the retained messages in that range (gaps make it
    smaller). Retained offsets are never below the earliest, so a message is unread when
    its offset is at least ``next_offset``. One scan of the log does everything: each
    message is joined to the positions of its partition (a small table) and one aggregate
    per partition and group yields the bounds (``min`` and ``max`` are not changed by the
    repetition) and the unread count.
    """
    positions = commits.select(*GTP, "next_offset")
    joined = log.select(*TP, "offset").join(positions, TP, "inner")
    unread = F.when(F.col("offset") >= F.col("next_offset"), F.lit(1))
    per = joined.groupBy(*GTP, "next_offset").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("latest_offset"),
        F.count(unread).alias("pending_messages"),
    )
    start = F.greatest("next_offset", "earliest_offset")
    return per.select(
        *GTP, "next_offset", "earliest_offset", "latest_offset",
        F.greatest(F.col("latest_offset") - start, F.lit(0)).alias("lag"),
        F.col("pending_messages").cast("bigint").alias("pending_messages"),
    )


ROUND_BLOCK = 1 << 20


def drain_rounds(log: DataFrame, starts: DataFrame, m: int = 1000) -> DataFrame:
    """Rounds of at most ``m`` offsets per partition from ``starts`` (``topic, partition,
    start_offset``) to the end of the log.

    Round r covers ``[s + r*m, min(s + (r+1)*m, latest))``. Rounds are generated in two
    steps, blocks of at most ``ROUND_BLOCK`` rounds and then the rounds of each block, so
    no single row expands into an array that grows with the backlog, and the blocks are
    spread over tasks. The messages of each round are counted by tagging every unread
    message with its round, a hash aggregate with no per-round scan.
    """
    bounds = log_bounds(log)
    plan = starts.select(*TP, F.col("start_offset").alias("_s")).join(bounds, TP, "inner").where(
        F.col("_s") < F.col("latest_offset")
    )
    m_lit = F.lit(int(m)).cast("bigint")
    block = F.lit(ROUND_BLOCK).cast("bigint")
    n_rounds = F.ceil((F.col("latest_offset") - F.col("_s")) / m_lit).cast("bigint")
    blocks = plan.select(
        *TP, "_s", "latest_offset", n_rounds.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(n_rounds / block).cast("bigint") - 1)).alias("_blk"),
    ).repartition(*TP, "_blk")
    first = F.col("_blk") * block
    last = F.least((F.col("_blk") + 1) * block, F.col("_n")) - 1
    rounds = blocks.select(*TP, "_s", "latest_offset", F.explode(F.sequence(first, last)).alias("round")).select(
        F.col("round").cast("int").alias("round"), *TP,
        (F.col("_s") + F.col("round") * m_lit).alias("from_offset"),
        F.least(F.col("_s") + (F.col("round") + 1) * m_lit, F.col("latest_offset")).alias("until_offset"),
    )
    probe = plan.select(*TP, "_s")
    tagged = log.select(*TP, "offset").join(probe, TP, "inner").where(F.col("offset") >= F.col("_s"))
    counts = tagged.groupBy(
        *TP, F.floor((F.col("offset") - F.col("_s")) / m_lit).cast("int").alias("round")
    ).agg(F.count(F.lit(1)).alias("messages"))
    return rounds.join(counts, ["round", *TP], "left").select(
        "round", *TP, "from_offset", "until_offset",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
    )


def compacted_view(log: DataFrame) -> DataFrame:
    """The newest message of every non-null key in each partition, without keys whose
    newest message is a deletion marker (null value). Chosen by offset, not timestamp."""
    newest = F.max(F.struct("offset", "value", "timestamp"))
    return (
        log.where(F.col("key").isNotNull())
        .groupBy(*TP, "key")
        .agg(newest.alias("_m"))
        .where(F.col("_m.value").isNotNull())
        .select(*TP, "key", "_m.offset", "_m.value", "_m.timestamp")
    )


def message_digests(log: DataFrame) -> DataFrame:
    """``topic, partition, offset, digest``: 256 bits that stand for a message's key and value.

    The key's length (-1 for null) and whether the value is null go in first, so different messages
    never give the same bytes to digest.
    """
    head = F.concat_ws(",", F.coalesce(F.octet_length("key"), F.lit(-1)), F.col("value").isNull().cast("int"), F.lit(""))
    empty = F.lit(bytearray())
    content = F.concat(F.encode(head, "UTF-8"), F.coalesce("key", empty), F.coalesce("value", empty))
    return log.select(*TP, "offset", F.unhex(F.sha2(content, 256)).alias("digest"))


def mark_retry_copies(log: DataFrame, chunk: int = DEFAULT_CHUNK, keep_chunk: bool = False) -> DataFrame:
    """``topic, partition, offset, is_copy``: whether the message repeats the key and value bytes (null
    equal to null) of the retained message just before it in its partition.

    Only digests of the messages are shuffled, not their bytes.
    """
    prev = previous_values(message_digests(log), TP, "offset", ["digest"], chunk, keep_chunk)
    kept = [*TP, "offset", CHUNK] if keep_chunk else [*TP, "offset"]
    return prev.select(*kept, (F.col("_has_prev") & F.col("digest").eqNullSafe(F.col("prev_digest"))).alias("is_copy"))


def retry_copies(log: DataFrame, chunk: int = DEFAULT_CHUNK, materialize: bool = True) -> DataFrame:
    """Every retry copy with the offset of the first message of its run.

    The first scan compares each message with the one before it and keeps only
    ``topic, partition, chunk, offset, is_copy``. With ``materialize`` that slim result is
    written once as a table in a fresh folder under ``spark.checkpoint.dir`` (a few
    numbers per message, not the message bytes), so the second scan (the running maximum
    of non-copy offsets) and its per-chunk summary read it instead of recomputing the
    first scan and shuffling the whole log again.
    """
    slim = mark_retry_copies(log, chunk, keep_chunk=True)
    if materialize:
        spark = slim.sparkSession
        path = f"{new_run_dir(spark, 'retry_copies')}/marked"
        slim.write.parquet(path)
        slim = spark.read.parquet(path)
    originals = slim.withColumn("_orig", F.when(~F.col("is_copy"), F.col("offset")))
    scanned = running_max(originals, TP, "offset", "_orig", "original_offset", True, chunk)
    return scanned.where("is_copy").select(*TP, "offset", "original_offset")


def without_retry_copies(log: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The log without retry copies; equal messages that are not adjacent all stay.

    The copies' offsets are taken out of the log by a join, in which they can be broadcast if few."""
    copies = mark_retry_copies(log, chunk).where("is_copy").select(*TP, "offset")
    return log.join(copies, [*TP, "offset"], "left_anti").select(*log.columns)


def late_messages(log: DataFrame, threshold_seconds: float = 60.0, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Messages stamped more than ``threshold_seconds`` before the newest timestamp at
    lower offsets of their partition, with that lag in seconds."""
    slim = log.select(*TP, "offset", "timestamp")
    scanned = running_max(slim, TP, "offset", "timestamp", "_newest_before", False, chunk)
    lateness = (F.unix_micros("_newest_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        scanned.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(float(threshold_seconds)))
        .select(*TP, "offset", "timestamp", "lateness_seconds")
    )


def hot_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` keys with most messages (byte order breaks ties) and their
    share of all the topic's messages, keyless ones included.

    One aggregate per (topic, key), keyless messages under a null key, gives both the
    ranking and, summed per topic, the totals, so the log is scanned once.
    """
    per_key = log.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_all"))
    # Keyless messages rank after every key, so both branches read the same aggregate
    # (its shuffle is reused) and the keyless row is dropped after the per-topic limit.
    order = Window.partitionBy("topic").orderBy(
        F.col("key").isNull().asc(), F.col("messages").desc(), F.col("key").asc()
    )
    top = (
        per_key.withColumn("rank", F.row_number().over(order).cast("int"))
        .where((F.col("rank") <= k) & F.col("key").isNotNull())
    )
    return top.join(totals, "topic").select(
        "topic", "rank", "key", "messages", (F.col("messages") / F.col("_all")).alias("share")
    )


def approx_key_cardinality(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per partition (0 when none)."""
    return log.groupBy(*TP).agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))


def minute_counts(log: DataFrame, seconds: int = 60) -> DataFrame:
    """Messages and distinct non-null keys per topic and epoch-aligned window."""
    return log.groupBy("topic", epoch_bucket("timestamp", seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
    )


def with_day(log: DataFrame) -> DataFrame:
    """The log with ``day``, the UTC date of each message's own timestamp."""
    return log.withColumn("day", utc_day("timestamp"))


def partition_skew(log: DataFrame) -> DataFrame:
    """Per topic: partitions holding messages, messages, and the busiest partition with its
    share of the topic's messages (ties to the lower partition number)."""
    per_partition = log.groupBy(*TP).agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.struct((-F.col("n")).alias("neg"), F.col("partition").alias("p")))
    return per_partition.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("messages"),
        busiest["p"].alias("busiest_partition"),
        F.max("n").alias("busiest_messages"),
    ).withColumn("busiest_share", F.col("busiest_messages") / F.col("messages"))


def redelivered_ranges(log: DataFrame, commits: DataFrame, writes: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The ranges of offsets that a group read more than once because its position was moved back.

    ``commits`` has the positions before ``writes``, which apply in the order of ``seq``, then ``next_offset``.
    A step from one position to a higher one reads the offsets between them. The result has one row per
    longest range with equal ``reads``: ``group_id, topic, partition, from_offset, until_offset, reads,
    messages``; ranges without messages are left out.

    Steps that follow on each other cancel out where they meet, so what is left to sort per position
    grows with the times it was moved back and not with its commits.
    """
    before_all = F.lit(-(1 << 62)).cast("bigint").alias("seq")
    moves = commits.select(*GTP, before_all, "next_offset").union(writes.select(*GTP, F.col("seq").cast("bigint"), "next_offset"))
    moves = moves.groupBy(*GTP, "seq").agg(F.min("next_offset").alias("low"), F.max("next_offset").alias("high"))
    moves = previous_values(moves, GTP, "seq", ["high"], chunk)
    steps = F.array(F.struct(F.col("prev_high").alias("a"), F.col("low").alias("b")), F.struct(F.col("low").alias("a"), F.col("high").alias("b")))
    read = moves.select(*GTP, F.inline(steps)).where(F.col("a") < F.col("b"))
    ends = F.array(F.struct(F.col("a").alias("offset"), F.lit(1).alias("n")), F.struct(F.col("b").alias("offset"), F.lit(-1).alias("n")))
    changes = read.select(*GTP, F.inline(ends)).groupBy(*GTP, "offset").agg(F.sum("n").alias("n")).where("n <> 0")
    place = Window.partitionBy(*GTP).orderBy("offset")
    ranges = changes.select(
        *GTP, F.col("offset").alias("from_offset"), F.lead("offset").over(place).alias("until_offset"), F.sum("n").over(place).alias("reads")
    ).where("reads >= 2")
    points = ranges.select(*TP, F.explode(F.array("from_offset", "until_offset")).alias("offset"))
    counts = rows_before(log, TP, "offset", points, "before", chunk)
    out = ranges.join(counts.toDF(*TP, "from_offset", "_first"), [*TP, "from_offset"]).join(counts.toDF(*TP, "until_offset", "_end"), [*TP, "until_offset"])
    return out.select(*GTP, "from_offset", "until_offset", "reads", (F.col("_end") - F.col("_first")).alias("messages")).where("messages > 0")


def repartitioned(log: DataFrame, partitions: int = 12, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every message with its place in a log of so many partitions per topic, and its ``old_partition, old_offset``.

    A key's messages go to one partition and stay in order; messages without a key are dealt out evenly.
    New offsets run from 0 without gaps, in the order of chunks of old offsets.
    """
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    placed = with_chunk(log, "offset", chunk).select(
        "topic", F.pmod(spread, F.lit(int(partitions))).cast("int").alias("partition"), "key", "value", "timestamp",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), CHUNK,
    )
    out = numbered(placed, TP, [CHUNK, "old_partition"], "old_offset", "offset")
    return out.select(*TP, "offset", "key", "value", "timestamp", "old_partition", "old_offset")
