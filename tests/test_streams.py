"""Streams: results equal the one-off batch results whatever the micro-batch cut, and
survive a stop, a restart and a failed micro-batch without loss or repeats."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import cells, keyed, log, tokens
from tidewater.plans.streams import LOG_HISTORY_TO_CELLS_SQL
from tidewater.streaming import consume
from tidewater.streaming import log as log_streams
from tidewater.streaming import purchases as purchase_streams
from tidewater.streaming import stores as store_streams
from tidewater.streaming import tokens as token_streams
from tidewater.streaming.runner import write_batch, written


def add_files(frame, folder, parts):
    """Append ``frame`` to ``folder`` as ``parts`` new files."""
    frame.repartition(parts).write.mode("append").parquet(folder)


def watch(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_late_purchase_changes_only_its_own_summary(spark, scratch):
    def arrive(*rows):
        frame = spark.createDataFrame(list(rows), "s int, value string").select(F.timestamp_seconds("s").alias("arrived_at"), "value")
        add_files(frame, f"{scratch}/in", 1)
        purchase_streams.start_summaries(watch(spark, f"{scratch}/in", frame.schema), f"{scratch}/out", f"{scratch}/ck")
        return spark.read.parquet(f"{scratch}/out").count()

    assert [arrive((0, "ann,pen,1"), (3, "bob,pen,2"), (25, "ann,ink,5")), arrive((9, "ann,cup,4")), arrive((40, "no purchase"))] == [2, 3, 3]
    now = purchase_streams.batch_summaries(spark, f"{scratch}/out").withColumn("batch_start", F.unix_timestamp("batch_start"))
    assert sorted(tuple(r) for r in now.collect()) == [(0, 3, 2, 7.0, "pen"), (20, 1, 1, 5.0, "ink")]


def test_messages_stored_as_cells(spark, odd, duck_odd, scratch):
    data, store = (spark.read.parquet(f"{odd}/{x}.parquet") for x in ("message_log", "cell_store"))
    for part in split_by_offset(data, [300, 900]):
        add_files(part, f"{scratch}/in", 1)
        store_streams.start_message_cells(watch(spark, f"{scratch}/in", data.schema), f"{scratch}/out", f"{scratch}/ck")
    assert_matches_sql(store_streams.current_cells(spark, f"{scratch}/out", store), duck_odd, LOG_HISTORY_TO_CELLS_SQL)


def test_a_replayed_batch_replaces_its_rows(spark, scratch):
    assert written(spark, f"{scratch}/t", "n long").isEmpty()
    for batch, n in ((0, 5), (1, 3), (1, 2)):
        write_batch(spark.range(n).toDF("n"), f"{scratch}/t", batch)
    assert written(spark, f"{scratch}/t", "n long").groupBy("batch").count().orderBy("batch").collect() == [(0, 5), (1, 2)]


def test_token_stream_counts_each_line_once(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    watched = f"{scratch}/in"
    add_files(lines.where("line_no % 2 = 0"), watched, 2)
    token_streams.start_token_counts(watch(spark, watched, lines.schema), f"{scratch}/out", f"{scratch}/ck")
    add_files(lines.where("line_no % 2 = 1"), watched, 2)
    token_streams.start_token_counts(watch(spark, watched, lines.schema), f"{scratch}/out", f"{scratch}/ck")
    token_streams.start_token_counts(watch(spark, watched, lines.schema), f"{scratch}/out", f"{scratch}/ck")
    assert_same_rows(token_streams.current_counts(spark, f"{scratch}/out").collect(), tokens.token_count(lines).collect())


def test_store_and_cell_streams_equal_one_off_merge(spark, odd, scratch):
    writes = spark.read.parquet(f"{odd}/store_writes.parquet")
    kv = spark.read.parquet(f"{odd}/kv_entries.parquet")
    hashes = spark.read.parquet(f"{odd}/hash_fields.parquet")
    add_files(writes, f"{scratch}/w", 4)
    store_streams.start_store_writes(watch(spark, f"{scratch}/w", writes.schema), f"{scratch}/wo", f"{scratch}/wck")
    new_kv, new_hash = store_streams.current_stores(spark, f"{scratch}/wo", kv, hashes)
    want_kv, want_hash = keyed.apply_write_log(kv, hashes, writes)
    assert_same_rows(new_kv.collect(), want_kv.collect())
    assert_same_rows(new_hash.collect(), want_hash.collect())

    muts = spark.read.parquet(f"{odd}/cell_mutations.parquet")
    base = spark.read.parquet(f"{odd}/cell_store.parquet")
    add_files(muts, f"{scratch}/m", 3)
    store_streams.start_cell_puts(watch(spark, f"{scratch}/m", muts.schema), f"{scratch}/mo", f"{scratch}/mck")
    assert_same_rows(
        store_streams.current_cells(spark, f"{scratch}/mo", base).collect(), cells.bulk_put(base, muts).collect()
    )


def split_by_offset(frame, cuts):
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = frame
        if lo is not None:
            part = part.where(F.col("offset") >= lo)
        if hi is not None:
            part = part.where(F.col("offset") < hi)
        yield part


def test_dedup_stream_takes_files_in_any_order(spark, odd, scratch):
    data = spark.read.parquet(f"{odd}/message_log.parquet")
    parts = list(split_by_offset(data, [300, 900, 2000]))
    for some in (parts[:1:-1], parts[1::-1]):
        for part in some:
            add_files(part, f"{scratch}/in", 1)
        log_streams.start_dedup(watch(spark, f"{scratch}/in", data.schema), f"{scratch}/out", f"{scratch}/ck")
    assert_same_rows(
        log_streams.deduplicated(spark, f"{scratch}/out", data.schema).collect(),
        log.without_retry_copies(data).collect(),
    )


def test_minute_counts_and_archive(spark, odd, scratch):
    data = spark.read.parquet(f"{odd}/message_log.parquet")
    watched = f"{scratch}/in"
    add_files(data, watched, 3)
    log_streams.start_minute_counts(watch(spark, watched, data.schema), f"{scratch}/mc", f"{scratch}/mck")
    assert_same_rows(log_streams.minute_counts(spark, f"{scratch}/mc").collect(), log.minute_counts(data).collect())
    log_streams.start_archive(watch(spark, watched, data.schema), f"{scratch}/arch", f"{scratch}/ack")
    log_streams.start_archive(watch(spark, watched, data.schema), f"{scratch}/arch", f"{scratch}/ack")
    got = log_streams.archive(spark, f"{scratch}/arch")
    assert_same_rows(got.collect(), log.with_day(data).select(*log_streams.ARCHIVE_COLUMNS).collect())


def test_consumer_survives_a_failed_batch(spark, odd, scratch):
    data = spark.read.parquet(f"{odd}/message_log.parquet")
    commits = spark.read.parquet(f"{odd}/group_commits.parquet")
    group = commits.agg(F.min("group_id")).first()[0]
    watched = f"{scratch}/in"
    for part in split_by_offset(data, [200, 600, 1500]):
        add_files(part, watched, 1)
    run = f"{scratch}/run"
    seen = {"n": 0}

    def fail_second_batch(rows):
        seen["n"] += 1
        if seen["n"] == 2:
            raise RuntimeError("failure injected by the test")
        return consume.decoded_rows(rows)

    with pytest.raises(StreamingQueryException):
        consume.start_consumer(spark, watch(spark, watched, data.schema), data, commits, group, run,
                               reset="smallest", handler=fail_second_batch)
    consume.start_consumer(spark, watch(spark, watched, data.schema), data, commits, group, run, reset="smallest")

    starts = consume.start_positions(data, commits, group, None, "smallest")
    expected = (
        data.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset"))
        .select(*log.TP, "offset", "key", "value")
    )
    expected = log.decode_messages(expected.withColumn("timestamp", F.current_timestamp())).drop("timestamp")
    schema = expected.schema
    got = consume.consumed(spark, run, schema)
    assert_same_rows(got.collect(), expected.collect())
    final = consume.committed(spark, run, commits, group)
    mine = {(r.topic, r.partition): r.next_offset for r in final.where(F.col("group_id") == group).collect()}
    latest = {(r.topic, r.partition): r.latest_offset for r in log.log_bounds(data).collect()}
    start = {(r.topic, r.partition): r.start_offset for r in starts.collect()}
    for tp, s in start.items():
        assert mine[tp] == (latest[tp] if s < latest[tp] else s)
    others = commits.where(F.col("group_id") != group)
    assert_same_rows(final.where(F.col("group_id") != group).collect(), others.collect())


def test_backlog_drain_resumes_after_last_round(spark, odd, scratch):
    data = spark.read.parquet(f"{odd}/message_log.parquet")
    commits = spark.read.parquet(f"{odd}/group_commits.parquet")
    group = commits.agg(F.min("group_id")).first()[0]
    run = f"{scratch}/drain"
    rounds = consume.drain_backlog(spark, data, commits, group, run, m=300)
    again = consume.drain_backlog(spark, data, commits, group, run, m=300)
    assert_same_rows(rounds.collect(), again.collect())
    last = rounds.agg(F.max("round")).first()[0]
    assert written(spark, f"{run}/commits", consume.ENDS).agg(F.max("batch")).first()[0] == last
    final = {(r.topic, r.partition): r.next_offset for r in consume.committed(spark, run, commits, group).where(F.col("group_id") == group).collect()}
    ends = rounds.groupBy("topic", "partition").agg(F.max("until_offset").alias("u")).collect()
    for r in ends:
        assert final[(r.topic, r.partition)] == r.u
    per_round = rounds.groupBy("topic", "partition").agg(F.sum("messages").alias("n"))
    starts = consume.start_positions(data, commits, group, None, "smallest")
    pending = data.join(starts, log.TP).where(F.col("offset") >= F.col("start_offset")).groupBy(*log.TP).count()
    assert_same_rows(per_round.collect(), pending.collect())
    processed = spark.read.parquet(f"{run}/output").select("batch", "topic", "partition", "offset")
    expected = (
        data.join(starts, log.TP).where(F.col("offset") >= F.col("start_offset"))
        .select(F.floor((F.col("offset") - F.col("start_offset")) / 300).cast("int").alias("round"),
                "topic", "partition", "offset")
    )
    assert_same_rows(processed.collect(), expected.collect())


def test_consumer_takes_new_partitions_and_never_moves_back(spark, scratch):
    def messages(*places):
        rows = [("t", p, o, None, b"x", 0) for p, o in places]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, s int")
        return frame.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")

    first, commits = messages((0, 4), (0, 5)), spark.createDataFrame([], "group_id string, topic string, partition int, next_offset bigint, metadata string")
    watched, run = f"{scratch}/in", f"{scratch}/run"
    for part in (first, messages((0, 2), (0, 3)), messages((1, 7), (1, 8))):
        add_files(part, watched, 1)
        log_table = messages((0, 2), (0, 3), (0, 4), (0, 5))
        consume.start_consumer(spark, watch(spark, watched, first.schema), log_table, commits, "g", run, reset="smallest")
    final = consume.committed(spark, run, commits, "g")
    assert {(r.partition, r.next_offset) for r in final.collect()} == {(0, 6), (1, 9)}


def test_archive_keeps_topic_names_of_digits(spark, scratch):
    rows = spark.createDataFrame([("007", 0, 1, None, b"x", 0)], "topic string, partition int, offset bigint, key binary, value binary, s int")
    rows = rows.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
    add_files(rows, f"{scratch}/in", 1)
    log_streams.start_archive(watch(spark, f"{scratch}/in", rows.schema), f"{scratch}/out", f"{scratch}/ck")
    assert [r.topic for r in log_streams.archive(spark, f"{scratch}/out").collect()] == ["007"]


def test_running_totals_keep_users_and_batches_in_one_aggregate(spark, scratch):
    def arrive(*rows):
        frame = spark.createDataFrame(list(rows), "s int, value string").select(F.timestamp_seconds("s").alias("arrived_at"), "value")
        add_files(frame, f"{scratch}/in", 1)
        query = purchase_streams.start_totals(watch(spark, f"{scratch}/in", frame.schema), f"{scratch}/out", f"{scratch}/ck")
        now = purchase_streams.running_totals(spark, f"{scratch}/out").withColumn("batch_start", F.unix_timestamp("batch_start"))
        assert [x.operatorName for x in query.lastProgress.stateOperators] == ["stateStoreSave"]  # no Python call per user
        return sorted(tuple(r) for r in now.collect())

    assert arrive((12, "ann,pen,1"), (31, "bob,pen,2"), (35, "ann,ink,5")) == [(10, 1, 1, 1.0), (30, 3, 2, 8.0)]
    assert arrive((3, "bob,cup,4"), (33, "bob,cup,1")) == [(0, 1, 1, 4.0), (10, 2, 2, 5.0), (30, 5, 2, 13.0)]
