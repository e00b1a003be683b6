"""Message-log questions: start positions, commits, ordered scans and SQL comparisons."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import log
from tidewater.operators.ordered import previous_values, running_max
from tidewater.plans import log as plans
from tidewater.sources.messages import assign_offsets, keyless_messages, publish_to_table, starting_offsets_json

BOUNDS = "topic string, partition int, earliest_offset bigint, latest_offset bigint"
COMMITS = "group_id string, topic string, partition int, next_offset bigint, metadata string"
LOG = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def bounds(spark):
    return spark.createDataFrame([
        ("a", 0, 10, 50), ("a", 1, 10, 50), ("a", 2, 10, 50), ("b", 0, 5, 40), ("b", 1, 0, 30), ("c", 0, 3, 9),
    ], BOUNDS)


def commits(spark):
    return spark.createDataFrame([
        ("g", "a", 0, 20, None), ("g", "a", 1, 4, None), ("g", "a", 2, 70, None), ("g", "b", 0, 25, "m"),
    ], COMMITS)


@pytest.mark.parametrize("reset,scope,expected", [
    ("smallest", "topic", {("a", 0): 20, ("a", 1): 10, ("a", 2): 70, ("b", 0): 5, ("b", 1): 0, ("c", 0): 3}),
    ("largest", "topic", {("a", 0): 20, ("a", 1): 10, ("a", 2): 70, ("b", 0): 40, ("b", 1): 30, ("c", 0): 9}),
    ("SMALLEST", "topic", {("a", 0): 20, ("a", 1): 10, ("a", 2): 70, ("b", 0): 5, ("b", 1): 0, ("c", 0): 3}),
    ("largest", "partition", {("a", 0): 20, ("a", 1): 10, ("a", 2): 70, ("b", 0): 25, ("b", 1): 30, ("c", 0): 9}),
])
def test_start_positions(spark, reset, scope, expected):
    got = log.resume_positions(bounds(spark), commits(spark), reset, scope).collect()
    assert {(r.topic, r.partition): r.start_offset for r in got} == expected
    reasons = {(r.topic, r.partition): r.reason for r in got}
    assert reasons[("a", 1)] == "raised_to_earliest" and reasons[("a", 2)] == "committed"
    assert reasons[("c", 0)] in ("reset_earliest", "reset_latest")


def messages(spark, rows):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(k, v, t, p, o, base + dt.timedelta(seconds=s)) for k, v, t, p, o, s in rows], LOG
    )


def test_commit_batch_and_rewind(spark):
    batch = messages(spark, [(None, b"1", "t", 0, 20, 0), (None, b"2", "t", 0, 21, 0), (None, b"3", "t", 0, 24, 0)])
    start = spark.createDataFrame([("g", "t", 0, 30, None), ("h", "t", 0, 3, None)], COMMITS)
    once = log.commit_batch(start, batch, "g", "meta")
    got = {(r.group_id, r.partition): (r.next_offset, r.metadata) for r in once.collect()}
    assert got == {("g", 0): (25, "meta"), ("h", 0): (3, None)}
    assert_same_rows(once.collect(), log.commit_batch(once, batch, "g", "meta").collect())
    empty = batch.where(F.lit(False))
    assert_same_rows(once.collect(), log.commit_batch(once, empty, "g").collect())


def test_chunked_scans_equal_plain_windows(spark, odd):
    data = spark.read.parquet(f"{odd}/message_log.parquet")
    for chunk in (7, 64, 1 << 20):
        a = previous_values(data.select("topic", "partition", "offset", "key"), ["topic", "partition"], "offset", ["key"], chunk)
        b = log.mark_retry_copies(data, chunk).where("is_copy").select("topic", "partition", "offset")
        c = running_max(data.select("topic", "partition", "offset", "timestamp"), ["topic", "partition"], "offset", "timestamp", "m", False, chunk)
        if chunk == 7:
            base_a, base_b, base_c = a.collect(), b.collect(), c.collect()
        else:
            assert_same_rows(a.collect(), base_a)
            assert_same_rows(b.collect(), base_b)
            assert_same_rows(c.collect(), base_c)


def test_retry_runs_chain_across_gaps(spark):
    rows = [
        (b"k", b"v", "t", 0, 5, 0), (b"k", b"v", "t", 0, 7, 1), (b"k", b"v", "t", 0, 8, 2),
        (b"k", b"w", "t", 0, 9, 3), (None, None, "t", 0, 10, 4), (None, None, "t", 0, 11, 5),
        (b"k", b"v", "t", 1, 0, 0),
    ]
    for chunk in (2, 100):
        got = sorted(tuple(r) for r in log.retry_copies(messages(spark, rows), chunk).collect())
        assert got == [("t", 0, 7, 5), ("t", 0, 8, 5), ("t", 0, 11, 10)]


def test_late_messages(spark):
    rows = [(None, None, "t", 0, 0, 100), (None, None, "t", 0, 1, 30), (None, None, "t", 0, 2, 39), (None, None, "t", 0, 3, 41)]
    for chunk in (1, 3, 100):
        got = sorted((r.offset, r.lateness_seconds) for r in log.late_messages(messages(spark, rows), 60, chunk).collect())
        assert got == [(1, 70.0), (2, 61.0)]


@pytest.mark.parametrize("job,sql", [
    (plans.log_bounds, plans.LOG_BOUNDS_SQL),
    (plans.log_offsets_before, plans.LOG_OFFSETS_BEFORE_SQL),
    (plans.log_pending, plans.LOG_PENDING_SQL),
    (plans.resume_positions, plans.RESUME_POSITIONS_SQL),
    (plans.commit_offsets, plans.COMMIT_OFFSETS_SQL),
    (plans.consumer_lag_report, plans.CONSUMER_LAG_REPORT_SQL),
    (plans.log_compacted_view, plans.LOG_COMPACTED_VIEW_SQL),
    (plans.retry_duplicates, plans.RETRY_DUPLICATES_SQL),
    (plans.late_message_report, plans.LATE_MESSAGE_REPORT_SQL),
    (plans.hot_message_keys, plans.HOT_MESSAGE_KEYS_SQL),
    (plans.message_log_minute_counts, plans.TOPIC_MINUTE_COUNTS_SQL),
    (plans.topic_partition_skew, plans.TOPIC_PARTITION_SKEW_SQL),
])
def test_log_jobs_match_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_decode_matches_python(spark, odd, duck_odd):
    raw = duck_odd.execute('SELECT topic, partition, "offset", key, value, "timestamp" FROM message_log').fetchall()
    dec = [(t, p, o, None if k is None else bytes(k).decode("utf-8", "replace"),
            None if v is None else bytes(v).decode("utf-8", "replace"), ts) for t, p, o, k, v, ts in raw]
    assert_same_rows(plans.message_decode(spark, odd).collect(), dec)


def test_key_cardinality_within_bound(spark, odd, duck_odd):
    exact = {(t, p): n for t, p, n in duck_odd.execute(
        "SELECT topic, partition, count(DISTINCT key) FROM message_log GROUP BY 1, 2").fetchall()}
    got = {(r.topic, r.partition): r.approx_keys for r in plans.approx_message_key_cardinality(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n


def test_publish_numbers_each_partition_from_zero(spark, odd, duck_odd):
    rows = plans.publish_messages(spark, odd, partitions=5).collect()
    lines = sorted(v for (v,) in duck_odd.execute("SELECT value FROM purchase_lines").fetchall())
    assert sorted(bytes(r.value).decode("utf-8") for r in rows) == lines
    assert all(r.key is None and r.topic == "purchase-feed" for r in rows)
    per_part: dict = {}
    for r in rows:
        per_part.setdefault(r.partition, []).append(r.offset)
    for offsets in per_part.values():
        assert sorted(offsets) == list(range(len(offsets)))


@pytest.mark.parametrize("block", [1, 2, 1 << 20])
def test_drain_rounds_cover_gaps_and_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(log, "ROUND_BLOCK", block)
    rows = [(None, None, "t", 0, o, 0) for o in [3, 4, 5, 9, 10, 20]] + [(None, None, "t", 1, o, 0) for o in [0, 1]]
    starts = spark.createDataFrame([("t", 0, 4), ("t", 1, 5)], "topic string, partition int, start_offset bigint")
    got = sorted(tuple(r) for r in log.drain_rounds(messages(spark, rows), starts, 3).collect())
    assert got == [
        (0, "t", 0, 4, 7, 2), (1, "t", 0, 7, 10, 1), (2, "t", 0, 10, 13, 1),
        (3, "t", 0, 13, 16, 0), (4, "t", 0, 16, 19, 0), (5, "t", 0, 19, 21, 1),
    ]


def test_many_tasks_fill_each_log_partition_without_gaps(spark):
    lines = spark.range(0, 1000, 1, 7).where("id % 10 < 7 AND id NOT BETWEEN 150 AND 290").select(F.col("id").cast("string").alias("value"))
    numbered = assign_offsets(keyless_messages(lines, "feed"), 3)
    rows = numbered.collect()
    assert sorted(int(r.value) for r in rows) == sorted(int(r.value) for r in lines.collect())
    for partition in range(3):
        offsets = sorted(r.offset for r in rows if r.partition == partition)
        assert offsets == list(range(len(offsets))) and abs(len(offsets) - len(rows) / 3) <= 7
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert assign_offsets(keyless_messages(lines.limit(0), "feed"), 3).count() == 0


def test_second_publish_returns_its_own_messages(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",)], "value string")
    assert publish_to_table(spark, lines, "007", f"{scratch}/log", 2).count() == 2
    again = publish_to_table(spark, lines, "007", f"{scratch}/log", 2)
    assert again.count() == 2 and {r.topic for r in again.collect()} == {"007"}


def test_start_offsets_name_empty_partitions(spark):
    positions = spark.createDataFrame([("t", 1, 7)], "topic string, partition int, start_offset bigint")
    assert json.loads(starting_offsets_json(positions, {"t": 3})) == {"t": {"0": -2, "1": 7, "2": -2}}


def test_positions_carry_their_own_metadata(spark):
    commits = spark.createDataFrame([("g", "t", 0, 5, "old"), ("h", "t", 0, 1, None)], "group_id string, topic string, partition int, next_offset bigint, metadata string")
    new = spark.createDataFrame([("t", 0, 3, "a"), ("t", 1, 4, "b")], "topic string, partition int, next_offset bigint, metadata string")
    got = {tuple(r) for r in log.store_positions(commits, "g", new).collect()}
    assert got == {("g", "t", 0, 3, "a"), ("g", "t", 1, 4, "b"), ("h", "t", 0, 1, None)}


def test_messages_decode_by_given_functions(spark):
    rows = messages(spark, [(None, b"\x00\x01", "t", 0, 1, 0)])
    assert log.decode_messages(rows, value=lambda c: F.hex(c)).first().value == "0001"
