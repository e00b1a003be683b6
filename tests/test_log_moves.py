"""Messages read again and logs with other numbers of partitions. Commits that jump about are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import log as ops
from tidewater.plans import log


def test_redelivered_messages_match_sql(spark, sf001, odd, duck_sf001, duck_odd):
    for tables, con in ((sf001, duck_sf001), (odd, duck_odd)):
        assert_matches_sql(log.redelivered_messages(spark, tables), con, log.REDELIVERED_MESSAGES_SQL)


def test_positions_that_jump_about(spark):
    random.seed(4)
    held = [o for o in range(60) if o % 7]
    start = [("g", "t", 0, 20)]
    writes = [("g", "t", 0, random.randrange(60), s // 2) for s in range(40)] + [("h", "t", 0, o, s) for s, o in enumerate([5, 9, 9, 14])]
    reads, at = [0] * 60, 20
    for *_, offset, _ in sorted((w for w in writes if w[0] == "g"), key=lambda w: (w[4], w[3])):
        for o in range(at, offset):
            reads[o] += 1
        at = offset
    want, first = [], 0
    for o in range(1, 61):
        if o == 60 or reads[o] != reads[first]:
            n = sum(first <= x < o for x in held)
            if reads[first] >= 2 and n:
                want.append(("g", "t", 0, first, o, reads[first], n))
            first = o
    key = "group_id string, topic string, partition int, next_offset long"
    rows = spark.createDataFrame([("t", 0, o) for o in held], "topic string, partition int, offset long")
    twice = spark.createDataFrame(writes * 2, f"{key}, seq long")
    assert_same_rows(ops.redelivered_ranges(rows, spark.createDataFrame(start, key), twice, chunk=8).collect(), want)


def test_repartitioned_log_keeps_messages_and_order(spark, sf001, odd):
    for tables in (sf001, odd):
        old = spark.read.parquet(f"{tables}/message_log.parquet")
        for new in (log.topic_repartition(spark, tables), ops.repartitioned(old, 5, chunk=64)):
            rows = new.collect()
            back = [(r.key, r.value, r.topic, r.old_partition, r.old_offset, r.timestamp) for r in rows]
            assert_same_rows(back, old.select("key", "value", "topic", "partition", "offset", "timestamp").collect())
            places, homes, last = {}, {}, {}
            for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.offset)):
                assert r.offset == places.get((r.topic, r.partition), 0)
                places[r.topic, r.partition] = r.offset + 1
                if r.key is not None:
                    key = r.topic, bytes(r.key)
                    assert homes.setdefault(key, r.partition) == r.partition
                    assert last.get((key, r.old_partition), -1) < r.old_offset
                    last[key, r.old_partition] = r.old_offset
    assert new.where(F.col("partition").between(0, 4)).count() == len(rows)
