"""Late messages and consumer lag on streams: the same rows as over the whole log at once, whatever the
order of files and however often the stream stops. Commits and messages in other orders are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import log
from tidewater.plans import streams as plans
from tidewater.streaming import partitions


class Map:
    """State of one key, as a stateful processor sees it."""

    def __init__(self):
        self.held = {}

    def getValue(self, key):
        return self.held.get(key)

    def updateValue(self, key, value):
        self.held[key] = value

    def iterator(self):
        return iter(list(self.held.items()))


@pytest.mark.parametrize("seed", range(30))
def test_messages_in_any_order_are_judged_alike(seed):
    random = np.random.default_rng(seed)
    offsets = np.sort(random.choice(400, 150, replace=False))
    times = offsets * 10 - random.integers(0, 2, 150) * random.integers(0, 600, 150)
    newest = np.maximum.accumulate(np.concatenate([[partitions.NEVER], times[:-1]]))
    want = {(o, t, n) for o, t, n in zip(offsets.tolist(), times.tolist(), newest.tolist(), strict=True) if n - t > 50}
    state = partitions.LateMessages(50, 64)
    state.messages, state.newest = Map(), Map()
    told, order = [], random.permutation(150) if seed % 3 else np.arange(150)
    for part in np.array_split(order, 9):
        found = state.add(offsets[part], times[part])
        told += [tuple(int(x) for x in r) for r in found.itertuples(index=False)]
    last = {}
    for o, t, n in told:
        last[o, t] = max(n, last.get((o, t), n))
    assert {(o, t, n) for (o, t), n in last.items()} == want and len(told) == len(set(told))


def watched(spark, frame, folder, parts):
    """Deal a table over files, one micro-batch each, in an order of their own."""
    for i in range(parts):
        frame.where(F.pmod(F.xxhash64("offset" if "offset" in frame.columns else "seq"), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)
        yield spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", "1").parquet(folder)


def test_late_message_stream(spark, odd, scratch):
    data = spark.read.parquet(f"{odd}/message_log.parquet")
    for stream in watched(spark, data, f"{scratch}/in", 3):  # stopped and started again after each file
        partitions.start_late_messages(stream, f"{scratch}/out", f"{scratch}/ck", chunk=500)
    got = partitions.late_messages(spark, f"{scratch}/out")
    assert_same_rows(got.drop("newest_before").collect(), log.late_messages(data).collect())


def test_consumer_lag_stream(spark, odd, scratch):
    data, commits, writes = (spark.read.parquet(f"{odd}/{x}.parquet") for x in ("message_log", "group_commits", "commit_writes"))
    for one, other in zip(watched(spark, data, f"{scratch}/log", 2), watched(spark, writes, f"{scratch}/writes", 2), strict=True):
        partitions.start_lag_report(one, other, commits, f"{scratch}/out", f"{scratch}/ck", chunk=500)
    want = log.lag_report(data, log.apply_commits(commits, writes))
    assert_same_rows(partitions.lag_report(spark, f"{scratch}/out").collect(), want.collect())


@pytest.mark.parametrize("job, sql", [(plans.late_message_stream, plans.LATE_MESSAGE_STREAM_SQL), (plans.consumer_lag_stream, plans.CONSUMER_LAG_STREAM_SQL)])
def test_jobs_match_sql(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)
