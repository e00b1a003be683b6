"""Message counters in the cell table, with messages in several files and a stop between them."""

from __future__ import annotations

from collections import Counter

from helpers import assert_same_rows
from tidewater.operators import cells
from tidewater.plans import streams as plans
from tidewater.streaming import stores


def _want(log, store):
    held = {}
    for r in sorted(store, key=lambda r: r.version):
        if bytes(r.family) == b"f" and bytes(r.qualifier) == b"counter":
            held[bytes(r.row_key)] = bytes(r.value)
    seen = Counter(bytes(r.key) for r in log if r.key is not None)
    old = {key: int.from_bytes(v, "big", signed=True) if len(v) == 8 else None for key, v in held.items()}
    return [(key, None if old.get(key, 0) is None else old.get(key, 0) + seen[key]) for key in {*old, *seen}]


def test_counters_of_the_tables(spark, sf001, odd):
    for tables in (sf001, odd):
        log, store = (spark.read.parquet(f"{tables}/{x}.parquet").collect() for x in ("message_log", "cell_store"))
        assert_same_rows(plans.message_counter_cells(spark, tables).collect(), _want(log, store))


def test_a_stop_neither_loses_nor_repeats_messages(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/message_log.parquet")
    store = spark.read.parquet(f"{odd}/cell_store.parquet")
    for _ in range(2):
        log.repartition(3).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch}/log")
        stores.start_message_counts(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    raised = cells.raised_counters(store, stores.message_counts(spark, f"{scratch}/out"))
    want = _want(log.collect() * 2, store.collect())
    assert_same_rows(raised.select("row_key", "counter").collect(), want)
    after = cells.put_cells(store, cells.counter_cells(raised))
    assert_same_rows([(r.row_key, r.counter) for r in cells.raised_counters(after, stores.message_counts(spark, f"{scratch}/out").limit(0)).collect()], want)
    others = "NOT (family = X'66' AND qualifier = CAST('counter' AS BINARY))"
    assert_same_rows(after.where(others).collect(), store.where(others).select(*after.columns).collect())
