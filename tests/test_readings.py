"""Typed records from messages and the last reading before an alarm. All messages are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, assert_same_rows
from tidewater.functions import be_int64, utf8_text
from tidewater.operators import keyed, log
from tidewater.plans import log as plans
from tidewater.plans import stores

GOOD = ['{"dev":"a","kwh":1.5,"seq":3}', ' {"seq":-9223372036854775808 , "kwh":2,"dev":"","x":{"q":1,"q":2}}\n', '{"dev":"é\\u0041\\n","kwh":1e2,"seq":0}',
        '{"dev":"a","kwh":-0.0,"seq":9223372036854775807}', '{"dev":"a","kwh":1,"seq":3,"kwh":1}', '{"dev":"a","kwh":12345678901234567890123456789012345678901234567890,"seq":1}']
BAD = ["", " ", "5", "null", '"x"', "[]", '[{"dev":"a","kwh":1,"seq":3}]', '{"dev":"a","kwh":1,"seq":3} x', '{"dev":"a","kwh":1,"seq":3}]', '{"dev":"a","kwh":1,"seq":3},',
       '{"dev":"a","kwh":1,"seq":3},{"/length":29}', '{"dev":"a","kwh":1,"seq":3},{}', '{"dev":"a","kwh":1,"seq":3', "{'dev':'a','kwh':1,'seq':3}", '{"dev":5,"kwh":1,"seq":3}',
       '{"dev":"a","kwh":"1","seq":3}', '{"dev":"a","kwh":1,"seq":3.0}', '{"dev":"a","kwh":1,"seq":3e0}', '{"dev":"a","kwh":1,"seq":9223372036854775808}', '{"dev":"a","kwh":1,"seq":"3"}',
       '{"dev":null,"kwh":1,"seq":3}', '{"kwh":1,"seq":3}', '{"Dev":"a","kwh":1,"seq":3}', '{"dev":"a","kwh":NaN,"seq":3}', '{"dev":"a","kwh":01,"seq":3}', '{"dev":"a","kwh":true,"seq":3}',
       '{"dev":"a","kwh":1,"seq":3,}', '{"dev":{"a":1},"kwh":1,"seq":3}', "{}", "OK"]


def messages(spark, values):
    rows = [(b"k\xff", v, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint").withColumn("timestamp", F.timestamp_seconds("offset"))


def test_values_are_checked_and_not_converted(spark):
    values = [*(x.encode() for x in GOOD + BAD), None, b'{"dev":"\xff","kwh":1,"seq":3}', b"\xef\xbb\xbf{}"]
    got = log.ingest(messages(spark, values)).orderBy("offset").collect()
    for text, row in zip(GOOD, got, strict=False):
        want = json.loads(text)
        assert (row.dev, row.kwh, row.seq, row.reject_reason, row.key) == (want["dev"], float(want["kwh"]), want["seq"], None, "k�"), text
    wrong = [(values[r.offset], r.reject_reason) for r in got[len(GOOD) :] if (r.dev, r.kwh, r.seq) != (None, None, None) or r.reject_reason != ("deleted" if values[r.offset] is None else "bad_value")]
    assert not wrong
    assert log.quarantined(messages(spark, values)).count() == len(values) - len(GOOD)


def test_decoders_are_the_callers_choice(spark):
    frame = messages(spark, [(7).to_bytes(8, "big"), b"x", None])
    got = log.ingest(frame, value=lambda c: F.when(F.octet_length(c) == 8, F.struct(be_int64(c).alias("count"))), key=lambda c: F.hex(c)).orderBy("offset").collect()
    assert [(r.key, r["count"], r.reject_reason) for r in got] == [("6BFF", 7, None), ("6BFF", None, "bad_value"), ("6BFF", None, "deleted")]


def test_ingest_of_the_log(spark, odd):
    def strict(value):
        try:
            found = json.loads(value.decode("utf-8"), parse_constant=lambda _: None)
        except ValueError:
            return None
        typed = isinstance(found, dict) and type(found.get("dev")) is str and type(found.get("kwh")) in (int, float) and type(found.get("seq")) is int
        return (found["dev"], float(found["kwh"]), found["seq"]) if typed and -(1 << 63) <= found["seq"] < 1 << 63 else None

    rows = spark.read.parquet(f"{odd}/message_log.parquet").where("topic = 'meter.readings'").withColumn("text", utf8_text("key")).collect()
    want = []
    for r in rows:
        found = strict(bytes(r.value)) if r.value is not None else None
        want.append((r.partition, r.offset, r.text, r.timestamp, *(found or (None, None, None)), None if found else "deleted" if r.value is None else "bad_value"))
    assert_same_rows(plans.meter_readings_ingest(spark, odd).collect(), want)


@pytest.mark.parametrize("slot_seconds", [1, 7, 3600])
def test_last_reading_equals_a_full_search(spark, slot_seconds):
    pick = random.Random(slot_seconds)

    def some(n, p):
        return [(pick.choice([b"a", b"a", b"a", b"b", b"", b"lone" if p else b"c", None]), pick.choice([b"x", b"", None]), "t", pick.randrange(3), i, pick.randrange(60)) for i in range(n)]

    schema = "key binary, value binary, topic string, partition int, offset bigint, s int"
    alarms, readings = some(150, 0), some(200, 1)
    frames = [spark.createDataFrame(x, schema).withColumn("timestamp", F.timestamp_seconds("s")).drop("s").repartition(3) for x in (alarms, readings)]
    want = []
    for key, _, _, partition, offset, s in alarms:
        best = max(((t, p, o, v) for k, v, _, p, o, t in readings if k == key is not None and v is not None and t <= s), default=(None,) * 4, key=lambda x: x[:3])
        want.append((partition, offset, key, s, *best))
    got = log.last_readings(*frames, slot_seconds).withColumns({c: F.unix_seconds(c) for c in ("timestamp", "reading_time")})
    assert_same_rows(got.collect(), want)


def test_last_reading_shuffles_messages_once(spark, sf001, capsys):
    frame = plans.alarm_last_reading(spark, sf001)
    frame.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan and "Python" not in plan


@pytest.mark.parametrize("job, sql", [
    (plans.alarm_last_reading, plans.ALARM_LAST_READING_SQL),
    (plans.commit_writes_apply, plans.COMMIT_WRITES_APPLY_SQL),
    (plans.group_seek_to_time, plans.GROUP_SEEK_TO_TIME_SQL),
    (stores.store_value_history, stores.STORE_VALUE_HISTORY_SQL),
    (plans.subscription_start_offsets, plans.SUBSCRIPTION_START_OFFSETS_SQL),
])
def test_jobs_match_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_start_offsets_as_reader_option(spark):
    starts = spark.createDataFrame([("g", "a", 0, 5), ("g", "a", 10, 0), ("g", "b.c", 2, 7), ("h", "a", 0, 1)], "group_id string, topic string, partition int, start_offset bigint")
    got = {r.group_id: json.loads(r.starting_offsets) for r in log.reader_offsets(starts).collect()}
    assert got == {"g": {"a": {"0": 5, "10": 0}, "b.c": {"2": 7}}, "h": {"a": {"0": 1}}}


def test_history_of_an_entry_written_all_the_time(spark):
    pick = random.Random(3)
    writes = [("HSET", "h", pick.choice([None, "", "f"]), pick.choice("abc"), pick.randrange(90)) for _ in range(300)]
    kv, hashes = spark.createDataFrame([("h", "a")], "key string, value string"), spark.createDataFrame([("h", "f", "a")], "key string, field string, value string")
    want = [("kv", "h", None, "a", None, None)]
    for field in (None, "", "f"):
        steps = [(None, "a")] if field == "f" else []
        for seq in sorted({w[4] for w in writes if w[2] == field}):
            value = max(w[3] for w in writes if (w[2], w[4]) == (field, seq))
            if not steps or steps[-1][1] != value:
                steps.append((seq, value))
        want += [("hash", "h", field, v, s, e[0]) for (s, v), e in zip(steps, [*steps[1:], (None,)], strict=True)]
    frame = spark.createDataFrame(writes, "cmd string, key string, field string, value string, seq long")
    for chunk in (7, 1000):
        assert_same_rows(keyed.value_history(kv, hashes, frame, chunk).collect(), want)
        assert_same_rows(keyed.value_history(kv, hashes, frame, chunk, uncut=50).collect(), want)


@pytest.mark.parametrize("uncut", [0, 1000])
def test_history_with_repeats_and_without_places(spark, uncut):
    """A write without a sequence number has no place in its entry's history and stands alone."""
    writes = [("SET", "k", None, "b", 5), ("SET", "k", None, "b", 5), ("SET", "k", None, "x", None), ("SET", "k", None, "v", None), ("SET", "k", None, "b", 9), ("DEL", "k", None, "z", 7), ("SET", "", None, "n", 1)]
    kv, hashes = spark.createDataFrame([("k", "a")], "key string, value string"), spark.createDataFrame([], "key string, field string, value string")
    frame = spark.createDataFrame(writes, "cmd string, key string, field string, value string, seq long")
    want = [("kv", "k", None, "a", None, 5), ("kv", "k", None, "b", 5, None), ("kv", "k", None, "x", None, None), ("kv", "", None, "n", 1, None)]
    assert_same_rows(keyed.value_history(kv, hashes, frame, 3, uncut).collect(), want)


def test_history_of_short_entries_shuffles_them_once(spark, sf001):
    frame = stores.store_value_history(spark, sf001)
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(store") == 1
