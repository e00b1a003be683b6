"""Key-value and hash stores: worked cases, laws and SQL comparisons."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import keyed
from tidewater.plans import stores as plans

KV = "key string, value string"
WRITES = "cmd string, key string, field string, value string, seq bigint"


def test_upsert_worked_case(spark):
    kv = spark.createDataFrame([("a", "1"), ("b", "2")], KV)
    writes = spark.createDataFrame(
        [("SET", "b", None, "3", 1), ("SET", "b", None, "4", 2), ("SET", "c", None, "5", 1), ("HSET", "b", "f", "9", 9)],
        WRITES,
    )
    assert sorted(tuple(r) for r in keyed.kv_upsert(kv, writes).collect()) == [("a", "1"), ("b", "4"), ("c", "5")]


def test_equal_seq_goes_to_greatest_value(spark):
    kv = spark.createDataFrame([("k", "old")], KV)
    writes = spark.createDataFrame([("SET", "k", None, "Zeta", 5), ("SET", "k", None, "alpha", 5)], WRITES)
    assert keyed.kv_upsert(kv, writes).collect()[0].value == "alpha"


def test_hash_upsert_keeps_other_hashes(spark):
    hashes = spark.createDataFrame([("h1", "x", "1"), ("h1", "y", "2"), ("h2", "x", "9")], "key string, field string, value string")
    writes = spark.createDataFrame([("HSET", "h1", "y", "3", 1), ("HSET", "h1", "z", "4", 1), ("HSET", "h1", "Y", "5", 1)], WRITES)
    got = sorted(tuple(r) for r in keyed.hash_upsert(hashes, writes).collect())
    assert got == [("h1", "Y", "5"), ("h1", "x", "1"), ("h1", "y", "3"), ("h1", "z", "4"), ("h2", "x", "9")]


def test_lookups(spark):
    kv = spark.createDataFrame([(k, k.upper()) for k in ["u.1", "u.22", "ux1", "U.1", "a*b"]], KV)

    def pick(pattern):
        return sorted(r.key for r in keyed.kv_lookup(kv, pattern).collect())

    assert pick("u.*") == ["u.1", "u.22"]
    assert pick("u.?") == ["u.1"]
    assert pick("zz") == []
    assert pick("a*b") == ["a*b"]
    hashes = spark.createDataFrame([("h1", "x", "1"), ("h1", "y", "2"), ("h2", "x", "9")], "key string, field string, value string")
    got = sorted(tuple(r) for r in keyed.hash_read(hashes, ["h1", "h2", "h3", "h1"]).collect())
    assert got == [("h1", "x", "1"), ("h1", "y", "2"), ("h2", "x", "9")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "A"]), st.sampled_from(["1", "2", "x"]), st.integers(0, 3)), max_size=12))
def test_upsert_laws(spark, writes):
    kv = spark.createDataFrame([("a", "0"), ("z", "0")], KV)
    log = spark.createDataFrame([("SET", k, None, v, s) for k, v, s in writes], WRITES)
    once = keyed.kv_upsert(kv, log)
    twice = keyed.kv_upsert(once, log)
    assert_same_rows(once.collect(), twice.collect())
    shuffled = keyed.kv_upsert(kv, log.unionByName(log).repartition(5))
    assert_same_rows(once.collect(), shuffled.collect())
    expected = {"a": "0", "z": "0"}
    best: dict = {}
    for k, v, s in writes:
        if k not in best or (s, v) > best[k]:
            best[k] = (s, v)
    expected.update({k: v for k, (s, v) in best.items()})
    assert sorted(tuple(r) for r in once.collect()) == sorted(expected.items())


@pytest.mark.parametrize("job,sql", [
    (plans.kv_upsert, plans.KV_UPSERT_SQL),
    (plans.hash_upsert, plans.HASH_UPSERT_SQL),
    (plans.store_write_log_apply, plans.STORE_WRITE_LOG_APPLY_SQL),
    (plans.kv_pattern_read, plans.KV_PATTERN_READ_SQL),
    (plans.hash_multi_read, plans.HASH_MULTI_READ_SQL),
    (plans.kv_prefix_stats, plans.KV_PREFIX_STATS_SQL),
    (plans.hash_field_stats, plans.HASH_FIELD_STATS_SQL),
])
def test_store_jobs_match_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_exact_lookup_is_pushed_to_the_scan(spark, sf001, capsys):
    plans.kv_pattern_read(spark, sf001, "user:10").explain(mode="formatted")
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,user:10)]" in capsys.readouterr().out


def glob_match(pattern: str, key: str) -> bool:
    """Whole-key glob match by dynamic programming: '*' any run, '?' one code point."""
    reach = [True] + [False] * len(key)
    for ch in pattern:
        if ch == "*":
            seen = False
            for i in range(len(key) + 1):
                seen = seen or reach[i]
                reach[i] = seen
        else:
            reach = [False] + [reach[i] and (ch == "?" or ch == key[i]) for i in range(len(key))]
    return reach[-1]


ODD_CHARS = "a.:[]\\^$+(){}|*? é"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ODD_CHARS, max_size=5), min_size=1, max_size=12, unique=True),
       st.text(alphabet=ODD_CHARS, max_size=5))
def test_glob_lookup_matches_brute_force(spark, keys, pattern):
    kv = spark.createDataFrame([(k, "v") for k in keys], KV)
    got = sorted(r.key for r in keyed.kv_lookup(kv, pattern).collect())
    assert got == sorted(k for k in keys if glob_match(pattern, k))


def test_few_writes_leave_the_table_unshuffled(spark, scratch, capsys):
    spark.range(200_000).selectExpr("concat('k', id) AS key", "uuid() AS value").write.parquet(f"{scratch}/kv")
    spark.createDataFrame([("SET", "k7", None, "new", 1), ("SET", "other", None, "new", 1)], WRITES).write.parquet(f"{scratch}/writes")
    after = keyed.kv_upsert(spark.read.parquet(f"{scratch}/kv"), spark.read.parquet(f"{scratch}/writes"))
    assert sorted(r.key for r in after.where("value = 'new'").collect()) == ["k7", "other"]
    assert after.count() == 200_001
    after.explain()
    plan = capsys.readouterr().out
    assert "LeftOuter, BuildRight" in plan and "LeftSemi, BuildRight" in plan and "SortMergeJoin" not in plan.split("LeftSemi")[0]
