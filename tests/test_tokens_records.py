"""Token counting and the cached person-record job."""

from __future__ import annotations

import pytest

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import records, tokens
from tidewater.plans import records as record_plans
from tidewater.plans import tokens as plans

LINES = ["a,b,a", "a,,b", "b,,", ",a", "", ",,,", "A, a", '"a,b"']


def lines_frame(spark):
    return spark.createDataFrame(
        [("f.csv", i + 1, v) for i, v in enumerate(LINES)], "path string, line_no bigint, value string"
    )


def test_token_counts_of_worked_lines(spark):
    got = {r.token: r.n for r in tokens.token_count(lines_frame(spark)).collect()}
    assert got == {"a": 4, "b": 3, "": 3, "A": 1, " a": 1, '"a': 1, 'b"': 1}


def test_positions(spark):
    got = sorted(tuple(r) for r in tokens.explode_tokens(lines_frame(spark)).collect())
    assert ("f.csv", 4, 1, "") in got and ("f.csv", 4, 2, "a") in got
    assert not [r for r in got if r[1] == 6]
    assert ("f.csv", 5, 1, "") in got


def test_top_k_ties_by_token(spark):
    got = [tuple(r) for r in tokens.top_k(tokens.token_count(lines_frame(spark)), 3).collect()]
    assert got == [(1, "a", 4), (2, "", 3), (3, "b", 3)]


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    a = tokens.token_count(lines.repartition(1)).collect()
    b = tokens.token_count(lines.repartition(13)).collect()
    assert_same_rows(a, b)
    total = sum(r.n for r in a)
    assert total == tokens.tokens(lines).count()


@pytest.mark.parametrize("job,sql", [
    (plans.token_count, plans.TOKEN_COUNT_SQL),
    (plans.explode_tokens, plans.EXPLODE_TOKENS_SQL),
    (plans.token_top_k, plans.TOKEN_TOP_K_SQL),
    (plans.approx_token_frequencies, plans.FREQUENT_TOKENS_SQL),
])
def test_token_jobs_match_sql(spark, sf001, duck_sf001, job, sql):
    assert_matches_sql(job(spark, sf001), duck_sf001, sql)


def test_cached_filter_count_take(spark):
    people = spark.createDataFrame(
        [(1, "mara", 41), (2, "mar", 30), (3, "Mara", None), (1, "mara", 41)], "person_id bigint, name string, age int"
    )
    result = records.cached_filter_count_take(people, "name", "mara", 1)
    try:
        assert sorted(tuple(r) for r in result.matches.collect()) == [(1, "mara", 41), (1, "mara", 41)]
        assert result.count == 4
        assert len(result.preview) == 1
        assert records.filter_equals(people, "name", "mar ").count() == 0
    finally:
        result.release()


def test_people_job_on_odd_rows(spark, odd, duck_odd):
    frame = record_plans.people_cached_filter_count_take(spark, odd)
    assert_matches_sql(frame, duck_odd, record_plans.PEOPLE_NAMED_SQL)
    assert frame.side_outputs["count"] == duck_odd.execute("SELECT count(*) FROM people").fetchall()[0][0]
    assert len(frame.side_outputs["preview"]) == 1
