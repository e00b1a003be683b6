"""Wide-column cells: decoding, latest reads, rendering, puts and trimming."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import assert_matches_sql, assert_same_rows
from tidewater.operators import cells
from tidewater.plans import cells as plans

CELLS = "row_key binary, family binary, qualifier binary, version bigint, value binary"


def cell(rk, fam, q, ver, val):
    return (rk.encode(), fam.encode(), q.encode(), ver, val if isinstance(val, bytes) else val.encode())


def store(spark):
    # Made-up cells; r4 holds a short counter and deliberately invalid UTF-8.
    return spark.createDataFrame([
        cell("r1", "f", "c1", 1, "old"), cell("r1", "f", "c1", 2, "new"),
        cell("r1", "f", "counter", 1, (42).to_bytes(8, "big")), cell("r1", "g", "a", 1, "Z"),
        cell("r2", "g", "counter", 1, (-1).to_bytes(8, "big", signed=True)),
        cell("r3", "f", "c2", 1, "y"), cell("r3", "f", "c10", 1, "x"),
        cell("r4", "f", "counter", 1, b"\x00\x01"), cell("r4", "f", "a", 1, b"\xc3\x28"),
        cell("r5", "f", "e", 1, b""),
    ], CELLS)


def requests(spark):
    keys = ["r1", "r2", "r3", "r3", "r9", "R1", "r4", "r5"]
    return spark.createDataFrame([(i, k.encode()) for i, k in enumerate(keys)], "request_id bigint, row_key binary")


def test_render_worked_rows(spark):
    got = {r.request_id: (r.rendered, r.status) for r in cells.bulk_get_render(store(spark), requests(spark)).collect()}
    assert got == {
        0: ("new(counter,42)Z", "ok"),
        1: ("(counter,-1)", "ok"),
        2: ("xy", "ok"),
        3: ("xy", "ok"),
        4: (None, "missing"),
        5: (None, "missing"),
        6: (None, "bad_counter"),
        7: ("", "ok"),
    }


def test_decode_every_version(spark):
    got = {(bytes(r.row_key), bytes(r.qualifier), r.version): r.text for r in cells.decode_cells(store(spark)).collect()}
    assert got[(b"r1", b"c1", 1)] == "old"
    assert got[(b"r1", b"counter", 1)] == "(counter,42)"
    assert got[(b"r2", b"counter", 1)] == "(counter,-1)"
    assert got[(b"r4", b"counter", 1)] is None
    assert got[(b"r4", b"a", 1)] == "�("


def test_latest_only_requested_rows(spark):
    got = sorted((bytes(r.row_key), bytes(r.family), bytes(r.qualifier), r.version) for r in cells.latest_cells(store(spark), requests(spark)).collect())
    assert (b"r1", b"f", b"c1", 2) in got and (b"r1", b"f", b"c1", 1) not in got
    assert not [r for r in got if r[0] == b"R1"]


def test_put_is_idempotent_and_picks_greatest_value(spark):
    muts = spark.createDataFrame([
        (b"r1", 2, [(b"f", b"c1", b"zz"), (b"f", b"c1", b"aa")]),
        (b"r7", 5, [(b"m", b"x", b"1")]),
        (b"r7", 5, [(b"m", b"x", b"1")]),
        (b"r8", 6, []),
    ], "row_key binary, version bigint, cells array<struct<family:binary,qualifier:binary,value:binary>>")
    once = cells.bulk_put(store(spark), muts)
    twice = cells.bulk_put(once, muts)
    assert_same_rows(once.collect(), twice.collect())
    got = {(bytes(r.row_key), bytes(r.qualifier), r.version): bytes(r.value) for r in once.collect()}
    assert got[(b"r1", b"c1", 2)] == b"zz" and got[(b"r7", b"x", 5)] == b"1"
    assert not [k for k in got if k[0] == b"r8"]
    assert once.count() == store(spark).count() + 1


def test_trim_keeps_newest(spark):
    got = sorted((bytes(r.row_key), bytes(r.qualifier), r.version) for r in cells.trim_versions(store(spark), 1).collect())
    assert (b"r1", b"c1", 2) in got and (b"r1", b"c1", 1) not in got


def brute_render(duck, sf_dir):
    """Rendering worked out in Python from the raw rows."""
    rows = duck.execute("SELECT row_key, family, qualifier, version, value FROM cell_store").fetchall()
    latest: dict = {}
    for rk, fam, q, ver, val in rows:
        key = (bytes(rk), bytes(fam), bytes(q))
        if key not in latest or ver > latest[key][0]:
            latest[key] = (ver, bytes(val))
    per_row: dict = {}
    for (rk, fam, q), (_, val) in latest.items():
        per_row.setdefault(rk, []).append((fam, q, val))
    out = {}
    for rk, cs in per_row.items():
        cs.sort()
        bad = any(q == b"counter" and len(v) != 8 for _, q, v in cs)
        if bad:
            out[rk] = (None, "bad_counter")
            continue
        parts = [f"(counter,{int.from_bytes(v, 'big', signed=True)})" if q == b"counter" else v.decode("utf-8", "replace") for _, q, v in cs]
        out[rk] = ("".join(parts), "ok")
    reqs = duck.execute("SELECT request_id, row_key FROM cell_requests").fetchall()
    return [(i, bytes(rk), *out.get(bytes(rk), (None, "missing"))) for i, rk in reqs]


def test_render_matches_python_on_odd_rows(spark, odd, duck_odd):
    assert_same_rows(plans.cell_bulk_get_render(spark, odd).collect(), brute_render(duck_odd, odd))


@pytest.mark.parametrize("job,sql", [
    (plans.cell_latest_get, plans.CELL_LATEST_GET_SQL),
    (plans.cell_bulk_put, plans.CELL_BULK_PUT_SQL),
    (plans.cell_version_trim, plans.CELL_VERSION_TRIM_SQL),
    (plans.cell_row_widths, plans.CELL_ROW_WIDTHS_SQL),
])
def test_cell_jobs_match_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2", "r6"]), st.sampled_from(["f", "g"]),
                          st.sampled_from(["a", "c1", "counter"]), st.integers(0, 4), st.binary(max_size=3)),
                min_size=1, max_size=8))
def test_get_after_put_returns_the_put(spark, puts):
    base = store(spark)
    muts = spark.createDataFrame(
        [(rk.encode(), 100 + ver, [(fam.encode(), q.encode(), val)]) for rk, fam, q, ver, val in puts],
        "row_key binary, version bigint, cells array<struct<family:binary,qualifier:binary,value:binary>>",
    )
    after = cells.bulk_put(base, muts)
    keys = spark.createDataFrame([(rk.encode(),) for rk, *_ in puts], "row_key binary")
    got = {(bytes(r.row_key), bytes(r.family), bytes(r.qualifier)): (r.version, bytes(r.value))
           for r in cells.latest_cells(after, keys).collect()}
    newest: dict = {}
    for rk, fam, q, ver, val in puts:
        key = (rk.encode(), fam.encode(), q.encode())
        cand = (100 + ver, val)
        if key not in newest or cand > newest[key]:
            newest[key] = cand
    for key, want in newest.items():
        assert got[key] == want


def test_text_decode_matches_python_on_odd_rows(spark, odd, duck_odd):
    rows = duck_odd.execute("SELECT row_key, family, qualifier, version, value FROM cell_store").fetchall()

    def text(q, v):
        v = bytes(v)
        if bytes(q) == b"counter":
            return f"(counter,{int.from_bytes(v, 'big', signed=True)})" if len(v) == 8 else None
        return v.decode("utf-8", "replace")

    want = [(bytes(rk), bytes(f), bytes(q), ver, text(q, v)) for rk, f, q, ver, v in rows]
    assert_same_rows(plans.cell_text_decode(spark, odd).collect(), want)


def test_cells_as_sql_table(spark, odd):
    plans.cell_sql_table(spark, odd)
    newest, rows = {}, set()
    for r in spark.read.parquet(f"{odd}/cell_store.parquet").collect():
        rows.add(bytes(r.row_key))
        column = (bytes(r.row_key), bytes(r.family).decode("latin-1"), bytes(r.qualifier).decode("latin-1"))
        newest[column] = max(newest.get(column, (-(1 << 63), b"")), (r.version, bytes(r.value)))

    def read(row, family, qualifier, kind):
        value = newest.get((row, family, qualifier), (0, None))[1]
        if value is None or (kind == "integer" and len(value) != 8):
            return None
        return value.decode("utf-8", "replace") if kind == "text" else int.from_bytes(value, "big", signed=True)

    want = [(row, *(read(row, *c) for c in plans.SQL_COLUMNS.values())) for row in rows]
    assert_same_rows(spark.sql("SELECT * FROM cells_by_row").collect(), want)
    few = spark.sql("SELECT f_counter FROM cells_by_row WHERE g_name IS NOT NULL")
    at = list(plans.SQL_COLUMNS).index
    assert_same_rows(few.collect(), [(r[1 + at("f_counter")],) for r in want if r[1 + at("g_name")] is not None])
