"""Comparing Spark results with expected rows as multisets."""

from __future__ import annotations

import datetime as dt
import math


def norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return str(value)
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(x) for x in value)
    return value


def canon(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want, limit: int = 5) -> None:
    g, w = canon(got), canon(want)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only got {sorted(gs - ws, key=repr)[:limit]}; "
            f"only expected {sorted(ws - gs, key=repr)[:limit]}"
        )


def assert_matches_sql(frame, con, sql: str) -> None:
    assert_same_rows(frame.collect(), con.execute(sql).fetchall())
