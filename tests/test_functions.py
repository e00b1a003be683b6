"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import be_int64, glob_regex, split_fields, utf8_text


def jvm_split(line: str) -> list[str]:
    """String.split(",") on the JVM: split everywhere, then drop trailing empty fields."""
    parts = line.split(",")
    if line == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


DECIMAL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)")


def test_split_fixed_cases(spark):
    cases = ["a,b,a", "a,,b", "b,,", ",a", "", ",,,", "A, a", '"a,b"', "x\r", "a,\r", ",a,", "a,b,,\r"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r.t for r in df.select(split_fields("v").alias("t")).collect()]
    assert got == [jvm_split(c) for c in cases]
    assert got[2] == ["b"] and got[5] == [] and got[4] == [""] and got[11] == ["a", "b", "", "\r"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=",a \r\n.é", max_size=8), min_size=1, max_size=40))
def test_split_matches_jvm_rule(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r.t for r in df.select(split_fields("v").alias("t")).collect()]
    assert got == [jvm_split(x) for x in lines]


def test_utf8_text_replaces_maximal_subparts(spark):
    # Deliberately corrupted byte strings, made up for this test.
    samples = [b"", b"ok", b"\xc3\x28\x41", b"\xe0\x80\x80", b"\xf0\x9f\x98", b"\xed\xa0\x80",
               b"\xf4\x90\x80\x80", b"\xc0\xaf", b"caf\xc3\xa9", bytes(range(0x7e, 0x90)), None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(samples)], "i int, b binary")
    got = {r.i: r.t for r in df.select("i", utf8_text("b").alias("t")).collect()}
    for i, b in enumerate(samples):
        assert got[i] == (None if b is None else b.decode("utf-8", "replace"))
    assert got[2] == "�(A"


def test_be_int64(spark):
    values = [0, 1, 42, -1, 2**63 - 1, -(2**63), 123456789012345, -987654321]
    rows = [(v.to_bytes(8, "big", signed=True),) for v in values] + [(b"\x00\x00\x00\x2a",), (b"",)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r.n for r in df.select(be_int64("b").alias("n")).collect()]
    assert got == values + [None, None]


def test_glob_regex(spark):
    keys = ["u.1", "u.22", "ux1", "a*b", "a?b", "a[b", "A.1", "", "ключ:1", "u.\n"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")

    def match(pattern):
        return sorted(r.k for r in df.where(F.col("k").rlike(glob_regex(pattern))).collect())

    assert match("u.*") == sorted(["u.1", "u.22", "u.\n"])
    assert match("u.?") == sorted(["u.1", "u.\n"])
    assert match("a[b") == ["a[b"]
    assert match("a?b") == sorted(["a*b", "a?b", "a[b"])
    assert match("ключ:?") == ["ключ:1"]
    assert match("*") == sorted(keys)
    assert match("zz") == []
