"""Corpus operators on rows that are rare but possible. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.llm import mixing, privacy, quality, sharding

HELPERS = ["_source", "_steps", "_shares", "_times", "_place", "_row", "_bits", "_cell", "_buckets", "depth", "prefix", "_heavy", "_parts", "_lang", "_size", "perplexity"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"the river ran under stone {i} " * (1 + i % 3), "en", "a" if i % 3 else None) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({name: F.lit(name) for name in HELPERS})


def test_columns_with_the_names_of_helpers_stay(docs):
    for out in (mixing.mix(docs), sharding.write_shards(docs, limit=2000), quality.classify(docs, docs.select("doc_id"))):
        kept = [x for x in HELPERS if x != "perplexity"]
        assert {tuple(r) for r in out.select(*kept).distinct().collect()} == {tuple(kept)}


def test_two_large_documents_that_share_a_long_hash_prefix(spark):
    sizes = spark.createDataFrame([(5 << 30, 900), ((5 << 30) + 1, 900), (7 << 40, 10)], "_bits long, _bytes long")
    buckets = sharding.split_buckets(sizes, 1000)
    assert sorted(r.depth for r in buckets.collect())[-2:] == [63, 63]


def test_shards_after_a_deep_split(spark, monkeypatch):
    """Documents 1 and 2 get hashes that differ in the last bit only."""
    place = F.xxhash64
    monkeypatch.setattr(sharding.F, "xxhash64", lambda *c: F.when(F.col("doc_id") < 3, F.col("doc_id") * 2 + (1 << 40)).otherwise(place(*c)))
    docs = spark.createDataFrame([(i, "x" * 700) for i in range(1, 40)], "doc_id long, text string")
    sums = Counter()
    out = sharding.assign_shards(docs, 1000).collect()
    for r in out:
        sums[r.shard] += r.n_bytes
    assert len(out) == 39 and max(sums.values()) <= 1000 and all(r.shard for r in out)


def test_copies_follow_the_poisson_distribution(spark):
    """Each document's number of copies, from its hash, against the distribution summed up in plain Python."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("xx").alias("text"), F.lit("a").alias("source"))
    for rate in (0.4, 3.0):
        got = Counter(r.doc_id for r in mixing.mix(docs, epochs=rate, seed=5).collect())
        bits = docs.select("doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id", F.lit(1)), 11).alias("u")).collect()
        for doc, u in bits:
            below, k, p = (u + 0.5) / 2**53, 0, math.exp(-rate)
            total = p
            while total <= below:
                k += 1
                p *= rate / k
                total += p
            assert got[doc] == k


def test_long_runs_of_digits_need_little_memory():
    text = "1" * 3_000_000 + " a@" + "b." * 100_000 + "c"
    tracemalloc.start()
    found = privacy.strict_spans(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x[0] for x in found] == ["email"] and peak < 60_000_000


def test_strict_formats_equal_their_definitions():
    pick = random.Random(9)
    parts = ["a", "Z.", "@", "@b.c", ".", "-", " ", "+", "(", ")", "1", "22", "255", "256", "4111 1111 1111 1111", "4111-1111", "é", "+1 212 555 0100", "10.0.0.1", "\n"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(x) <= 255 for x in text.split(".")) if kind == "ip" else 0, "card": 16 <= len(digits) <= 19 and privacy.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(12)))
        assert privacy.strict_spans(text) == [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if good(k, m.group())]


def test_no_text_is_impossible():
    """Counts in which each discount comes out as nothing still leave every byte a chance."""
    rows = pd.DataFrame([(order, 97, 4) for order in range(1, quality.ORDER + 1)], columns=["order", "code", "n"])
    shard = quality.Shard(rows, np.tile([0.0] + [quality.LEAST_TAKEN] * 3, (quality.ORDER + 1, 1)), np.ones(256, bool))
    assert np.isfinite(shard.log_probability(np.array([97, 98, 97 << 8 | 98]))).all()
