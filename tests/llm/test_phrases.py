"""Phrases against plain Python counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.llm import phrases
from tidewater.plans.output import materialize


def plain(rows, most_words, least, covered, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        sizes[lang] += 0
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang] += len(words)
            for k in range(1, most_words + 1):
                counts[lang].update(words[i : i + k] for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                inside |= {p[i : i + k] for i in range(len(p) - k + 1) if 100 * a >= covered * candidates[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    words = "a b c d New YORK times éa Éa x-y ( ) don't 中文  z".split(" ")
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(pick.randrange(120))) for _ in range(300)]
    out = [(i, t, pick.choice(["en", "de", None, "und"])) for i, t in enumerate(texts)]
    return [*out, (900, None, "en"), (901, "", "en"), (902, " \n .", "fr"), (903, "one two", "it"), (None, "a b", "en"), out[5], out[5]]


@pytest.mark.parametrize(("most_words", "least", "top"), [(3, 10, 2000), (4, 3, 50), (2, 1, 7)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, most_words, least, top):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS n", "2 AS block", "3 AS id").repartition(3)
    assert_same_rows(phrases.phrases(docs, most_words, least, 50, top).collect(), plain(rows, most_words, least, 50, top))


def test_no_phrases(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for none in (docs.limit(0), docs.where("doc_id > 899")):
        assert phrases.phrases(none).count() == 0


def test_tiles_count_every_pair(monkeypatch):
    monkeypatch.setattr(phrases, "DENSE", 500)
    random = np.random.default_rng(3)
    a, b = (np.minimum(random.zipf(1.3, 60_000), 1 << 31) - 1 for _ in range(2))
    pairs, n = phrases.tiled_counts(a << 32 | b)
    assert dict(zip(pairs.tolist(), n.tolist(), strict=True)) == Counter((a << 32 | b).tolist()) and len(set(pairs.tolist())) == len(pairs)


def test_counting_pairs_needs_little_memory(spark):
    blocks = [np.random.default_rng(i).integers(0, 100_000, 1 << 20, dtype=np.int32).tobytes() for i in range(9)]

    class Blocks:
        """Stands for the table of blocks, to run its task here."""

        def select(self, _):
            return self

        def mapInArrow(self, run, _):
            self.run = run
            return spark.createDataFrame([], "pair long, n long")

    table = Blocks()
    phrases.count_neighbours(table, 10)
    tracemalloc.start()
    total = sum(pc.sum(batch["n"]).as_py() for batch in table.run(pa.RecordBatch.from_pydict({"codes": [x]}) for x in blocks))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 9 * ((1 << 20) - 1) and peak < 300 << 20


def test_blocks_are_read_a_few_at_a_time(spark):
    def codes(block):
        return np.random.default_rng(block).integers(0, 1000, 1 << 20, dtype=np.int32).tobytes()

    blocks = spark.range(12, numPartitions=1).select(F.col("id").alias("block"), F.udf(codes, "binary")("id").alias("codes"))
    meanings = spark.range(12_000).selectExpr("id DIV 1000 AS block", "id % 1000 AS key", "id % 1000 * 2000003 AS id")
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in phrases.relabel(spark, blocks, meanings, pairs=False).inputFiles()]
    rows = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(rows) == 12 and max(rows) <= 6


def test_scores_of_large_counts_are_exact(spark):
    pick = random.Random(5)
    rows = []
    for _ in range(500):
        left, right = (pick.randrange(1, 10**15) for _ in range(2))
        rows.append((min(left, right) - pick.randrange(min(left, right)), [left], [right]))
    got = spark.createDataFrame(rows, "n long, first array<long>, last array<long>").withColumn("cut", phrases.best_cut(2)).collect()
    assert all(r.cut.score == 1_000_000 * r.n**2 // (r.first[0] * r.last[0]) for r in got)
