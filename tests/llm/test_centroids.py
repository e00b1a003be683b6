"""Clusters against plain Python. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from helpers import assert_same_rows
from tidewater.llm import centroids


def plain(rows, k, rounds, size, scale, seed):
    """Compare every vector with every centroid, in whole numbers of any length."""
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        middle = [[sum(x) // len(groups[j]) for x in zip(*groups[j], strict=True)] if j in groups else c for j, c in enumerate(middle)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {j: sum(d for _, d, o in found if o == j) for j in range(k)}
    return [(i, j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, middle[j])).encode()).hexdigest()) for i, d, j in found]


@pytest.mark.parametrize(("k", "size", "scale", "spread"), [(16, 8, 64, 0.3), (12, 3, 2, 2.0), (1, 4, 64, 1.0), (40, 2, 1, 9.0)])
def test_clusters_equal_a_full_comparison(spark, k, size, scale, spread):
    random = np.random.default_rng(k)
    places = random.normal(size=(9, size)) * 3 * spread
    rows = [(i, (places[i % 9] + random.normal(size=size) * spread).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[i][1]) for i in range(30)]  # copies tie with each other
    rows += [(2000, None), (2001, []), (2002, [1.0] * (size + 1)), (2003, [None] + [1.0] * (size - 1)), (2004, [math.nan] * size), (2005, [math.inf] * size), (2006, [0.0] * size)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    for rounds in (0, 1, 4):
        assert_same_rows(centroids.cluster(frame, k, rounds, size, scale, 1).collect(), plain(rows, k, rounds, size, scale, 1))


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(5, [1.0, 2.0], "x"), (6, [3.0, 2.0], "y")], "vec_id long, embedding array<float>, cluster string")
    assert {(r.vec_id, r.distance) for r in centroids.cluster(frame, size=2).collect()} == {(5, 0), (6, 0)}
    assert centroids.cluster(frame.limit(0), size=2).count() == 0
    assert centroids.cluster(frame, size=3).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
