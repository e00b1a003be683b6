"""Grouping embeddings around centroids, exactly, with few distance computations.

Vectors are integers, so distances, ties and means are exact. Between rounds each vector keeps
bounds for the distances to its nearest and second-nearest centroid, and which these were. A vector
whose bounds don't overlap after the centroids moved stays where it is. For the others the search
starts at the closer of the two remembered centroids and goes through that one's neighbours, nearest
first, until they lie outside a ball that shrinks with the second-best distance found so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.plans.output import materialize

#: Bounds are floats: they give way by this much, so that rounding never decides.
ROOM = 1e-9
STATE = "vec_id long, vector array<long>, near int, second int, upper double, lower double, distance long"


def whole_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, vector``: each component x as floor(scale * x).

    Vectors of another length, or with null or non-finite components, are left out. So are those with
    a component too large for squared distances to fit 64 bits (2^27 for 64 components).
    """
    most = float(2 ** int(30.5 - np.log2(size) / 2))

    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) * scale < most, F.lit(False))

    kept = embeddings.where((F.size("embedding") == size) & F.forall("embedding", usable))
    return kept.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between equal rows of two matrices."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Search:
    """Finds the nearest centroid of many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.sqrt(np.stack([squared(centroids, c[None]) for c in centroids]).astype(float))
        np.fill_diagonal(gaps, -1.0)  # each one comes first among its own neighbours
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, 1) * (1 - ROOM)

    def nearest(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nearest and second-nearest centroids of the vectors and the squared distances to both.

        ``near`` and ``second`` are different guesses, ``first`` is the squared distance to ``near``. Of
        equal distances the smaller number comes first.
        """
        other = squared(vectors, self.centroids[second])
        swap = (other < first) | ((other == first) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        first, other = np.where(swap, other, first), np.where(swap, first, other)
        start, reach = near.copy(), np.sqrt(first) * (1 + ROOM)
        known = second.copy()
        left = np.arange(len(vectors))
        for place in range(1, len(self.centroids)):
            left = left[self.gaps[start[left], place] <= reach[left] + np.sqrt(other[left]) * (1 + ROOM)]
            if not len(left):
                break
            offered = self.neighbours[start[left], place]
            fresh = offered != known[left]
            at, offered = left[fresh], offered[fresh]
            found = squared(vectors[at], self.centroids[offered])
            wins = (found < first[at]) | ((found == first[at]) & (offered < near[at]))
            better = ~wins & ((found < other[at]) | ((found == other[at]) & (offered < second[at])))
            down, into = at[wins], at[better]
            second[down], other[down] = near[down], first[down]
            near[down], first[down] = offered[wins], found[wins]
            second[into], other[into] = offered[better], found[better]
        return near, second, first, other


def assign(state: DataFrame, centroids: np.ndarray, moved: np.ndarray, measure: bool = False) -> DataFrame:
    """Each vector's nearest centroid after the centroids ``moved`` by these distances.

    With ``measure`` the exact squared distance is found for all vectors, also those that stay.
    """
    k = len(centroids)
    search = state.sparkSession.sparkContext.broadcast(Search(centroids))
    furthest = np.array([np.delete(moved, i).max(initial=0.0) for i in range(k)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            near, second, upper, lower, distance = (batch.column(i).to_numpy().copy() for i in range(2, 7))
            upper = (upper + moved[near]) * (1 + ROOM)
            lower = (lower - furthest[near]) * (1 - ROOM)
            tried = np.arange(len(near)) if measure else np.flatnonzero(upper >= lower)
            distance[tried] = squared(vectors[tried], search.value.centroids[near[tried]])
            upper[tried] = np.sqrt(distance[tried]) * (1 + ROOM)
            tried = tried[(upper[tried] >= lower[tried]) & (k > 1)]
            if len(tried):
                near[tried], second[tried], distance[tried], other = search.value.nearest(vectors[tried], near[tried], second[tried], distance[tried])
                upper[tried], lower[tried] = np.sqrt(distance[tried]) * (1 + ROOM), np.sqrt(other) * (1 - ROOM)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (near, second, upper, lower, distance))], batch.schema.names)

    return state.mapInArrow(run, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays.

    Tasks add up their own vectors, so a few numbers per centroid are shuffled however many vectors it has.
    """
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            near = batch.column(0).to_numpy()
            vectors = batch.column(1).flatten().to_numpy().reshape(len(near), size)
            for i in np.unique(near).tolist():
                own = vectors[near == i]
                sums[i] = sums.get(i, 0) + np.append(own.sum(0), len(own))
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.int64()))], ["near", "sums"])

    parts = state.select("near", "vector").mapInArrow(run, "near int, sums array<long>").select("near", F.posexplode("sums"))
    totals: dict[int, dict[int, int]] = {}
    for r in parts.groupBy("near", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect():
        totals.setdefault(r["near"], {})[r["pos"]] = int(r["total"])
    out = centroids.copy()
    for i, total in totals.items():
        out[i] = [total[j] // total[size] for j in range(size)]
    return out


def cluster(embeddings: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Each usable vector's centroid after some rounds of moving the centroids to their vectors' means.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all), ``centroid_sha256`` (of the components in decimal, joined by commas).

    :func:`whole_vectors` says which vectors are usable and how they become integers. Repeated rows
    count each time; ties go to the smaller centroid number. With fewer than ``k`` vectors each is a
    centroid of its own at first; without any, the result is empty. Sums beyond 64 bits give null.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, size, scale)
    start = vectors.select("*", F.lit(0).alias("near"), F.lit(1).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"), F.lit(0).cast("long").alias("distance"))
    state = materialize(spark, start, "centroids", "vectors")
    centroids = first_centroids(state, k, seed)
    if not len(centroids):
        names = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], names)
    moved = np.zeros(len(centroids))
    for _ in range(rounds):
        state = materialize(spark, assign(state, centroids, moved), "centroids", "state")
        after = means(state, centroids)
        centroids, moved = after, np.sqrt(squared(after, centroids).astype(float)) * (1 + ROOM)
    last = materialize(spark, assign(state, centroids, moved, measure=True).select("vec_id", "near", "distance"), "centroids", "assigned")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    named = spark.createDataFrame(list(enumerate(digests)), "near int, centroid_sha256 string")
    sums = last.groupBy("near").agg(F.try_sum("distance").alias("cluster_inertia"))
    sums = sums.join(named, "near").crossJoin(last.agg(F.try_sum("distance").alias("inertia")))
    return last.join(F.broadcast(sums), "near").select("vec_id", F.col("near").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
