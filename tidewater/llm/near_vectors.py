"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction and takes the vectors within a cap around it. Directions come from product
codes: after a random rotation the space is cut into two halves, each half has a list of random
directions, and every pair of them is a filter. So a million filters cost two short lists of
products, from which a vector's own filters are listed. Several codes with rotations of their own make
up for pairs that one of them parts. Vectors that meet in a filter and agree in enough random signs
make families, inside which all cosines are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components, connect
from tidewater.llm.groups import Links, pair_blocks, sketch_links, sorted_groups
from tidewater.llm.sides import join_small
from tidewater.llm.words import mix
from tidewater.plans.output import materialize

#: Codes with a rotation of their own, and the filters of each that take a vector.
ROTATIONS, FILTERS = 5, 10
#: Directions in each half of a code; their number follows the table, so that filters take few vectors each.
LEAST_CODES, MOST_CODES = 256, 4096
#: Vectors of fewer numbers are turned into a space of this size, where both halves see all of them.
LEAST_SIZE = 32
SIGNS = 256
#: Standard errors that the share of equal signs may fall short of the wanted one.
SLACK = 4.5


@lru_cache(maxsize=4)
def _codes(size: int, codes: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For vectors of one length, each code's rotation and the directions in its halves."""
    random = np.random.default_rng(size)
    space = max(size, LEAST_SIZE)
    out = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(random.normal(size=(space, space)))[0][:size]
        halves = [random.normal(size=(codes, n)).astype(np.float32) for n in (space - space // 2, space // 2)]
        out.append((rotation.astype(np.float32), *halves))
    return out


@lru_cache(maxsize=4)
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, SIGNS)).astype(np.float32)


def code_size(vectors: int) -> int:
    """Directions in each half of a code for a table of so many vectors: some 16 of them meet in a filter."""
    wanted = (vectors * FILTERS / 16) ** 0.5
    return int(min(MOST_CODES, max(LEAST_CODES, 2 ** np.ceil(np.log2(max(1.0, wanted))))))


def filters(vectors: np.ndarray, codes: int = LEAST_CODES) -> np.ndarray:
    """The filters that take each unit vector, one row per vector.

    A vector's caps are as high as leaves it in ``FILTERS`` of each code, so none is left without any.
    The highest sums of two lists are sums of the i-th and j-th highest of each with i * j <= ``FILTERS``.
    """
    ranks = np.arange(1, FILTERS + 1)
    i, j = np.nonzero(np.outer(ranks, ranks) <= FILTERS)
    size = vectors.shape[1]
    found = []
    for turn, (rotation, *halves) in enumerate(_codes(size, codes)):
        turned = vectors @ rotation
        best = []
        for part, directions in zip((turned[:, : halves[0].shape[1]], turned[:, halves[0].shape[1] :]), halves, strict=True):
            height = part @ directions.T
            top = np.argpartition(height, codes - FILTERS, axis=1)[:, codes - FILTERS :]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(height, top, 1), axis=1), 1)
            best.append((top, np.take_along_axis(height, top, 1)))
        (first, one), (second, other) = best
        taken = np.argpartition(-(one[:, i] + other[:, j]), FILTERS - 1, axis=1)[:, :FILTERS]
        pair = np.take_along_axis(first[:, i] * codes + second[:, j], taken, 1)
        found.append(mix(((size * ROTATIONS + turn) * codes**2 + pair).astype(np.uint64)))
    return np.concatenate(found, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1. Powers of two are taken out first, so squares of huge or tiny numbers stay in range."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 1 - np.bitwise_count(a[:, None, :] ^ b[None, :, :]).sum(2, dtype=np.int32) / SIGNS


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between embeddings: ``vec_id, n_links, component_id, kept``, one row per row of ``vec_id, embedding``.

    Two vectors are linked if their cosine, in double precision, is ``cosine`` or more. ``n_links``
    counts a vector's links, ``component_id`` is the least id that links reach, and ``kept`` marks its
    vector. Equal vectors are one class, compared once. Vectors that are null, empty or zero or hold
    null or non-finite numbers have no links, nor do vectors of different lengths with each other.
    Pairs are found with a probability that grows with the cosine. Of isolated pairs with a cosine of 0.905,
    at most 5 in 3,000 had no filter in common, for vectors of 2 to 1,536 numbers.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), value.alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keys = [F.xxhash64(F.lit(i), "embedding").alias(f"digest{i}") for i in (1, 2)]
    rows = materialize(spark, rows.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"), *keys), "near_vectors", "vectors")
    key = ["digest1", "digest2"]
    good = rows.where("embedding IS NOT NULL")
    classes = materialize(spark, good.groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "near_vectors", "classes")
    firsts = good.join(classes.select("id", "copies"), F.col("vec_id") == F.col("id")).select("id", "copies", "embedding").dropDuplicates(["id"])
    firsts = materialize(spark, firsts, "near_vectors", "firsts")
    codes = code_size(firsts.count())

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                for i in range(0, len(own), 1000):
                    some = batch.take(pa.array(own[i : i + 1000]))
                    x = some.column(1).flatten().to_numpy().reshape(-1, size)
                    x = unit(x).astype(np.float32)
                    signs = np.packbits(x @ _signs(size) > 0, axis=1)
                    bucket = filters(x, codes)
                    row, bucket = np.repeat(np.arange(len(x)), bucket.shape[1]), bucket.ravel()
                    bits = pa.array([s.tobytes() for s in signs], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), some.column(0).take(pa.array(row)), bits.take(pa.array(row))], ["bucket", "id", "bits"])

    buckets = firsts.select("id", "embedding").mapInArrow(listed, "bucket long, id long, bits binary")
    agree = 1 - np.arccos(cosine) / np.pi
    least = float(agree - SLACK * (agree * (1 - agree) / SIGNS) ** 0.5)
    families = materialize(spark, components(sketch_links(buckets, _agreement, least, 0.99)), "near_vectors", "families")

    def link(group: Iterator[pa.RecordBatch]) -> Links:
        rows = pa.Table.from_batches(list(group))
        ids, copies, part, whole = (rows[x].to_numpy() for x in ("id", "copies", "part", "whole"))
        x = rows["embedding"].combine_chunks()
        sizes = np.diff(x.offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            v = rows.take(pa.array(own))["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            v = unit(v)
            near = v @ v.T >= cosine
            np.fill_diagonal(near, False)
            counted = near & ((part[own][:, None] != part[own][None, :]) | whole.all())
            yield ids[own], ids[own][connect(near)], counted @ copies[own]

    members = join_small(firsts, pair_blocks(families), "id").select("block", "id", "part", "whole", "copies", "embedding")
    links = materialize(spark, sorted_groups(members, "block", link, "a long, b long, n long"), "near_vectors", "links")
    groups = components(links.select("a", "b"))
    others = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    ends = classes.join(others, "id", "left").join(groups, "id", "left")
    ends = ends.select(*key, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    unlinked = rows.where("embedding IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = good.select("vec_id", *key).join(ends, key).select("vec_id", "n_links", "component_id").union(unlinked)
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
