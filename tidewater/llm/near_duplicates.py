"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each document's shingles are sketched by fast similarity sketching: in every round each
   shingle falls into one of the sketch's bins, a bin keeps the least hash of its first round, and
   rounds go on until all bins are full (the last rounds fill one given bin each).
2. Documents that agree in a band of the sketch meet in a bucket, where two bits of each bin
   tell which of them can be similar. These links join documents into families.
3. Inside a family all full sets are compared, in blocks, and only links found so count.

Documents with equal sets are one class throughout, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components, connect
from tidewater.llm.groups import Links, pair_blocks, sketch_links, sorted_groups
from tidewater.llm.sides import join_small
from tidewater.llm.words import LOWER, mix, scan_words, shingles
from tidewater.plans.output import materialize

#: Bands and bins in each. Of pairs with 80 % shared shingles, 1 in 5,000 shares no band; with 85 %, 1 in 500,000.
BANDS, ROWS = 28, 6
BINS = BANDS * ROWS
#: How far a sketch may understate a similarity of 80 % or more: over four standard errors.
ERROR = 0.15


def sketch(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``BINS`` hashes for each set ``elements[bounds[i]:bounds[i + 1]]``; sets are not empty."""
    out = np.full((len(bounds) - 1, BINS), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    for turn in range(2 * BINS):
        value = mix(elements + np.uint64((turn + 1) * 0xD1B54A32D192ED03 & (1 << 64) - 1))
        place = (value >> np.uint64(40)) % np.uint64(BINS) if turn < BINS else np.uint64(turn - BINS)
        ranked = np.uint64(turn) << np.uint64(54) | mix(value) >> np.uint64(10)
        np.minimum.at(out.reshape(-1), owner * BINS + place.astype(np.int64), ranked)
        unfilled = (out == np.iinfo(np.uint64).max).any(1)
        if not unfilled.any():
            break
        left = unfilled[owner]
        elements, owner = elements[left], owner[left]
    return out


def word_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as hashes."""
    words, _, bounds = scan_words(texts, LOWER)
    return [np.unique(shingles(words[a:b], min(size, b - a))) if b > a else words[:0] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's set in short: its size, a digest, the sketch's bands and two bits of each bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                sets = word_sets(batch.column(1), size)
                lengths = np.array(list(map(len, sets)))
                full = np.flatnonzero(lengths)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                bits = np.zeros((len(sets), -(-BINS // 32) * 8), np.uint8)
                if len(full):
                    found = sketch(np.concatenate(sets), np.concatenate([[0], np.cumsum(lengths[full])]))
                    band = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for row in range(ROWS):
                        band = mix(band + found[:, row::ROWS])
                    bands[full] = band
                    pairs = (mix(found) & np.uint64(3)).astype(np.uint8).reshape(len(full), -1, 4)
                    bits[full, : BINS // 4] = pairs @ np.array([1, 4, 16, 64], np.uint8)
                digest = [[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array(lengths, pa.int64()), *(pa.array(x.view(np.int64)) for x in np.array(digest, np.uint64).T.copy()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
                        pa.array([x.tobytes() for x in bits], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "digest2", "bands", "bits"],
                )

    schema = "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>, bits binary"
    return docs.mapInArrow(run, schema)


def full_sets(docs: DataFrame, families: DataFrame, size: int) -> DataFrame:
    """The whole sets of the documents in families, once for each block they are compared in: ``block, doc_id, shingles``.

    Sets take more room than texts, so those of the few documents concerned are made anew, not stored for all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                sets = pa.array([x.tobytes() for x in word_sets(batch.column(1), size)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sets], ["doc_id", "blocks", "shingles"])

    blocks = pair_blocks(families).groupBy(F.col("id").alias("doc_id")).agg(F.collect_list("block").alias("blocks"))
    members = join_small(docs, blocks, "doc_id").select("doc_id", "text", "blocks")
    sets = members.mapInArrow(run, "doc_id long, blocks array<long>, shingles binary")
    return sets.select(F.explode("blocks").alias("block"), "doc_id", "shingles")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``bucket, id`` whose bucket has others too."""

    def every(group: Iterator[pa.RecordBatch]) -> Links:
        for batch in group:
            yield batch.column(0).to_numpy(), batch.column(1).to_numpy()

    return sorted_groups(buckets, "bucket", every, "bucket long, id long")


def _resemblance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of all pairs from two bits a bin, which agree by chance in a quarter of the cases."""
    differ = np.zeros((len(a), len(b)), np.int32)
    for i in range(a.shape[1]):
        x = a[:, None, i] ^ b[None, :, i]
        differ += np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return 1 - differ * (4 / 3 / BINS)


def exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the documents of each block with enough shared shingles; ``members`` has
    ``block, doc_id, shingles``."""

    def link(group: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = pa.Table.from_batches(list(group))
        ids = rows["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        size = np.array(list(map(len, sets)), np.int64)
        if len(sets) == 2:
            shared = np.array([[size[0], n := len(np.intersect1d(*sets, assume_unique=True))], [n, size[1]]])
        else:
            owner = np.repeat(np.arange(len(sets)), size)
            values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            often = np.cumsum(times > 1) - 1
            use = times[column] > 1
            owner, column = owner[use], often[column[use]]
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            shared = np.zeros((len(sets), len(sets)), np.int64)
            for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
                a, b = np.searchsorted(column, [start, start + 4096])
                some = np.zeros((len(sets), 4096), np.float32)
                some[owner[a:b], column[a:b] - start] = 1
                shared += (some @ some.T).astype(np.int64)
        near = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        yield ids, ids[connect(near)]

    return sorted_groups(members, "block", link).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The group of near duplicates that each document belongs to: ``doc_id, n_shingles, component_id, kept``.

    Words are lower-cased in A-Z. A document's set has its runs of ``size`` words or, with fewer
    words, all of them as one run. Two documents are linked if their shared shingles are
    ``percent`` % of all that they have. ``component_id`` is the least id that links reach and ``kept``
    marks its document. Texts that are null or have no words are linked with nothing. Rows that repeat an
    id with the same set give one row; a null id is left alone (kept, with a null component).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = materialize(spark, shingle_sets(docs, size), "near_duplicates", "sets")
    real = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    key = ["n_shingles", "digest", "digest2"]
    sketches = [F.any_value(x).alias(x) for x in ("bands", "bits")]  # equal sets have equal ones
    classes = materialize(spark, real.groupBy(*key).agg(F.min("doc_id").alias("first"), *sketches), "near_duplicates", "classes")

    # Most buckets hold one document, so sketches travel to the others only.
    shared = shared_buckets(classes.select(F.explode("bands").alias("bucket"), F.col("first").alias("id")))
    buckets = shared.join(classes.select(F.col("first").alias("id"), "bits"), "id").select("bucket", "id", "bits")
    found = sketch_links(buckets, _resemblance, percent / 100 - ERROR, 0.98)
    families = materialize(spark, components(found), "near_duplicates", "families")
    linked = components(exact_links(full_sets(docs, families, size), percent))

    groups = materialize(spark, linked.withColumnRenamed("id", "first"), "near_duplicates", "groups")
    ends = classes.select(*key, "first").join(groups, "first", "left").select(*key, F.coalesce("component_id", "first").alias("component_id"))
    slim = sets.select("doc_id", *key).distinct()
    out = slim.join(ends, key, "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
