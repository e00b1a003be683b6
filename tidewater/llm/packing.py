"""Packing tokenized documents into fixed-length training sequences, best fit decreasing.

Documents of one length are alike to the packer, so it packs counts: the lengths' histogram,
of at most ``capacity`` rows, is all that it needs, however many documents there are. The
documents then look up their places by length and number.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.encode import encoder
from tidewater.llm.words import parts
from tidewater.plans.output import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Open sequences by remaining capacity, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.width)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(self.width)]

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open sequence that takes ``length`` more tokens."""
        node = length + self.width
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.width

    def _count(self, remaining: int, change: int) -> None:
        node = remaining + self.width
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, remaining: int, first: int, count: int) -> None:
        if remaining and count:
            self.runs[remaining].append((first, count))
            self._count(remaining, count)

    def take(self, remaining: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences in a row of numbers with this remaining capacity."""
        first, count = self.runs[remaining].pop()
        taken = min(count, most)
        if taken < count:
            self.runs[remaining].append((first + taken, count - taken))
        self._count(remaining, -taken)
        return first, taken


def best_fit(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where best fit decreasing puts ``histogram[length]`` items of each length.

    Rows of (length, first item, first sequence, items a sequence, offset): from the first item
    of that length on, items go to consecutive sequences, so many to each, starting at the offset.
    """
    bins, opened, rows = OpenBins(capacity), 0, []
    for length in sorted(histogram, reverse=True):
        item, left = 0, histogram[length]
        while left:
            remaining = bins.tightest(length)
            if remaining is None:
                each = capacity // length
                bins.put(capacity, opened, -(-left // each))
                opened += -(-left // each)
                continue
            each = min(remaining // length, left)
            first, count = bins.take(remaining, left // each)
            rows.append((length, item, first, each, capacity - remaining))
            bins.put(remaining - each * length, first, count)
            item, left = item + count * each, left - count * each
    return np.array(rows, np.int64).reshape(-1, 5)


def encode_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those over ``capacity`` tokens, the first piece taking the odd rest.

    A null or empty text is its end id alone. Columns of the same name as the result's are not
    carried over. ``task`` and ``nth`` number the pieces of each length within a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in parts(batches):
            ids, bounds = encoder(tokenizer).encode(batch.column(1), end_id)
            total = np.diff(bounds)
            pieces = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = total - (pieces - 1) * capacity
            start = np.where(piece, head[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece, capacity, head[doc])
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(doc), np.int64)
            nth[order] = seen[ranked] + np.arange(len(doc)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(length, minlength=capacity + 1)
            begin = bounds[doc] + start
            cut = [ids[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            crc = [zlib.crc32(x.astype("<u4")) for x in cut]
            columns = [batch.column(0).take(pa.array(doc)), piece.astype(np.int32), start, length, crc, np.full(len(doc), task), nth]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            if keep_ids:
                columns.append(pa.array([x.astype(np.int32) for x in cut], pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)

    schema = f"{PIECE_SCHEMA}, task long, nth long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit decreasing finds.

    One row per piece of a document: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` and, if asked for, the piece's ``ids``. Only documents longer than a sequence are
    cut. Rows that repeat a ``doc_id`` are packed each for itself; a null ``doc_id`` stays null;
    no documents give no rows. ``tokenizer`` defaults to a byte-level BPE file in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(spark, encode_pieces(docs, tokenizer, end_id, capacity, keep_ids), "packing", "pieces")
    counts = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(spark, counts.select("length", "task", "count", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "packing", "counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(best_fit(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, item = (batch.column(batch.schema.get_field_index(x)).to_numpy() for x in ("length", "item"))
            row = np.zeros(len(item), np.int64)
            for size in np.unique(length).tolist():
                own = np.flatnonzero(length == size)
                row[own] = first[size] + np.searchsorted(rows[first[size] : first[size + 1], 1], item[own], "right") - 1
            _, start, sequence, each, offset = rows[row].T
            kept = [i for i, x in enumerate(batch.schema.names) if x != "item"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(sequence + (item - start) // each), pa.array(offset + (item - start) % each * length)],
                [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"],
            )

    numbered = pieces.join(counts.select("length", "task", "before"), ["length", "task"]).withColumn("item", F.col("before") + F.col("nth"))
    ids = ["ids"] * keep_ids
    schema = PIECE_SCHEMA + ", ids array<int>" * keep_ids + ", sequence_id long, offset long"
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", *ids, "item").mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token sequences themselves, from ``pack(..., keep_ids=True)``: ``sequence_id, ids``."""
    held = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(held, lambda x: x["ids"])).alias("ids"))
