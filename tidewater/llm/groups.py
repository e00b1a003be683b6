"""Running a function over groups of rows that stream through tasks in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connect

Links = Iterator[tuple[np.ndarray, ...]]

#: Members of a group that are compared with all others at once; larger groups are cut or thinned out.
BLOCK = 1024


def sorted_groups(rows: DataFrame, key: str, link: Callable[[Iterator[pa.RecordBatch]], Links], schema: str = "a long, b long") -> DataFrame:
    """Gather the rows of each key, which is the first column and a long, and run ``link`` on each group of two or more.

    A group comes as batches in a row, so its size doesn't bound memory by itself. Rows alone with
    their key cost no Python step of their own. ``link`` yields arrays, one for each column of the result.
    """
    names = [x.split()[0] for x in schema.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
        """Groups, or parts of them, each with whether it goes on in the next piece."""
        rest: pa.RecordBatch | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            if rest is not None:
                yield rest.column(0)[0].as_py() == keys[0], rest
            edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            whole = edges[:-1][(np.diff(edges) > 1) | (np.arange(len(edges) - 1) == 0)]
            ends = dict(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
            for start in whole.tolist():
                if ends[start] < len(keys):
                    yield False, batch.slice(start, ends[start] - start)
            rest = batch.slice(int(edges[-2]))
        if rest is not None:
            yield False, rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = pieces(batches)

        def group(more: bool, piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield piece
            while more:
                more, piece = next(source)
                yield piece

        out: list[tuple[np.ndarray, ...]] = []
        held = 0
        for more, piece in source:
            if more or piece.num_rows > 1:
                for found in link(group(more, piece)):
                    out.append(found)
                    held += len(found[0])
                    if held > 100_000:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names)
                        out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names)

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def sketch_links(buckets: DataFrame, likeness: Callable[[np.ndarray, np.ndarray], np.ndarray], least: float, same: float) -> DataFrame:
    """Links ``a, b`` that connect the members of each bucket whose sketches are alike at ``least``.

    ``buckets`` has ``bucket, id, bits``; ``likeness`` compares two tables of sketches as 64-bit words.
    In buckets beyond ``BLOCK`` members, one that is alike at ``same`` to an earlier one is linked to it
    and not compared with later ones, so a huge group of close copies passes through bounded memory.
    """

    def link(group: Iterator[pa.RecordBatch]) -> Links:
        ids, bits = np.zeros(0, np.int64), None
        for batch in group:
            for i in range(0, batch.num_rows, BLOCK):
                some = batch.slice(i, BLOCK)
                new = np.frombuffer(b"".join(some.column(2).to_pylist()), np.uint64).reshape(some.num_rows, -1)
                old, ids = len(ids), np.concatenate([ids, some.column(1).to_numpy()])
                bits = new if bits is None else np.concatenate([bits, new])
                near = likeness(new, bits)
                yield ids, ids[connect(near >= least)]
                if len(ids) > BLOCK:
                    twin = np.argmax(near >= same, 1) < old + np.arange(len(near))
                    keep = np.concatenate([np.ones(old, bool), ~twin])
                    ids, bits = ids[keep], bits[keep]

    return sorted_groups(buckets, "bucket", link).where("a <> b").distinct()


def pair_blocks(families: DataFrame) -> DataFrame:
    """Cut each family (``id, component_id``) so that any two members meet in some block of bounded size.

    ``block, part, whole, id``: families of up to ``BLOCK`` are one block. Members of larger ones are
    dealt to parts, and each pair of parts is a block; ``whole`` marks blocks of one part alone, the
    only ones in which to count pairs within a part.
    """
    sizes = families.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda x: F.struct(F.xxhash64("component_id", F.least(x, part), F.greatest(x, part)).alias("block"), (x == part).alias("whole")),
    )
    placed = families.join(sizes, "component_id").select("id", part.alias("part"), F.explode(blocks).alias("_b"))
    return placed.select("_b.block", "part", "_b.whole", "id")
