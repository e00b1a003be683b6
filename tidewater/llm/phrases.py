"""Phrases whose words come together more often than chance, per language.

Words get numbers by frequency. Pairs of neighbours are then counted in tiles of the table of all
number pairs: a tile with many pairs is counted by direct address in an array, the sparse ones by
sorting. Pairs that are frequent get numbers by frequency in turn, and pairs of overlapping pairs
are the phrases of three words; and so on for longer ones.

Texts are kept in blocks of a few megabytes that hold numbers instead of words. What a number means
is looked up by joining each block's distinct words or pairs to the table of frequent ones, so
neither the vocabulary nor the pairs have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import mix
from tidewater.plans.output import materialize

BLOCK_BYTES = 8 << 20
#: Each block is a page of its own in files, and a few are a row group. Parquet would put 100 rows in a page
#: before it looks at their size, and compress and read that page as a whole.
BLOCK_FILES = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}
#: Side of a tile, and the pairs from which on it is counted by direct address. Only tiles of the most
#: frequent numbers get so many: the first ones in each direction are looked at.
TILE, DENSE, COMMON = 2048, 1 << 18, 64
#: Pairs that a task gathers before it counts them, and those it labels or hands on at once.
GATHERED, AT_ONCE = 1 << 21, 1 << 18
#: Frequent pairs set bits in an array of this size (16 MB), so that blocks look up few others.
FILTER_BITS = 27
#: Parts in which the best phrases of a language are sought first.
PARTS = 64

PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\v\f\r")] = True
OUTSIDE = PIECE_END.copy()
OUTSIDE[list(b" \t")] = True
SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A") : ord("Z") + 1] += 32

LABELLED = "block long, codes binary"


def coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and all words in order as places in that list; -1 ends a piece."""
    data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.fill_null("")), "\n")[0].as_buffer(), np.uint8)
    inside = ~OUTSIDE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(SMALL[data[inside]])).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(PIECE_END[data]), starts)
    return words.dictionary, np.insert(words.indices.to_numpy(), np.flatnonzero(np.diff(piece)) + 1, -1)


def text_blocks(docs: DataFrame) -> DataFrame:
    """``block, lang, words, counts, codes``: the texts of one language each, by :func:`coded`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
                cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
                for at, to in zip([0, *cuts], [*cuts, len(texts)], strict=True):
                    words, codes = coded(texts[int(at) : int(to)])
                    counts = np.bincount(codes[codes >= 0], minlength=len(words))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()]), pa.array([words], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64())), pa.array([codes.astype("<i4").tobytes()])],
                        ["lang", "words", "counts", "codes"],
                    )

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string"))
    out = rows.mapInArrow(run, "lang string, words array<string>, counts array<long>, codes binary")
    return out.select(F.monotonically_increasing_id().alias("block"), "*")


def number(spark: SparkSession, frequent: DataFrame) -> DataFrame:
    """Add ``id``, which counts the rows from 0 by falling ``n``."""
    ordered = materialize(spark, frequent.orderBy(F.desc("n")).withColumn("_row", F.monotonically_increasing_id()), "phrases", "ordered")
    part = F.call_function("shiftright", F.col("_row"), F.lit(33))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))  # one row for each task that sorted
    joined = ordered.join(F.broadcast(starts), part == F.col("_part"))
    place = F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return materialize(spark, joined.withColumn("id", place).drop("_row", "_part", "_start"), "phrases", "numbered")


def neighbours(codes: np.ndarray) -> np.ndarray:
    """Each two codes in a row as one number, -1 where either is an end."""
    out = codes[:-1].astype(np.int64)
    out <<= 32
    out |= codes[1:]
    out[(codes[:-1] < 0) | (codes[1:] < 0)] = -1
    return out


def tiles_of(pairs: np.ndarray) -> np.ndarray:
    """The number of the tile in which each pair lies; all but the first ones share the last number."""
    first, second = (pairs >> 32) // TILE, (pairs & 0xFFFFFFFF) // TILE
    return np.where((first < COMMON) & (second < COMMON), first * COMMON + second, COMMON * COMMON).astype(np.int16)


def tiled_counts(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs and how often each occurs."""
    slices = np.array_split(pairs, len(pairs) // AT_ONCE + 1)
    tiles = [tiles_of(some) for some in slices]
    dense = np.sum([np.bincount(x, minlength=COMMON * COMMON + 1) for x in tiles], 0) >= DENSE
    dense[-1] = False
    found, counts = [], []
    for tile in np.flatnonzero(dense).tolist():
        inside = np.concatenate([some[x == tile] for some, x in zip(slices, tiles, strict=True)])
        cells = np.bincount((inside >> 32) % TILE * TILE + inside % TILE)
        seen = np.flatnonzero(cells)
        found.append((tile // COMMON * TILE + seen // TILE) << 32 | (tile % COMMON * TILE + seen % TILE))
        counts.append(cells[seen])
    rest = np.concatenate([some[~dense[x]] for some, x in zip(slices, tiles, strict=True)])
    rest.sort()
    starts = np.flatnonzero(np.append(True, rest[1:] != rest[:-1])[: len(rest)])
    return np.concatenate([*found, rest[starts]]), np.concatenate([*counts, np.diff(starts, append=len(rest))])


def count_neighbours(blocks: DataFrame, least: int) -> DataFrame:
    """``pair, n``: pairs of neighbours that occur at least so often in all blocks together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            together = np.concatenate(gathered)
            gathered.clear()
            pairs, n = tiled_counts(together)
            for i in range(0, len(pairs), AT_ONCE):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[i : i + AT_ONCE]), pa.array(n[i : i + AT_ONCE])], ["pair", "n"])

        for batch in batches:
            for codes in batch.column(0):
                pairs = neighbours(np.frombuffer(codes.as_buffer(), "<i4"))
                gathered.append(pairs[pairs >= 0])
                if sum(map(len, gathered)) >= GATHERED:
                    yield from counted()
        if gathered:
            yield from counted()

    return blocks.select("codes").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """An array of bits in which each of the pairs has set one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(slot(batch.column(0).to_numpy()))], ["slot"])

    word = F.call_function("shiftright", F.col("slot"), F.lit(5))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(F.lit(31)).cast("int"))
    found = pairs.select("pair").mapInArrow(run, "slot long").groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def slot(pairs: np.ndarray) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def relabel(spark: SparkSession, blocks: DataFrame, meanings: DataFrame, pairs: bool) -> DataFrame:
    """The blocks with new codes. ``meanings`` has ``block, key, id`` for each code of a block, or each pair
    of neighbours, that has a new one; all others become ends."""
    per_block = meanings.groupBy(F.col("block").alias("_block")).agg(F.collect_list(F.struct("key", "id")).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, known in zip(*batch.columns, strict=True):
                old = np.frombuffer(codes.as_buffer(), "<i4")
                old = neighbours(old) if pairs else old
                keys, ids = (x.to_numpy() for x in known.values.flatten())
                order = np.argsort(keys)
                keys, ids = keys[order], ids[order]
                at = np.minimum(np.searchsorted(keys, old), len(keys) - 1)
                new = np.where(keys[at] == old, ids[at], -1)
                alone = new < 0
                new = new[~(alone & np.append(alone[1:], True))]  # one end is as good as several
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([new.astype("<i4").tobytes()])], ["block", "codes"])

    joined = blocks.select("block", "codes").join(per_block, F.col("block") == F.col("_block")).select("block", "codes", "known")
    return materialize(spark, joined.mapInArrow(run, LABELLED), "phrases", "relabelled", **BLOCK_FILES)


def frequent_pairs_of(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """``block, key, id``: the numbered pairs that each block holds next to others."""
    shared = blocks.sparkSession.sparkContext.broadcast(pair_filter(pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes in zip(*batch.columns, strict=True):
                found = neighbours(np.frombuffer(codes.as_buffer(), "<i4"))
                place = slot(found)
                known = (found >= 0) & ((shared.value[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) > 0)
                beside = np.append(known[1:], False) | np.insert(known[:-1], 0, False)  # a pair alone makes no longer phrase
                found = np.unique(found[known & beside])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block.as_py())), pa.array(found)], ["block", "key"])

    listed = blocks.select("block", "codes").mapInArrow(run, "block long, key long")
    return listed.join(pairs.select(F.col("pair").alias("key"), "id"), "key")


def best_cut(size: int) -> Column:
    """The lowest score over all ways to cut a phrase of so many words in two; the earliest if equal."""

    def exact(name: str, i: int) -> Column:
        return F.get(name, F.lit(i)).cast("decimal(19,0)")

    n = F.col("n").cast("decimal(16,0)")
    cuts = []
    for k in range(1, size):
        left, right = exact("first", k - 1), exact("last", size - k - 1)
        score = F.call_function("div", n * n * F.lit(1_000_000), left * right)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.cast("long").alias("l"), right.cast("long").alias("r")))
    return F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]


def phrases(docs: DataFrame, most_words: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are in small letters (A-Z only) and never reach over punctuation or line ends. A phrase of 2 to
    ``most_words`` words counts if it occurs ``least`` times. Its score is 1,000,000 a^2 / (l r), rounded down,
    where a is how often it occurs and l and r how often its two parts do, cut where this is lowest; n is the
    number of words in the language. A phrase is left out if some longer one has at least ``covered`` percent
    of its occurrences.

    A null ``lang`` counts as ``und``. Null and empty texts have no words; repeated rows count each time. A
    text has to fit in a task's memory. Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    texts = materialize(spark, text_blocks(docs), "phrases", "texts", **BLOCK_FILES)
    sizes = texts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("words"))
    entries = texts.select("lang", "block", F.posexplode(F.arrays_zip("words", "counts")).alias("key", "entry"))
    words = entries.groupBy("lang", F.col("entry.words").alias("phrase")).agg(F.sum("entry.counts").alias("n")).where(F.col("n") >= least)
    known = number(spark, words).select("id", "lang", "phrase", "n", F.array("n").alias("first"), F.array("n").alias("last"))
    meanings = entries.select("block", "lang", F.col("key").cast("long"), F.col("entry.words").alias("phrase")).join(known, ["lang", "phrase"]).select("block", "key", "id")
    blocks = relabel(spark, texts, meanings, pairs=False)
    found = []
    for size in range(2, most_words + 1):
        pairs = number(spark, count_neighbours(blocks, least))
        if size > 2:
            parts = pairs.select(F.explode(F.array(F.call_function("shiftright", F.col("pair"), F.lit(32)), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))).alias("id"), "n")
            longer = parts.groupBy("id").agg(F.max("n").alias("_longer"))
            found[-1] = known.join(longer, "id", "left").where(F.coalesce(100 * F.col("_longer") < covered * F.col("n"), F.lit(True))).withColumn("cut", best_cut(size - 1)).drop("_longer")
        left, right = known.alias("x"), known.alias("y")
        known = materialize(
            spark,
            pairs.join(left, F.call_function("shiftright", F.col("pair"), F.lit(32)) == F.col("x.id"))
            .join(right, F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("y.id"))
            .select(
                pairs["id"], "x.lang", F.concat_ws(" ", "x.phrase", F.substring_index("y.phrase", " ", -1)).alias("phrase"), pairs["n"],
                F.array_append("x.first", pairs["n"]).alias("first"), F.array_append("y.last", pairs["n"]).alias("last"),
            ),
            "phrases", "known",
        )
        found.append(known.withColumn("cut", best_cut(size)))
        if size < most_words:
            blocks = relabel(spark, blocks, frequent_pairs_of(blocks, pairs), pairs=True)
    candidates = found[0]
    for other in found[1:]:
        candidates = candidates.unionByName(other)
    ranked = candidates.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for within in (["lang", "part"], ["lang"]):
        best = Window.partitionBy(*within).orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
