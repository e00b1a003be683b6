"""Keeping documents that read like trusted text, by an n-gram model of characters.

The model is an interpolated one with modified Kneser-Ney smoothing over the bytes of UTF-8.
Spark counts n-grams over all trusted text. For scoring, the counts are cut into shards by the
byte before the predicted one, so that all counts which a position needs lie in one shard, and
documents meet the shards one after another without being shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.sides import join_small
from tidewater.llm.words import parts, slices, text_bytes
from tidewater.plans.output import materialize

ORDER = 5
#: Every count leaves at least so much to shorter n-grams, so nothing is ever impossible.
LEAST_TAKEN = 0.05
#: Counts in a shard (some 50 MB in each task that holds it).
SHARD_ROWS = 2_000_000
#: A language's limit is this quantile of its trusted texts' perplexity, times the slack. A text of n
#: bytes may exceed it by a factor of exp(SHORT / n), as a few characters tell little.
QUANTILE, SLACK, SHORT = 0.95, 1.2, 20
#: One in so many trusted texts sets the limits and isn't counted; up to half, if a language has few.
HELD_OUT = 5
#: Such texts that a language needs for a limit, and below how many their spread widens it.
LEAST_TEXTS, MANY_TEXTS = 5, 20


def grams(data: np.ndarray, bounds: np.ndarray, at: int, to: int) -> np.ndarray:
    """For each byte of a slice, it and the four before it as one number; 0 stands before a text."""
    back = min(at, ORDER - 1)
    part = data[at - back : to].astype(np.int64)
    code = part[back:].copy()
    for i in range(1, ORDER):
        code[max(0, i - back) :] |= part[max(0, back - i) : len(part) - i] << 8 * i
    for i in range(ORDER - 1):
        early = bounds[:-1] + i
        early = early[(early >= at) & (early < to) & (early < bounds[1:])] - at
        code[early] &= (1 << 8 * (i + 1)) - 1
    return code


def count_grams(texts: DataFrame) -> DataFrame:
    """Kneser-Ney counts ``order, code, n`` of all texts: how often each longest n-gram occurs, and in
    how many distinct longer ones each shorter n-gram ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pd.Series(dtype=np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            found = [pd.Series(grams(data, bounds, at, to)).value_counts(sort=False) for at, to in slices(data, bounds)]
            total = pd.concat([total, *found]).groupby(level=0, sort=False).sum()
        yield pa.RecordBatch.from_arrays([pa.array(total.index.to_numpy(np.int64)), pa.array(total.to_numpy(np.int64))], ["code", "n"])

    spark = texts.sparkSession
    longest = texts.select(F.col("text").cast("string")).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    longest = materialize(spark, longest, "quality", "longest")
    orders = [longest.select(F.lit(ORDER).alias("order"), "code", "n")]
    for order in range(ORDER - 1, 0, -1):
        ends = longest.select((F.col("code").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))).alias("code")).distinct()
        shorter = ends.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("code")).agg(F.count("*").alias("n"))
        orders.append(shorter.select(F.lit(order).alias("order"), "code", "n"))
    counts = orders[0]
    for other in orders[1:]:
        counts = counts.union(other)
    return materialize(spark, counts, "quality", "counts")


def discounts(counts: DataFrame) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by order, from how many n-grams have counts 1 to 4."""
    out = np.tile([0.0, 0.5, 1.0, 1.5], (ORDER + 1, 1))
    few = {(r["order"], r["n"]): r["count"] for r in counts.where("n <= 4").groupBy("order", "n").count().collect()}
    for order in range(1, ORDER + 1):
        n = [few.get((order, i), 0) for i in range(1, 5)]
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            out[order, 1:] = [min(i + 1.0, max(LEAST_TAKEN, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]
    return out


class Shard:
    """The counts of n-grams after some preceding bytes, and what their contexts leave to shorter ones."""

    def __init__(self, rows: pd.DataFrame, taken: np.ndarray, before: np.ndarray):
        self.before = before  # for each byte, whether positions after it are scored here
        self.orders = []
        for order in range(1, ORDER + 1):
            own = rows[rows["order"] == order].sort_values("code")
            code, n = own["code"].to_numpy(np.int64), own["n"].to_numpy(float)
            less = taken[order, np.minimum(n, 3).astype(int)]
            context, first = np.unique(code >> 8, return_index=True)
            total = np.add.reduceat(n, first) if len(n) else n
            left = np.add.reduceat(less, first) / total if len(n) else n
            share = (n - less) / np.repeat(total, np.diff(first, append=len(n)))
            self.orders.append((code, share.astype(np.float32), context, left.astype(np.float32)))

    def log_probability(self, code: np.ndarray) -> np.ndarray:
        """Of the last byte of each n-gram, after the others."""
        p = np.full(len(code), 1 / 256)
        for order, (known, share, contexts, left) in enumerate(self.orders, 1):
            if len(known):
                gram = code & ((1 << 8 * order) - 1)
                at = np.minimum(np.searchsorted(contexts, gram >> 8), len(contexts) - 1)
                p = np.where(contexts[at] == gram >> 8, left[at] * p, p)
                at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                p += np.where(known[at] == gram, share[at], 0)
        return np.log(p)


def shards(counts: DataFrame, shard_rows: int = SHARD_ROWS) -> Iterator[Shard]:
    """The model in shards of about ``shard_rows`` counts; those of single bytes are in each."""
    taken = discounts(counts)
    before = F.call_function("shiftright", F.col("code"), F.lit(8)).bitwiseAND(F.lit(255))
    longer = counts.where("order > 1").withColumn("before", before)
    sizes = np.zeros(256, np.int64)
    for r in longer.groupBy("before").count().collect():
        sizes[r["before"]] = r["count"]
    group = np.cumsum(sizes) // shard_rows
    for i in np.unique(group):
        own = np.flatnonzero(group == i)
        rows = longer.where(F.col("before").between(int(own[0]), int(own[-1]))).drop("before").union(counts.where("order = 1"))
        yield Shard(rows.toArrow().to_pandas(), taken, group == i)


def with_perplexity(docs: DataFrame, model: list) -> DataFrame:
    """Add ``perplexity``, per byte of the text, to the documents; null where there is no text.

    ``model`` holds the broadcast shards. A column of that name is replaced.
    """
    docs = docs.drop("perplexity").withColumn("perplexity", F.lit(0.0))
    place = docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("perplexity", T.DoubleType())])
    for shard in model:

        def run(batches: Iterator[pa.RecordBatch], shard=shard) -> Iterator[pa.RecordBatch]:
            for batch in parts(batches):
                data, bounds = text_bytes(batch.column(place))
                total = np.zeros(batch.num_rows + 1)
                for at, to in slices(data, bounds):
                    code = grams(data, bounds, at, to)
                    which, distinct = pd.factorize(code)
                    value = np.where(shard.value.before[distinct >> 8 & 255], shard.value.log_probability(distinct), 0.0)
                    sums = np.concatenate([[0], np.cumsum(value[which])])
                    total[:-1] += np.diff(sums[np.clip(bounds - at, 0, to - at)])
                columns = [*batch.columns[:-1], pa.array(batch.column(batch.num_columns - 1).to_numpy() + total[:-1])]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        docs = docs.mapInArrow(run, schema)
    size = F.octet_length("text")
    return docs.withColumn("perplexity", F.when(size > 0, F.exp(-F.col("perplexity") / size)))


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, slack: float = SLACK, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Add ``perplexity, most`` (the language's limit) and ``kept`` to the documents.

    ``trusted`` lists the ``doc_id`` of texts to learn from. Most of them are counted; the others
    set each language's limit; a null ``lang`` counts as a language. Where they are too few for a
    limit, the model can't tell good from bad, so all documents are kept. Documents without text are
    rejected. Repeated rows get the same verdict. Columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("most", "kept")
    chosen = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    texts = join_small(docs.select("doc_id", "lang", F.col("text").cast("string")), chosen, "doc_id")
    every = F.greatest(F.lit(2), F.least(F.lit(HELD_OUT), F.floor(F.count("*") / 10))).alias("_every")
    shares = materialize(spark, texts.groupBy(F.col("lang").alias("_lang")).agg(every), "quality", "shares")
    texts = texts.join(F.broadcast(shares), F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
    tested = F.pmod(F.xxhash64("doc_id"), F.col("_every")) == 0
    model = [spark.sparkContext.broadcast(x) for x in shards(count_grams(texts.where(~tested)), shard_rows)]
    known = with_perplexity(texts.where(tested), model)
    size, log = F.count("perplexity"), F.log("perplexity")
    usual = F.percentile_approx("perplexity", quantile, 10_000)
    wide = F.when(size < MANY_TEXTS, F.exp(F.avg(log) + 3 * F.stddev(log)))
    limits = known.groupBy(F.col("lang").alias("_lang")).agg(size.alias("_size"), (F.greatest(usual, wide) * slack).alias("most"))
    limits = materialize(spark, limits.where(F.col("_size") >= LEAST_TEXTS).drop("_size"), "quality", "limits")
    scored = with_perplexity(docs, model)
    judged = scored.join(F.broadcast(limits), scored["lang"].eqNullSafe(limits["_lang"]), "left").drop(limits["_lang"])
    within = F.log("perplexity") <= F.log("most") + SHORT / F.octet_length("text")
    return judged.withColumn("kept", F.col("perplexity").isNotNull() & F.coalesce(within, F.lit(True)))
