"""Mixing sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.plans.output import materialize

#: Poisson means above this are drawn as sums of equal shares (a sum of Poisson numbers is one).
SHARE = 64.0


def _poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, up to where doubles tell it from 1."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("total"), F.array(first).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = state["total"] + p
        return F.struct(p.alias("p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), most), start, add, lambda state: state["steps"])


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, exponent: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """How often to repeat each source's documents on average: ``source, rate``.

    A source's target share of all characters is its weight (0 where it is not named) or, without
    weights, its own share to the power ``exponent``, which lifts small sources. ``epochs`` is the
    mixture's size over the corpus's. A source without any characters keeps its documents once
    unless a weight of 0 drops them.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(exponent))
    else:
        named = [F.when(F.col("source").eqNullSafe(F.lit(k)), F.lit(float(v))) for k, v in weights.items()]
        wanted = F.coalesce(*named, F.lit(0.0))
    sizes = materialize(docs.sparkSession, sizes.withColumn("wanted", wanted), "mixing", "sizes")
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("wanted"))).alias("all_wanted"))
    rate = F.lit(float(epochs)) * F.col("all_size") * F.col("wanted") / F.col("all_wanted") / F.col("size")
    empty = F.when(F.lit(weights is None) | (F.col("wanted") > 0), F.lit(1.0)).otherwise(F.lit(0.0))
    return sizes.crossJoin(totals).select("source", F.when(F.col("size") > 0, rate).otherwise(empty).alias("rate"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, exponent: float = 0.7, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares, in random order.

    Each document occurs a Poisson number of times whose mean is its source's rate: a hash of its
    id and the seed, read as a uniform number, is looked up in the distribution. All columns stay
    and ``copy`` counts a document's occurrences from 0 (it replaces a column of that name). Rows
    with one ``doc_id`` are repeated equally often; a null source is a source of its own; a null
    id or text is treated like any other; no documents give no rows.
    """
    rates = repetition_rates(docs, weights, exponent, epochs)
    shares = F.greatest(F.ceil(F.col("rate") / SHARE), F.lit(1)).cast("int")
    rates = rates.select(F.col("source").alias("_source"), shares.alias("_shares"), _poisson_steps(F.col("rate") / shares).alias("_steps"))
    rates = materialize(docs.sparkSession, rates, "mixing", "rates")  # its size is known then, and the planner can send it to every task

    def drawn(share: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), share), 11)
        below = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.size(F.filter("_steps", lambda step: step <= below))

    times = F.aggregate(F.sequence(F.lit(1), F.col("_shares")), F.lit(0), lambda total, share: total + drawn(share))
    # Other columns stay in one struct, where their names can't clash with those used here.
    rows = docs.drop("copy").select(F.struct("*").alias("_row"), "doc_id", "source")
    placed = rows.join(rates, rows["source"].eqNullSafe(rates["_source"])).withColumn("_times", times).where("_times > 0")
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy"), F.col("_source"))
    shuffled = copies.select("_row", "copy", place.alias("_place")).repartition("_place").sortWithinPartitions("_place")
    return shuffled.select("_row.*", "copy")
