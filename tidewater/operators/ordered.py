"""Scans along an ordered sequence (a log partition ordered by offset) that stay parallel
when one sequence is very long.

A plain ``Window.partitionBy(topic, partition).orderBy(offset)`` sends a whole log
partition to one task, and a hot partition can hold a large share of the log. Here every
sequence is cut into chunks of ``chunk`` consecutive order values. The window runs per
chunk; the one value that crosses a chunk boundary (the previous row, or the running
maximum so far) comes from a summary of one row per chunk. The summaries are aggregates
of the input that combine map-side, so only one row per chunk and task is shuffled; they
are scanned with a small window of their own and joined back on ``(sequence, chunk)``,
which the scanned side already is partitioned and sorted by.

Outputs keep the ``_chunk`` column when asked, so a second scan over the same chunks
reuses the first one's partitioning and order instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 18

CHUNK = "_chunk"

#: Rows that a sequence may have before it is cut, where most sequences are short, and the groups of
#: sequences in which rows are counted to find those with more.
UNCUT, GROUPS = 1 << 16, 1 << 16


def with_chunk(frame: DataFrame, order: str, chunk: int) -> DataFrame:
    """Tag rows with their chunk number; an existing tag is kept."""
    if CHUNK in frame.columns:
        return frame
    return frame.withColumn(CHUNK, F.floor(F.col(order) / F.lit(int(chunk))).cast("bigint"))


def with_long_cut(frame: DataFrame, by: Sequence[str], order: str, chunk: int, uncut: int = UNCUT) -> DataFrame:
    """Tag rows with their chunk number where a sequence has more than ``uncut`` rows, and with null elsewhere.

    For many sequences of a few rows, whose summaries would be as large as the rows. Rows are counted per
    group of sequences, so however many there are, at most ``GROUPS`` numbers are broadcast. A short sequence
    in the group of a long one is cut too, which changes no result.
    """
    group = F.pmod(F.xxhash64(*by), F.lit(GROUPS))
    counts = frame.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    long = counts.where(F.col("_rows") > uncut).select("_group", F.lit(int(chunk)).alias("_length"))
    tag = F.floor(F.col(order) / F.col("_length")).cast("bigint")
    return frame.join(F.broadcast(long), group == F.col("_group"), "left").select(*frame.columns, tag.alias(CHUNK))


def previous_values(
    frame: DataFrame,
    by: Sequence[str],
    order: str,
    columns: Sequence[str],
    chunk: int = DEFAULT_CHUNK,
    keep_chunk: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add ``_has_prev`` and ``prev_<c>`` for each of ``columns``: the values at the row
    immediately before in ``order`` within ``by`` (gaps in ``order`` do not matter).

    ``_has_prev`` tells a missing previous row apart from a previous null value. Read
    ``backwards``, the row before is the one with the next higher ``order``. Rows that came
    with a null chunk tag are a whole sequence, so they need no summary.
    """
    by, columns = list(by), list(columns)
    chunked = with_chunk(frame, order, chunk)
    cut = chunked.where(F.col(CHUNK).isNotNull()) if CHUNK in frame.columns else chunked
    keys = [*by, CHUNK]
    w = Window.partitionBy(*keys).orderBy(order)
    before, last = (F.lead, F.min_by) if backwards else (F.lag, F.max_by)
    scanned = chunked.select(
        "*",
        # A row without a place in the order, which sorts first, has no neighbours.
        F.when(F.col(order).isNotNull(), before(order).over(w)).alias("_prev_order"),
        *[before(c).over(w).alias(f"_lag_{c}") for c in columns],
    )
    # The last row of every chunk, as one aggregate: each task reduces its rows to one per
    # chunk before the shuffle, so only chunk summaries cross the network.
    last_row = last(F.struct(F.col(order).alias("o"), *[F.col(c) for c in columns]), F.col(order))
    tails = cut.groupBy(*keys).agg(last_row.alias("_tail"))
    carry = tails.select(
        *keys, before("_tail").over(Window.partitionBy(*by).orderBy(CHUNK)).alias("_carry")
    )
    joined = scanned.join(carry, keys, "left")
    first = F.col("_prev_order").isNull()
    kept = [c for c in chunked.columns if c != CHUNK or keep_chunk]
    return joined.select(
        *kept,
        F.when(first, F.col("_carry").isNotNull()).otherwise(F.lit(True)).alias("_has_prev"),
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in columns],
    )


def running_max(
    frame: DataFrame,
    by: Sequence[str],
    order: str,
    value: str,
    out: str,
    include_current: bool,
    chunk: int = DEFAULT_CHUNK,
    keep_chunk: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the sequence (and the row
    itself when ``include_current``); null where there is none. Nulls are ignored.
    ``value`` must have an order Spark aggregates by hashing (numbers, timestamps)."""
    by = list(by)
    chunked = with_chunk(frame, order, chunk)
    keys = [*by, CHUNK]
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    scanned = chunked.select("*", F.max(value).over(upto).alias("_in_chunk"))
    per_chunk = chunked.groupBy(*keys).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, F.max("_chunk_max").over(before).alias("_carry"))
    joined = scanned.join(carry, keys, "left")
    kept = [c for c in chunked.columns if c != CHUNK or keep_chunk]
    return joined.select(*kept, F.greatest("_in_chunk", "_carry").alias(out))


def running_sums(frame: DataFrame, order: str, columns: Sequence[str], block: Column) -> DataFrame:
    """Add ``cum_<c>`` for each of ``columns``: the sum over all rows up to and including
    this one in ``order``, across the whole frame.

    Rows are grouped into blocks (``block``, an expression that rises with ``order``, such
    as the day of a timestamp). Running sums within each block run in parallel, one window
    per block; each block then adds the total of all earlier blocks, a running sum over
    one row per block.
    """
    columns = list(columns)
    blocked = frame.withColumn("_block", block)
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = blocked.select("*", *[F.sum(c).over(within).alias(f"_in_{c}") for c in columns])
    totals = blocked.groupBy("_block").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_block", *[F.sum(f"_t_{c}").over(earlier).alias(f"_c_{c}") for c in columns])
    joined = inner.join(carry, "_block")
    return joined.select(
        *frame.columns,
        *[(F.col(f"_in_{c}") + F.coalesce(F.col(f"_c_{c}"), F.lit(0))).alias(f"cum_{c}") for c in columns],
    )


def as_of(
    events: DataFrame, states: DataFrame, by: str, time: str, ties: Sequence[str], columns: Sequence[str], slot_seconds: int = 3600
) -> DataFrame:
    """Each event with ``columns`` of the newest state that has its key ``by`` and a ``time`` not after
    the event's; among equal times the greatest ``ties`` win. They are null where there is none or the
    key is null.

    Events and states are sorted together, per key and slot of time, so they are shuffled once and never
    paired. A key with a large share of all rows spreads over its slots. What a slot takes over from
    earlier ones is a summary of one row per key and slot. ``columns`` must not be columns of ``events``.
    """
    ties, columns = list(ties), list(columns)
    slot = F.floor(F.unix_micros(time) / F.lit(int(slot_seconds) * 1_000_000))
    state = F.struct(F.col(time).alias("_at"), *[F.col(c).alias(f"_t_{c}") for c in ties], *columns)
    known = states.where(F.col(by).isNotNull()).select(F.col(by).alias("_by"), slot.alias("_slot"), F.col(time).alias("_time"), state.alias("_state"))
    # Events without a key meet nothing, so any slot will do: many of them spread over tasks.
    apart = F.when(F.col(by).isNull(), F.pmod(F.xxhash64(*ties), F.lit(1024))).otherwise(slot)
    asked = events.select(F.col(by).alias("_by"), apart.alias("_slot"), F.col(time).alias("_time"), F.struct("*").alias("_event"))
    within = Window.partitionBy("_by", "_slot").orderBy(
        "_time", F.col("_event").isNotNull(), *[F.col(f"_state._t_{c}") for c in ties]
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = known.unionByName(asked, allowMissingColumns=True)
    scanned = met.withColumn("_last", F.last("_state", ignorenulls=True).over(within)).where(F.col("_event").isNotNull())
    place = F.when(F.col("_state").isNotNull(), F.struct("_time", *[F.col(f"_state._t_{c}") for c in ties]))
    per_slot = met.where(F.col("_by").isNotNull()).groupBy("_by", "_slot").agg(F.max_by("_state", place).alias("_newest"))
    before = Window.partitionBy("_by").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slot.select("_by", "_slot", F.last("_newest", ignorenulls=True).over(before).alias("_carry"))
    found = F.coalesce("_last", "_carry")
    return scanned.join(carried, ["_by", "_slot"], "left").select("_event.*", *[found[c].alias(c) for c in columns])


def rows_before(
    frame: DataFrame, by: Sequence[str], order: str, points: DataFrame, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """The distinct ``points`` (columns ``by`` and ``order``) with ``out``: how many rows of ``frame`` have a
    lower ``order`` in the same sequence.

    Only chunks that hold points are sorted; of all others just the number of rows is used.
    """
    by = list(by)
    keys = [*by, CHUNK]
    asked = with_chunk(points.select(*by, order).distinct(), order, chunk)
    rows = with_chunk(frame.select(*by, order), order, chunk)
    near = rows.join(asked.select(*keys).distinct(), keys, "left_semi")
    marked = asked.select(*keys, order, F.lit(0).alias("_n")).union(near.select(*keys, order, F.lit(1)))
    upto = Window.partitionBy(*keys).orderBy(order, "_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = marked.withColumn("_in_chunk", F.sum("_n").over(upto)).where(F.col("_n") == 0)
    sizes = asked.select(*keys, F.lit(0).alias("_n")).union(rows.select(*keys, F.lit(1))).groupBy(*keys).agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(*keys, F.sum("_n").over(earlier).alias("_carry"))
    return scanned.join(carry, keys).select(*by, order, (F.col("_in_chunk") + F.coalesce("_carry", F.lit(0))).alias(out))


def numbered(frame: DataFrame, by: Sequence[str], blocks: Sequence[str], order: str, out: str) -> DataFrame:
    """Add ``out``: a number from 0 without gaps within ``by``, in the order of ``blocks``, then ``order``.

    None of these columns may be null. Each block is numbered by itself and begins where the earlier ones
    end, so a sequence with a large share of all rows spreads over its blocks.
    """
    keys = [*by, *blocks]
    earlier = Window.partitionBy(*by).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    begins = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    begins = begins.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_begin"))
    placed = frame.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
    return placed.join(begins, keys).select(*frame.columns, (F.col("_begin") + F.col("_place")).alias(out))
