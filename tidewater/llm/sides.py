"""Joining documents to a side that is often, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans.output import materialize

#: Rows of a few numbers that every task may hold (some 50 MB).
MOST_ROWS = 1_000_000


def join_small(docs: DataFrame, side: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on one column. The side is stored and counted first: up to a million rows it is sent to
    every task and the documents stay where they are; beyond that both are shuffled."""
    side = materialize(docs.sparkSession, side, "sides", "side")
    return docs.join(F.broadcast(side) if side.count() <= MOST_ROWS else side, on, how)
