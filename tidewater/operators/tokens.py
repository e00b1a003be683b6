"""Token counting over comma-delimited text lines.

Lines are split the JVM way (trailing empty tokens dropped; an empty line is one empty
token) and tokens are kept verbatim: no trimming, unquoting or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import split_fields


def explode_tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """One row per token occurrence with its 1-based position ``pos`` in the line."""
    return lines.select(
        *keep,
        F.posexplode(split_fields(value)).alias("_pos", "token"),
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """The bare token column of every line, one row per occurrence."""
    return lines.select(F.explode(split_fields(value)).alias("token"))


def token_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences ``n`` of each distinct token.

    A hash aggregate with map-side partial counts: a very common token is combined inside
    each task before the shuffle, so it costs one row per task on the wire.
    """
    return tokens(lines, value).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, count descending then token ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a take-ordered that keeps k rows per task; only
    those k rows reach the single-partition ranking window.
    """
    order = [F.col("n").desc(), F.col("token").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "token",
        "n",
    )


def frequent_tokens(lines: DataFrame, support: float = 1e-4, value: str = "value") -> DataFrame:
    """Tokens whose count is at least ``support`` times the number of all tokens.

    Counts are exact, so ``approx_n`` has no error. The total is a scalar subquery over
    the counts, evaluated once, instead of a window over every row.
    """
    counts = token_count(lines, value)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select(
        "token", F.col("n").cast("double").alias("approx_n")
    )
