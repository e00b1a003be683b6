"""Typed records: equality filter, count and preview from one cached read, and
repartitioning for parallel writers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.plans.output import materialize


@dataclass
class CachedReuse:
    """Three results from one persisted input.

    ``matches`` is lazy and reads the cached rows; ``count`` and ``preview`` were computed
    from the same cache. Call :meth:`release` once ``matches`` has been consumed.
    """

    matches: DataFrame
    count: int
    preview: list[Row]
    source: DataFrame

    def release(self) -> None:
        self.source.unpersist()


def filter_equals(records: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive, no trimming)."""
    return records.where(F.col(column) == F.lit(value))


def cached_filter_count_take(records: DataFrame, column: str, value, n: int = 1) -> CachedReuse:
    """Persist ``records`` (memory, spilling to disk), then take the matches of an equality
    filter, the count of all rows and a preview of ``n`` unfiltered rows from that copy.

    ``value`` may be a function of the cached rows, for a filter value that is itself
    looked up in the data; it then reads the same cached copy.
    """
    cached = records.persist(StorageLevel.MEMORY_AND_DISK)
    total = cached.count()
    preview = cached.take(n)
    wanted = value(cached) if callable(value) else value
    return CachedReuse(filter_equals(cached, column, wanted), total, preview, cached)


def typing_errors(people: DataFrame) -> DataFrame:
    """Pairs of names that one typing error turns into each other: ``name_a, name_b, people_a, people_b``.

    Names (``name``, with ``person_id``) are compared without white space around them and in lower case. An
    error inserts, deletes or replaces one character or swaps two neighbours. Each kind is a join on
    equal text that gives true pairs only, each once:

    - replaced: equal once the character at the same place is left out,
    - inserted or deleted: one name without some character is the other (of a run of equal ones, the last),
    - swapped: one name with two neighbours swapped is the other.

    Each name makes a row for every character, far more than the size of the stored names suggests, so the
    joins are merges: no side is ever gathered in one place.
    """
    space = r"\p{IsWhite_Space}"
    plain = F.lower(F.regexp_replace("name", rf"^{space}+|{space}+\z", ""))
    names = people.select(plain.alias("name"), "person_id").groupBy("name").agg(F.count_distinct("person_id").alias("people"))
    names = materialize(people.sparkSession, names, "typing_errors", "names")
    places = names.where("name <> ''").select("name", "people", F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at"))
    places = places.withColumns({"here": F.expr("substring(name, at, 1)"), "next": F.expr("substring(name, at + 1, 1)")})
    without = places.withColumn("rest", F.expr("concat(left(name, at - 1), substring(name, at + 1))"))

    one = without.select("rest", "at", F.struct("name", "people").alias("a"))
    replaced = one.join(one.withColumnRenamed("a", "b").hint("merge"), ["rest", "at"]).where(F.col("a.name") < F.col("b.name")).select("a", "b")
    known = names.select(F.col("name").alias("rest"), F.struct("name", "people").alias("b")).hint("merge")
    deleted = without.where("here <> next").select("rest", F.struct("name", "people").alias("a")).join(known, "rest").select("a", "b")
    turned = places.where("next <> '' AND here < next").withColumn("rest", F.expr("concat(left(name, at - 1), next, here, substring(name, at + 2))"))
    swapped = turned.select("rest", F.struct("name", "people").alias("a")).join(known, "rest").select("a", "b")
    pairs = replaced.union(deleted).union(swapped).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), F.col("a.people").alias("people_a"), F.col("b.people").alias("people_b"))
