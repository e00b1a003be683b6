"""Person-record job over ``people``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import records as ops
from tidewater.plans.output import write_new_table
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def most_common_name(people: DataFrame) -> DataFrame:
    """The name shared by most records (smallest name on ties), as a one-row table."""
    counts = people.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("name")).limit(1).select("name")


def people_cached_filter_count_take(
    spark: SparkSession, tables_dir: str, name: str | None = None, n: int = 1
) -> DataFrame:
    """Records named ``name`` from one cached read of ``people``, which also yields the
    count of all records and a preview of ``n`` of them.

    Without ``name`` the job looks up the most common name in the data. The matches are
    written to a fresh run folder before the cached copy is dropped, and the count and the
    preview are attached to the returned DataFrame as ``side_outputs``.
    """
    people = read_table(spark, tables_dir, "people")
    wanted = name if name is not None else (lambda cached: most_common_name(cached).first()["name"])
    result = ops.cached_filter_count_take(people, "name", wanted, n)
    try:
        path = f"{new_run_dir(spark, 'people_cached_filter_count_take')}/matches"
        write_new_table(result.matches.select("person_id", "name", "age"), path)
    finally:
        result.release()
    frame = spark.read.parquet(path)
    frame.side_outputs = {"count": result.count, "preview": result.preview}
    return frame


def people_name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of person names that differ by one typing error."""
    return ops.typing_errors(read_table(spark, tables_dir, "people"))


# DuckDB: the records carrying the most common name (ties to the smallest name).
PEOPLE_NAMED_SQL = """
WITH top AS (SELECT name FROM people GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
SELECT person_id, name, age FROM people WHERE name = (SELECT name FROM top)
"""
