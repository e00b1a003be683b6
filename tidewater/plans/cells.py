"""Wide-column jobs over ``cell_store``, ``cell_mutations`` and ``cell_requests``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import cells as ops
from tidewater.plans.output import write_new_table
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def cell_text_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored cell version rendered as text."""
    return ops.decode_cells(read_table(spark, tables_dir, "cell_store"))


def cell_latest_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell of the requested rows."""
    return ops.latest_cells(read_table(spark, tables_dir, "cell_store"), read_table(spark, tables_dir, "cell_requests"))


def cell_bulk_get_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered string (or status) per row request."""
    return ops.bulk_get_render(read_table(spark, tables_dir, "cell_store"), read_table(spark, tables_dir, "cell_requests"))


def cell_bulk_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after the row mutations, written as a new table."""
    new = ops.bulk_put(read_table(spark, tables_dir, "cell_store"), read_table(spark, tables_dir, "cell_mutations"))
    path = f"{new_run_dir(spark, 'cell_bulk_put')}/cells"
    write_new_table(new, path)
    return spark.read.parquet(path)


def cell_version_trim(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The cell table keeping the ``k`` newest versions of each cell, written as a new table."""
    trimmed = ops.trim_versions(read_table(spark, tables_dir, "cell_store"), k)
    path = f"{new_run_dir(spark, 'cell_version_trim')}/cells"
    write_new_table(trimmed, path)
    return spark.read.parquet(path)


def cell_row_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, columns, families and value bytes of every stored row."""
    return ops.row_widths(read_table(spark, tables_dir, "cell_store"))


#: Columns that the cell table has in SQL: family, qualifier and how to read the value.
SQL_COLUMNS = {
    "f_c1": ("f", "c1", "text"), "f_c2": ("f", "c2", "text"), "f_c10": ("f", "c10", "text"), "f_status": ("f", "status", "text"),
    "f_counter": ("f", "counter", "integer"), "g_a": ("g", "a", "text"), "g_name": ("g", "name", "text"),
    "g_counter": ("g", "counter", "integer"), "m_note": ("m", "note", "text"), "m_counter": ("m", "counter", "integer"),
}


def cell_sql_table(
    spark: SparkSession, tables_dir: str, columns: Mapping[str, tuple[str, str, str]] = SQL_COLUMNS, name: str = "cells_by_row"
) -> DataFrame:
    """Make the cell table available to SQL as view ``name``, one row per row key with typed columns.

    A query that names few columns aggregates only these: the others are pruned.
    """
    ops.relational(read_table(spark, tables_dir, "cell_store"), columns).createOrReplaceTempView(name)
    return spark.table(name)


# DuckDB: size of every stored row.
CELL_ROW_WIDTHS_SQL = """
SELECT row_key, count(*) AS versions, count(DISTINCT (family, qualifier)) AS columns,
       count(DISTINCT family) AS families, sum(octet_length(value)) AS value_bytes
FROM cell_store GROUP BY row_key
"""

# DuckDB: newest version of each cell of the requested rows.
CELL_LATEST_GET_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
FROM cell_store WHERE row_key IN (SELECT row_key FROM cell_requests)
GROUP BY row_key, family, qualifier
"""

# DuckDB: every cell version plus the mutation cells, greatest value per cell key.
CELL_BULK_PUT_SQL = """
WITH m AS (
  SELECT row_key, version, unnest(cells) AS c FROM cell_mutations),
allc AS (
  SELECT row_key, family, qualifier, version, value FROM cell_store
  UNION ALL
  SELECT row_key, c.family, c.qualifier, version, c.value FROM m)
SELECT row_key, family, qualifier, version, max(value) AS value
FROM allc GROUP BY row_key, family, qualifier, version
"""

# DuckDB: the three newest versions of each cell.
CELL_VERSION_TRIM_SQL = """
SELECT row_key, family, qualifier, version, value FROM cell_store
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) <= 3
"""
