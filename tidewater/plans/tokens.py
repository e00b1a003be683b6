"""Token jobs over ``text_lines`` (lines of comma-delimited export files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import tokens as ops
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return ops.token_count(_lines(spark, tables_dir))


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its file, line and position."""
    return ops.explode_tokens(_lines(spark, tables_dir))


def token_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ranked."""
    return ops.top_k(ops.token_count(_lines(spark, tables_dir)), k)


def approx_token_frequencies(spark: SparkSession, tables_dir: str, support: float = 1e-4) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with their counts."""
    return ops.frequent_tokens(_lines(spark, tables_dir), support)


# DuckDB: the JVM split of each line (trailing empty tokens dropped).
_SPLIT = r"""
CASE WHEN value = '' THEN ['']
     WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(value, ',+$', ''), ',') END
"""

# DuckDB: token counts.
TOKEN_COUNT_SQL = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest({_SPLIT}) AS token FROM text_lines)
GROUP BY token
"""

# DuckDB: token occurrences with positions.
EXPLODE_TOKENS_SQL = f"""
SELECT path, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT path, line_no, {_SPLIT} AS t FROM text_lines)
"""

# DuckDB: the twenty most frequent tokens.
TOKEN_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM ({TOKEN_COUNT_SQL})
ORDER BY n DESC, token
LIMIT 20
"""

# DuckDB: tokens with at least 0.0001 of all tokens, exact counts.
FREQUENT_TOKENS_SQL = f"""
WITH c AS ({TOKEN_COUNT_SQL})
SELECT token, CAST(n AS DOUBLE) AS approx_n FROM c WHERE n >= 0.0001 * (SELECT sum(n) FROM c)
"""
