"""Key-value and hash store jobs over ``kv_entries``, ``hash_fields`` and the write log
``store_writes``. Upserts write the new store as a new table and return it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import keyed as ops
from tidewater.plans.output import write_new_table
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table

# Lookups used when the jobs run without arguments: a prefix glob over user keys, and a
# list of hash names with one repeat and one name that has no hash.
DEFAULT_PATTERN = "user:1*"
DEFAULT_HASHES = ("dash:totals", "prof:1", "prof:1", "cart:7", "no:such:hash")


def kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value store after the ``SET`` writes, written as a new table."""
    new = ops.kv_upsert(read_table(spark, tables_dir, "kv_entries"), read_table(spark, tables_dir, "store_writes"))
    path = f"{new_run_dir(spark, 'kv_upsert')}/kv"
    write_new_table(new, path)
    return spark.read.parquet(path)


def hash_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hash store after the ``HSET`` writes, written as a new table."""
    new = ops.hash_upsert(read_table(spark, tables_dir, "hash_fields"), read_table(spark, tables_dir, "store_writes"))
    path = f"{new_run_dir(spark, 'hash_upsert')}/hash"
    write_new_table(new, path)
    return spark.read.parquet(path)


def store_write_log_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores after the whole write log, returned together as ``store, key, field,
    value``. One job writes both new tables, as the ``store=kv`` and ``store=hash``
    folders of one table partitioned by store."""
    writes = read_table(spark, tables_dir, "store_writes")
    kv, hashes = ops.apply_write_log(
        read_table(spark, tables_dir, "kv_entries"), read_table(spark, tables_dir, "hash_fields"), writes
    )
    path = f"{new_run_dir(spark, 'store_write_log_apply')}/stores"
    write_new_table(ops.both_stores(kv, hashes), path, partition_by=["store"])
    return spark.read.parquet(path).select("store", "key", "field", "value")


def store_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each key-value entry and hash field held, from when and until when."""
    kv, hashes, writes = (read_table(spark, tables_dir, x) for x in ("kv_entries", "hash_fields", "store_writes"))
    return ops.value_history(kv, hashes, writes)


def kv_pattern_read(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Key-value entries whose key matches a literal or glob ``pattern``."""
    return ops.kv_lookup(read_table(spark, tables_dir, "kv_entries"), pattern)


def hash_multi_read(spark: SparkSession, tables_dir: str, names: Sequence[str] = DEFAULT_HASHES) -> DataFrame:
    """Every field of the named hashes in one flat result."""
    return ops.hash_read(read_table(spark, tables_dir, "hash_fields"), names)


def kv_prefix_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and value sizes per key prefix of the key-value store."""
    return ops.prefix_stats(read_table(spark, tables_dir, "kv_entries"))


def hash_field_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value size of every hash of the hash store."""
    return ops.hash_sizes(read_table(spark, tables_dir, "hash_fields"))


# DuckDB: entries and value bytes per key prefix.
KV_PREFIX_STATS_SQL = """
SELECT split_part(key, ':', 1) AS prefix, count(*) AS entries,
       sum(octet_length(encode(value))) AS value_bytes, max(octet_length(encode(value))) AS max_value_bytes
FROM kv_entries GROUP BY 1
"""

# DuckDB: fields and value bytes per hash.
HASH_FIELD_STATS_SQL = """
SELECT key, count(*) AS fields, sum(octet_length(encode(value))) AS value_bytes FROM hash_fields GROUP BY key
"""

# DuckDB: latest write per key (highest seq, then greatest value) over the old entries.
_MERGE = """
WITH w AS ({writes}),
best AS (SELECT {keys}, arg_max(value, (seq, value)) AS value FROM w GROUP BY {keys})
SELECT {keys}, coalesce(best.value, old.value) AS value
FROM {table} AS old FULL OUTER JOIN best USING ({keys})
"""

# DuckDB: the key-value store after the SET writes.
KV_UPSERT_SQL = _MERGE.format(
    writes="SELECT key, value, seq FROM store_writes WHERE cmd = 'SET'", keys="key", table="kv_entries"
)

# DuckDB: the hash store after the HSET writes.
HASH_UPSERT_SQL = _MERGE.format(
    writes="SELECT key, field, value, seq FROM store_writes WHERE cmd = 'HSET'", keys="key, field", table="hash_fields"
)

# DuckDB: both stores after the write log.
STORE_WRITE_LOG_APPLY_SQL = f"""
SELECT 'kv' AS store, key, CAST(NULL AS VARCHAR) AS field, value FROM ({KV_UPSERT_SQL})
UNION ALL
SELECT 'hash' AS store, key, field, value FROM ({HASH_UPSERT_SQL})
"""

# DuckDB: keys matching the default prefix glob.
KV_PATTERN_READ_SQL = "SELECT key, value FROM kv_entries WHERE starts_with(key, 'user:1')"

# DuckDB: the fields of the default hash names.
HASH_MULTI_READ_SQL = """
SELECT key, field, value FROM hash_fields WHERE key IN ('dash:totals', 'prof:1', 'cart:7', 'no:such:hash')
"""

# DuckDB: every value that each entry held.
STORE_VALUE_HISTORY_SQL = """
WITH w AS (
  SELECT 'kv' AS store, key, NULL AS field, value, NULL AS seq FROM kv_entries UNION ALL
  SELECT 'hash', key, field, value, NULL FROM hash_fields UNION ALL
  SELECT 'kv', key, NULL, value, seq FROM store_writes WHERE cmd = 'SET' UNION ALL
  SELECT 'hash', key, field, value, seq FROM store_writes WHERE cmd = 'HSET'),
m AS (SELECT store, key, field, seq, max(value) AS value FROM w GROUP BY ALL),
c AS (
  SELECT *, row_number() OVER o = 1 OR lag(value) OVER o <> value AS changed
  FROM m WINDOW o AS (PARTITION BY store, key, field ORDER BY seq NULLS FIRST))
SELECT store, key, field, value, seq AS valid_from, lead(seq) OVER (PARTITION BY store, key, field ORDER BY seq NULLS FIRST) AS valid_until
FROM c WHERE changed
"""
