"""Key-value and hash stores held as tables.

The key-value store is ``key, value`` (unique key) and the hash store is ``key, field,
value`` (unique ``key, field``), a long form so that one large hash is spread over many
rows and tasks instead of living in one map value. Writes come from a log of
``cmd, key, field, value, seq``: ``SET`` writes the key-value store and ``HSET`` a hash
field. The write with the highest ``seq`` wins; equal ``seq`` goes to the greatest value
in UTF-8 byte order, so the result depends neither on write order nor on repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import glob_regex, has_glob
from tidewater.operators.ordered import CHUNK, UNCUT, previous_values, with_long_cut

KV_KEYS = ["key"]
HASH_KEYS = ["key", "field"]


def merge(current: DataFrame, new: DataFrame, keys: Sequence[str], choose: Callable[[Column, Column], Column]) -> DataFrame:
    """``current`` with the rows of ``new`` merged in; both are ``*keys, value`` with unique keys.

    A key in both gets ``choose(old value, new value)``. The rows of ``current`` meet ``new`` in
    a left join, and keys that are only in ``new`` are added after it, so a ``new`` that is small
    by the planner's size check is broadcast and a large table is not shuffled for a few writes.
    """
    keys = list(keys)
    renamed = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys], F.col("value").alias("_new_value"), F.lit(True).alias("_hit"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    value = F.when(F.col("_hit"), choose(F.col("value"), F.col("_new_value"))).otherwise(F.col("value"))
    merged = current.select(*keys, "value").join(renamed, same, "left").select(*keys, value.alias("value"))
    known = current.select(*keys).join(renamed, same, "left_semi")
    added = renamed.join(known, same, "left_anti")
    return merged.unionByName(added.select(*[F.col(f"_new_{k}").alias(k) for k in keys], F.col("_new_value").alias("value")))


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str], seq: str = "seq") -> DataFrame:
    """Apply ``updates`` (``*keys, value, seq``) to ``current`` (``*keys, value``).

    The updates are first reduced to the greatest ``(seq, value)`` of each key, which
    collapses hot keys before their shuffle, and then merged into the table. The result is
    the same whatever the order or repetition of writes.
    """
    best = F.max(F.struct(F.col(seq).alias("_seq"), F.col("value")))
    return merge(current, updates.groupBy(*keys).agg(best["value"].alias("value")), keys, lambda old, new: new)


def set_writes(writes: DataFrame) -> DataFrame:
    """The key-value writes (``SET``) of a write log."""
    return writes.where(F.col("cmd") == "SET").select("key", "value", "seq")


def hset_writes(writes: DataFrame) -> DataFrame:
    """The hash-field writes (``HSET``) of a write log."""
    return writes.where(F.col("cmd") == "HSET").select("key", "field", "value", "seq")


def kv_upsert(kv: DataFrame, writes: DataFrame) -> DataFrame:
    """The key-value store after the ``SET`` writes of ``writes``."""
    return upsert(kv, set_writes(writes), KV_KEYS)


def hash_upsert(hashes: DataFrame, writes: DataFrame) -> DataFrame:
    """The hash store after the ``HSET`` writes of ``writes``; other fields keep their values."""
    return upsert(hashes, hset_writes(writes), HASH_KEYS)


def both_stores(kv: DataFrame, hashes: DataFrame) -> DataFrame:
    """Both stores in one table ``store, key, field, value`` (``field`` null for key-value)."""
    return kv.select(F.lit("kv").alias("store"), "key", F.lit(None).cast("string").alias("field"), "value").unionByName(
        hashes.select(F.lit("hash").alias("store"), "key", "field", "value")
    )


def apply_write_log(kv: DataFrame, hashes: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both stores after the write log: ``SET`` to key-value, ``HSET`` to hashes."""
    return kv_upsert(kv, writes), hash_upsert(hashes, writes)


def value_history(
    kv: DataFrame, hashes: DataFrame, writes: DataFrame, chunk: int = 3_600_000_000, uncut: int = UNCUT
) -> DataFrame:
    """Each value that an entry of either store held: ``store, key, field, value, valid_from, valid_until``.

    The values in the stores hold from the start (null), written ones from their ``seq``; of writes with
    equal ``seq`` the greatest value counts. Writing the value that an entry already has changes nothing,
    and the last value holds on (null). All writes of an entry meet in one task, after one shuffle. Only
    those of an entry with more than ``uncut`` are compared in chunks of ``chunk`` sequence numbers (an hour
    of a microsecond clock), so one that is written all the time spreads over tasks.
    """
    first = F.lit(-(1 << 62))  # before all sequence numbers
    changes = both_stores(kv, hashes).withColumn("seq", first).unionByName(
        set_writes(writes).select(F.lit("kv").alias("store"), "key", F.lit(None).cast("string").alias("field"), "value", "seq")
    ).unionByName(hset_writes(writes).select(F.lit("hash").alias("store"), "key", "field", "value", "seq"))
    entry = ["store", "key", "_field", "_none"]  # a null field and an empty one are two
    keyed = changes.select("store", "key", F.coalesce("field", F.lit("")).alias("_field"), F.col("field").isNull().alias("_none"), "seq", "value")
    together = with_long_cut(keyed, entry, "seq", chunk, uncut).repartition(*entry, CHUNK)
    written = together.groupBy(*entry, CHUNK, "seq").agg(F.max("value").alias("value"))
    told = previous_values(written, entry, "seq", ["value"], keep_chunk=True)
    held = told.where(~F.col("_has_prev") | (F.col("value") != F.col("prev_value"))).select(*entry, CHUNK, "seq", "value")
    ended = previous_values(held, entry, "seq", ["seq"], backwards=True)
    return ended.select(
        "store", "key", F.when(~F.col("_none"), F.col("_field")).alias("field"), "value",
        F.when(F.col("seq") != first, F.col("seq")).alias("valid_from"), F.col("prev_seq").alias("valid_until"),
    )


def kv_lookup(kv: DataFrame, pattern: str) -> DataFrame:
    """Entries whose key matches ``pattern`` as a whole, case-sensitively.

    ``*`` is any run of characters and ``?`` one code point. A pattern without wildcards
    is an equality filter and a single trailing ``*`` a prefix filter; both reach the
    Parquet scan as pushed filters. Other patterns use an anchored regular expression.
    """
    key = F.col("key")
    if not has_glob(pattern):
        cond = key == F.lit(pattern)
    elif pattern.endswith("*") and not has_glob(pattern[:-1]):
        cond = key.startswith(pattern[:-1])
    else:
        cond = key.rlike(glob_regex(pattern))
    return kv.where(cond).select("key", "value")


def hash_read(hashes: DataFrame, names: Iterable[str]) -> DataFrame:
    """Every field of the named hashes, with the hash name kept in ``key``.

    The list is a driver-side argument, so it becomes an ``IN`` filter pushed into the
    scan; a name listed twice is read once.
    """
    wanted = sorted(set(names))
    return hashes.where(F.col("key").isin(wanted)).select("key", "field", "value")


def prefix_stats(kv: DataFrame) -> DataFrame:
    """Entries, total and largest value size (UTF-8 bytes) per key prefix, the part of the
    key before its first ``:`` (the whole key when it has none)."""
    prefix = F.substring_index(F.col("key"), ":", 1)
    size = F.octet_length("value")
    return kv.groupBy(prefix.alias("prefix")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(size).alias("value_bytes"),
        F.max(size).alias("max_value_bytes"),
    )


def hash_sizes(hashes: DataFrame) -> DataFrame:
    """Fields and total value size (UTF-8 bytes) of every hash."""
    return hashes.groupBy("key").agg(
        F.count(F.lit(1)).alias("fields"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
    )
