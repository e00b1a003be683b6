"""Cutting a corpus into shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.output import materialize, write_new_table
from tidewater.session import new_run_dir

HASH_BITS = 63


def _prefix(depth: Column | int) -> Column:
    """The leading ``depth`` of a row's 63 hash bits."""
    return F.call_function("shiftright", F.col("_bits"), (F.lit(HASH_BITS) - depth).cast("int"))


def split_buckets(sizes: DataFrame, limit: int, depth: int = 0) -> DataFrame:
    """Buckets ``depth, prefix`` that cover all rows of ``_bits, _bytes``, each within ``limit`` bytes.

    All start in the buckets of ``depth`` bits. While some are over the limit, those buckets, and
    no others, are split on the next bit. No single value of ``_bits`` may be over the limit.
    """
    done = []
    while True:
        sums = sizes.groupBy(_prefix(F.lit(depth)).alias("prefix")).agg(F.sum("_bytes").alias("bytes"))
        buckets = materialize(sizes.sparkSession, sums.select(F.lit(depth).alias("depth"), "prefix", "bytes"), "sharding", "buckets")
        done.append(buckets.where(F.col("bytes") <= limit).select("depth", "prefix"))
        over = buckets.where(F.col("bytes") > limit).select("prefix")
        if over.isEmpty():
            return reduce(DataFrame.union, done)
        sizes = sizes.withColumn("prefix", _prefix(F.lit(depth))).join(over, "prefix", "left_semi").select("_bits", "_bytes")
        depth += 1


def assign_shards(docs: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """Add each document's ``shard``, the leading bits of its hash, and ``n_bytes`` of UTF-8 text.

    No shard holds more than ``limit`` bytes, but for one that a single document fills. Copies of
    one row (same id and text) that exceed the limit together have the same bits, so they are
    dealt at random to numbered shards of their own, enough of them that none overflows in
    practice. Null texts have 0 bytes and null ids are hashed like others. Columns named ``shard``
    or ``n_bytes`` are replaced, all others stay. No documents give no rows.
    """
    spark = docs.sparkSession
    # Other columns stay in one struct, where their names can't clash with those used here.
    sized = docs.drop("shard", "n_bytes").select(
        F.struct("*").alias("_row"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("_bits"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    per_hash = sized.groupBy("_bits").agg(F.sum("n_bytes").alias("_bytes"), F.max("n_bytes").alias("_each"))
    per_hash = materialize(spark, per_hash, "sharding", "sizes")
    total = per_hash.agg(F.sum("_bytes")).first()[0] or 0

    room = F.greatest(F.lit(limit) - 8 * F.sqrt(F.lit(float(limit)) * F.col("_each")), F.least(F.lit(limit), F.col("_each")))
    parts = F.when(F.col("_bytes") > F.col("_each"), F.ceil(F.col("_bytes") / room)).otherwise(F.lit(1))
    heavy = per_hash.where(F.col("_bytes") > limit).select(F.col("_bits").alias("_heavy"), parts.cast("int").alias("_parts"))
    heavy = materialize(spark, heavy, "sharding", "heavy")

    start = max(0, (int(total) // limit).bit_length() - 1)
    buckets = materialize(spark, split_buckets(per_hash.where(F.col("_bytes") <= limit), limit, start), "sharding", "directory")
    # The directory has one entry for each bucket before any split, with the few buckets that it was split into.
    cell = F.call_function("shiftright", F.col("prefix"), (F.col("depth") - F.lit(start)).cast("int"))
    index = buckets.groupBy(cell.alias("_cell")).agg(F.collect_list(F.struct("depth", "prefix")).alias("_buckets"))
    index = materialize(spark, index, "sharding", "index")

    found = sized.withColumn("_cell", _prefix(F.lit(start))).join(index, "_cell", "left").join(heavy, F.col("_bits") == F.col("_heavy"), "left")
    own = F.get(F.filter("_buckets", lambda bucket: _prefix(bucket["depth"]) == bucket["prefix"]), F.lit(0))
    digits = F.lpad(F.bin("_bits"), HASH_BITS, "0")
    part = F.floor(F.rand(11) * F.col("_parts")).cast("string")
    shard = F.when(F.col("_heavy").isNotNull(), F.concat(digits, F.lit("-"), part)).otherwise(F.substring(digits, F.lit(1), own["depth"]))
    named = found.select("_row", "n_bytes", F.concat(F.lit("b"), shard).alias("shard"))
    return named.select("_row.*", "n_bytes", "shard")


def write_shards(docs: DataFrame, folder: str | None = None, limit: int = 32 << 20) -> DataFrame:
    """Write each shard of :func:`assign_shards` as a folder ``shard=<bits>`` and return the table.

    ``folder`` defaults to a new one below spark.checkpoint.dir.
    """
    spark = docs.sparkSession
    folder = folder or f"{new_run_dir(spark, 'sharding')}/shards"
    shards = assign_shards(docs, limit)
    write_new_table(shards.repartition("shard"), folder, ["shard"])
    kept = [T.StructField(f.name, f.dataType) for f in shards.schema if f.name != "shard"]
    return spark.read.schema(T.StructType([*kept, T.StructField("shard", T.StringType())])).parquet(folder)
