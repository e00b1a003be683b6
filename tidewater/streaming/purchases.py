"""The purchase feed as a stream: summaries per 10-second arrival batch and running totals.

Both keep what they know in Spark's state store, so a micro-batch never reads earlier ones again. An
arrival batch can reach over micro-batches, and lines may come late or out of order: a summary is then
written anew, and a user's first purchase moves to the earlier batch. Results don't depend on how
the input was cut.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidewater.operators import purchases as ops
from tidewater.streaming.runner import append, run, run_stateful, state_on_disk, write_batch, written

SUMMARY = "at long, num_purchases long, unique_users long, total_revenue double, top_product string"
TOTALS = "at long, user string, of_user byte, n long, rev double, first long"
REJECTS = "arrived_at timestamp, value string, reject_reason string"
#: Arrival batches whose summaries are kept under one key.
BATCHES_IN_KEY = 6


def _arrived(lines: DataFrame, seconds: int) -> DataFrame:
    """Purchases with the start of their arrival batch (``at``, in microseconds)."""
    valid = ops.with_batch(ops.valid_purchases(ops.parse_purchases(lines)), seconds)
    return valid.select(F.unix_micros("batch_start").alias("at"), "user", "product", F.lit(1).cast("long").alias("n"), F.col("price").alias("rev"))


def _doubles(values) -> pd.Series:
    """A column in which NaN stays a number; as an ordinary pandas column it would arrive as null."""
    return pd.Series(pd.arrays.ArrowExtensionArray(pa.array([float(x) for x in values], pa.float64())))


class BatchSummaries(StatefulProcessor):
    """Keeps users and product counts of each arrival batch; emits its summary whenever it grows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.batches = handle.getMapState("batches", "at long", "n long, rev double, users string, products string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changed = {}
        for frame in rows:
            for at, user, product, n, rev in zip(*(frame[c].tolist() for c in ("at", "user", "product", "n", "rev")), strict=True):
                if at not in changed:
                    count, total, users, products = self.batches.getValue((at,)) or (0, 0.0, "[]", "{}")
                    changed[at] = [count, total, set(json.loads(users)), Counter(json.loads(products))]
                known = changed[at]
                known[0] += n
                known[1] += rev
                known[2].add(user)
                known[3][product] += n
        out = []
        for at, (n, rev, users, products) in changed.items():
            self.batches.updateValue((at,), (n, rev, json.dumps(sorted(users)), json.dumps(products)))
            top = min(products, key=lambda x: (-products[x], x.encode("utf-8", "surrogatepass")))
            out.append((at, n, len(users), rev, top))
        found = pd.DataFrame(out, columns=["at", "num_purchases", "unique_users", "total_revenue", "top_product"])
        yield found.assign(total_revenue=_doubles(found["total_revenue"]))


def start_summaries(lines: DataFrame, out_dir: str, checkpoint: str, seconds: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Summarise a streaming DataFrame of feed lines per arrival batch."""
    slot = F.floor(F.col("at") / F.lit(BATCHES_IN_KEY * seconds * 1_000_000))
    summaries = _arrived(lines, seconds).withColumn("slot", slot).groupBy("slot").transformWithStateInPandas(
        BatchSummaries(), outputStructType=SUMMARY, outputMode="Append", timeMode="None"
    )
    return run_stateful(summaries, out_dir, checkpoint, trigger)


def batch_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival batch: purchases, distinct users, revenue and top product. Batches only grow, so the
    summary with the most purchases is the newest."""
    figures = ["num_purchases", "unique_users", "total_revenue", "top_product"]
    newest = spark.read.schema(SUMMARY).parquet(out_dir).groupBy("at").agg(F.max(F.struct(*figures)).alias("_s"))
    return newest.select(F.timestamp_micros("at").alias("batch_start"), *[F.col(f"_s.{x}").alias(x) for x in figures])


def start_totals(lines: DataFrame, out_dir: str, checkpoint: str, seconds: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the figures behind the running totals of a streaming DataFrame of feed lines.

    One aggregate keeps the purchases and revenue of each arrival batch and the first arrival batch of each
    user. A micro-batch writes those that it touched.
    """
    figures = _arrived(lines, seconds).groupingSets([["at"], ["user"]], "at", "user").agg(
        F.grouping("at").alias("of_user"), F.sum("n").alias("n"), F.sum("rev").alias("rev"), F.min("at").alias("first")
    )
    writer = figures.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
    with state_on_disk(lines.sparkSession):
        return run(writer, checkpoint, trigger)


def running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cumulative purchases, distinct users and revenue after each non-empty batch.

    Purchases only get more and a user's first batch only gets earlier, which tells the newest figures.
    """
    newest = written(spark, out_dir, TOTALS).groupBy("of_user", "at", "user").agg(F.max(F.struct("n", "rev")).alias("sums"), F.min("first").alias("first"))
    of_batch = F.col("of_user") == 0
    sums = newest.groupBy(F.when(of_batch, F.col("at")).otherwise(F.col("first")).alias("at")).agg(
        F.sum(F.when(of_batch, F.col("sums.n"))).alias("n"), F.sum(F.when(of_batch, F.col("sums.rev"))).alias("rev"), F.sum("of_user").alias("new_users")
    )
    return ops.cumulate(sums.select(F.timestamp_micros("at").alias("batch_start"), "n", "rev", "new_users"))


def start_quarantine(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set aside the lines that don't parse, with their reason."""
    return append(ops.rejected_lines(ops.parse_purchases(lines, keep=("value",))), out_dir, checkpoint, trigger)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected line with its arrival time and reason."""
    return spark.read.schema(REJECTS).parquet(out_dir)
