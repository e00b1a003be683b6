"""Token counts kept up to date while text lines arrive as files.

The running count of every token lives in Spark's state store, and each micro-batch writes the tokens
whose counts changed. As counts only grow, a token's greatest one is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import tokens as ops
from tidewater.streaming.runner import run, write_batch, written


def start_token_counts(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the running token count over a streaming DataFrame of lines (``value``)."""
    counts = ops.tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
    return run(writer, checkpoint, trigger)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every token seen so far."""
    return written(spark, out_dir, "token string, n long").groupBy("token").agg(F.max("n").alias("n"))
