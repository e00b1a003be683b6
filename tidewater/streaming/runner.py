"""Running streams so that a stop or a failure neither loses nor repeats results.

Spark keeps what it needs for that: progress and state in the checkpoint, and the files that count in
the file sink's commit log. Streams append rows that add up, or of which the newest counts, and readers
put them together. Work that can't end in the file sink runs per micro-batch and writes a folder
named for it, which a replay of the micro-batch replaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidewater.sources.tables import is_missing

BATCH = "batch"


def combined(rows: DataFrame, keys: list[str], values: Mapping[str, str]) -> DataFrame:
    """Rows with equal keys reduced to one, within each batch of rows that a task reads.

    ``values`` maps columns to ``sum``, ``min`` or ``max``. This keeps no state, so it works ahead of a
    stream's sink or state: a key with a large share of all rows hardly travels, and little is stored.
    """
    kept = rows.select(*keys, *values)

    def run_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(keys).aggregate(list(values.items()))
            names = [found.column(k) for k in keys] + [found.column(f"{c}_{how}") for c, how in values.items()]
            yield from pa.table(names, [*keys, *values]).combine_chunks().to_batches()

    return kept.mapInArrow(run_batch, kept.schema)


def append(rows: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table in ``out_dir``, each once."""
    return run(rows.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint, trigger)


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write what micro-batch ``batch_id`` gave, in place of what an earlier try of it left."""
    rows.write.mode("overwrite").parquet(f"{folder}/{BATCH}={int(batch_id)}")


def written(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The rows of all micro-batches so far, with the column ``batch``; empty before the first one."""
    full = spark.createDataFrame([], schema).schema.add(BATCH, "long")
    try:
        return spark.read.schema(full).parquet(folder)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return spark.createDataFrame([], full)


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint. With the default trigger (everything available
    now, in as many micro-batches as the source's limits allow) the call returns when the
    input is used up; with another trigger it returns the running query."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so it doesn't have to fit in memory.

    Each task opens a store of its own, so there are no more tasks than cores; the checkpoint keeps their number.
    """
    tasks = min(int(spark.conf.get(SHUFFLE_TASKS)), spark.sparkContext.defaultParallelism)
    wanted = {STATE_PROVIDER: ROCKSDB, SHUFFLE_TASKS: str(tasks)}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_stateful(results: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows that a stateful processor emits to a Parquet table in ``out_dir``.

    State and progress are in the checkpoint, and the file sink's commit log counts each row once, so a
    restarted stream neither loses nor repeats rows. Stateful processors need the RocksDB state store.
    """
    with state_on_disk(results.sparkSession):
        return append(results, out_dir, checkpoint, trigger)
