"""Writing to and reading from external stores that Spark has no connector for.

Both helpers run caller-supplied code on the executors, one connection per partition,
and move rows in batches, so the number of round trips follows the batch size rather than
the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def partition_writer(
    frame: DataFrame,
    connect: Callable[[], Any],
    write_batch: Callable[[Any, list], None],
    batch_size: int = 500,
    close: Callable[[Any], None] = lambda conn: conn.close(),
) -> None:
    """Write every row of ``frame`` to an external store.

    Each partition opens one connection with ``connect()``, hands its rows to
    ``write_batch(conn, rows)`` in lists of at most ``batch_size``, and closes the
    connection even when a write fails. ``repartition(n)`` first sets the number of
    parallel writers. A retried task writes its partition again, so the store's writes
    should be idempotent (keyed puts or upserts).
    """

    def run(rows: Iterable) -> None:
        conn = connect()
        try:
            batch: list = []
            for row in rows:
                batch.append(row)
                if len(batch) >= batch_size:
                    write_batch(conn, batch)
                    batch = []
            if batch:
                write_batch(conn, batch)
        finally:
            close(conn)

    frame.foreachPartition(run)


def batched_lookup(
    keys: DataFrame,
    connect: Callable[[], Any],
    fetch: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    batch_size: int = 100,
    close: Callable[[Any], None] = lambda conn: conn.close(),
) -> DataFrame:
    """Look up a table of keys in an external store, ``batch_size`` keys per request.

    Each partition opens one connection; ``fetch(conn, batch)`` receives an Arrow batch of
    at most ``batch_size`` key rows and returns an Arrow batch of results matching
    ``schema``. The keys stay distributed: no key list passes through the driver.
    """
    size = int(batch_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conn = connect()
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, size):
                    yield fetch(conn, batch.slice(start, size))
        finally:
            close(conn)

    return keys.mapInArrow(run, schema)
