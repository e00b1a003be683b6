"""Writing job results as new tables in the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir


def write_new_table(frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int) -> None:
    """Write ``frame`` as a Parquet folder at ``path``, replacing a folder this job wrote
    there before (a rerun of the same step gives the same table)."""
    writer = frame.write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, frame: DataFrame, job: str, name: str, **options: int) -> DataFrame:
    """Write ``frame`` as table ``name`` of a fresh run folder of ``job`` and return the
    written table. Reading back the files cuts the lineage: later steps start from the
    stored table instead of recomputing it. ``options`` are those of Parquet's writer."""
    path = f"{new_run_dir(spark, job)}/{name}"
    write_new_table(frame, path, **options)
    return spark.read.parquet(path)
