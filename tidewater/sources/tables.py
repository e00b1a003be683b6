"""Reading the folder of Parquet tables that the jobs work on."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return err.getCondition() == "PATH_NOT_FOUND"


def stream_table(spark: SparkSession, tables_dir: str, name: str, **options: str) -> DataFrame:
    """Read table ``name`` as a file stream with the table's own schema.

    A table stored as a folder is watched as that folder, so files added to it arrive as
    later micro-batches. A table stored as one file is read from ``tables_dir`` through a
    file-name filter, since a file stream needs a folder to watch.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    if is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def is_local_file(path: str) -> bool:
    """True for a plain file on the local file system. Tables on cluster storage are
    folders, so they are never listed just to find this out."""
    if "://" in path and not path.startswith("file:"):
        return False
    return os.path.isfile(path.removeprefix("file://").removeprefix("file:"))
