"""Plain text lines, as files or as a stream.

Files are read line by line with no header, quote or delimiter handling (splitting is
left to the operators), which is what comma-delimited exports need when their fields are
counted as raw tokens. Lines end at ``\\n`` only, so a ``\\r`` stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the files: ``path, value``. Files split across tasks by size."""
    return spark.read.option("lineSep", "\n").text(paths).select(F.input_file_name().alias("path"), "value")


def stream_text_lines(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Lines of files as they appear in ``folder``: ``path, value``, a replayable source."""
    lines = spark.readStream.option("maxFilesPerTrigger", str(int(files_per_batch))).option("lineSep", "\n").text(folder)
    return lines.select(F.input_file_name().alias("path"), "value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines sent to a TCP socket: ``value``. The socket source keeps no replay log, so a
    restart loses what arrived before it; prefer a file or Kafka source where that matters."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
