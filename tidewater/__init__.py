"""tidewater: Spark-native jobs for feeds, text exports, keyed stores, wide-column tables
and partitioned message logs.

Every job is a plain function from DataFrames to DataFrames (``tidewater.operators``), a
streaming wrapper around the same function (``tidewater.streaming``), or a table-level job
that reads a folder of Parquet tables and returns its result (``tidewater.plans``).
"""

__version__ = "0.1.0"
