"""Jobs of ``(spark, tables_dir)`` over a folder of Parquet tables, each returning its
result as a DataFrame, with DuckDB SQL beside them that states the same results."""
