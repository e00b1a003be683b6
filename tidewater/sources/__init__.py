"""Where data comes from and goes to: Parquet tables (``tables``), plain text (``text``),
JDBC databases (``jdbc``), message logs and Kafka (``messages``), and external stores
reached from executors (``external``)."""
