"""Structured Streaming versions of the jobs: replay-safe micro-batch outputs with
compaction (``runner``), the purchase feed (``purchases``), token counts (``tokens``),
store and cell write streams (``stores``), log streams (``log``), and the resumable
consumer and backlog drain (``consume``)."""
