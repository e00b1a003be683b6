"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files tidewater.zip tidewater/__main__.py run purchase_daily_summary \\
        --tables /data/tables --out /data/results/daily_summary
    python -m tidewater list
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import cells, log, purchases, records, stores, streams, tokens
from tidewater.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "parse_purchases": purchases.parse_purchases,
    "purchase_reject_summary": purchases.purchase_reject_summary,
    "purchase_repeat_deliveries": purchases.purchase_repeat_deliveries,
    "purchase_user_sessions": purchases.purchase_user_sessions,
    "products_bought_together": purchases.products_bought_together,
    "purchase_daily_summary": purchases.purchase_daily_summary,
    "purchase_batch_summary": purchases.purchase_batch_summary,
    "product_popularity_ranking": purchases.product_popularity_ranking,
    "purchase_running_totals_batch": purchases.purchase_running_totals_batch,
    "user_spend_totals": purchases.user_spend_totals,
    "product_revenue_totals": purchases.product_revenue_totals,
    "approx_daily_unique_users": purchases.approx_daily_unique_users,
    "approx_top_products": purchases.approx_top_products,
    "purchase_price_quantiles": purchases.purchase_price_quantiles,
    "token_count": tokens.token_count,
    "explode_tokens": tokens.explode_tokens,
    "token_top_k": tokens.token_top_k,
    "approx_token_frequencies": tokens.approx_token_frequencies,
    "people_cached_filter_count_take": records.people_cached_filter_count_take,
    "kv_upsert": stores.kv_upsert,
    "hash_upsert": stores.hash_upsert,
    "store_write_log_apply": stores.store_write_log_apply,
    "store_value_history": stores.store_value_history,
    "kv_pattern_read": stores.kv_pattern_read,
    "hash_multi_read": stores.hash_multi_read,
    "kv_prefix_stats": stores.kv_prefix_stats,
    "hash_field_stats": stores.hash_field_stats,
    "cell_text_decode": cells.cell_text_decode,
    "cell_latest_get": cells.cell_latest_get,
    "cell_bulk_get_render": cells.cell_bulk_get_render,
    "cell_bulk_put": cells.cell_bulk_put,
    "cell_version_trim": cells.cell_version_trim,
    "cell_sql_table": cells.cell_sql_table,
    "cell_row_widths": cells.cell_row_widths,
    "message_decode": log.message_decode,
    "log_bounds": log.log_bounds,
    "log_offsets_before": log.log_offsets_before,
    "log_pending": log.log_pending,
    "resume_positions": log.resume_positions,
    "commit_offsets": log.commit_offsets,
    "commit_writes_apply": log.commit_writes_apply,
    "group_seek_to_time": log.group_seek_to_time,
    "subscription_start_offsets": log.subscription_start_offsets,
    "meter_readings_ingest": log.meter_readings_ingest,
    "alarm_last_reading": log.alarm_last_reading,
    "consumer_lag_report": log.consumer_lag_report,
    "log_compacted_view": log.log_compacted_view,
    "retry_duplicates": log.retry_duplicates,
    "late_message_report": log.late_message_report,
    "hot_message_keys": log.hot_message_keys,
    "approx_message_key_cardinality": log.approx_message_key_cardinality,
    "message_log_minute_counts": log.message_log_minute_counts,
    "publish_messages": log.publish_messages,
    "topic_partition_skew": log.topic_partition_skew,
    "purchase_stream_summary": streams.purchase_stream_summary,
    "purchase_running_totals": streams.purchase_running_totals,
    "token_count_stream": streams.token_count_stream,
    "store_writes_stream_apply": streams.store_writes_stream_apply,
    "cell_stream_put": streams.cell_stream_put,
    "dedup_retried_messages": streams.dedup_retried_messages,
    "topic_minute_counts": streams.topic_minute_counts,
    "late_message_stream": streams.late_message_stream,
    "consumer_lag_stream": streams.consumer_lag_stream,
    "log_history_to_cells": streams.log_history_to_cells,
    "log_archive": streams.log_archive,
    "resumable_consume_commit": streams.resumable_consume_commit,
    "backlog_drain_batches": streams.backlog_drain_batches,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run a tidewater job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    run.add_argument("--out", required=True, help="folder to write the result to (must not exist)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0
    spark = build_session(app_name=f"tidewater {args.job}")
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0
