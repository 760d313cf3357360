"""Each job against its reference SQL (DuckDB) on the small tables and on the odd-row tables."""

from __future__ import annotations

import os

import pytest

from compare import duck, duck_rows, spark_rows, diff, close_enough
from conftest import data_dir
from eventhouse.plans import reference_sql, reports, warehouse
from eventhouse.streaming import jobs as stream_jobs

JOBS = {
    "conform_events_ts": warehouse.conform_events_ts_job,
    "conform_events_day": warehouse.conform_events_day_job,
    "quarantine_bad_lines": warehouse.quarantine_job,
    "dedup_rows": warehouse.dedup_rows_job,
    "load_events_timestamped": warehouse.load_events_timestamped_job,
    "load_events_daily": warehouse.load_events_daily_job,
    "load_items_numeric": warehouse.load_items_numeric_job,
    "load_items_text": warehouse.load_items_text_job,
    "salvage_rejected_files": warehouse.salvage_rejected_files_job,
    "complete_product_records": reports.complete_product_records_report,
    "brand_misspellings": reports.brand_misspellings_report,
    "shopper_weekly_features": reports.shopper_weekly_features_report,
    "update_warehouse": warehouse.update_warehouse_job,
    "compare_wide_tables": warehouse.compare_wide_tables_job,
    "load_directory": warehouse.load_directory_job,
    "validate_file_manifest": warehouse.validate_file_manifest_job,
    "append_table": warehouse.append_table_job,
    "union_by_prefix": warehouse.union_by_prefix_job,
    "dedup_in_place": warehouse.dedup_in_place_job,
    "enrich_join": warehouse.enrich_join_job,
    "materialize": warehouse.materialize_job,
    "build_warehouse": warehouse.build_warehouse_job,
    "enrich_join_incremental": warehouse.enrich_join_incremental_job,
    "withdraw_file": warehouse.withdraw_file_job,
    "refresh_daily_mart": warehouse.refresh_daily_mart_job,
    "catalog_quarantine": warehouse.catalog_quarantine_job,
    "enrich_as_of": reports.enrich_as_of_report,
    "stream_quarantine": stream_jobs.stream_quarantine_job,
    "catalog_stream_upsert": stream_jobs.catalog_stream_upsert_job,
    "delete_user_events": warehouse.delete_user_events_job,
    "partitioned_fact_export": warehouse.partitioned_fact_export_job,
    "restart_load_after_stop": warehouse.restart_load_after_stop_job,
    "reload_period": warehouse.reload_period_job,
    "load_items_report": warehouse.load_items_report_job,
    "period_reconciliation": warehouse.period_reconciliation_job,
    "upsert_catalog": reports.upsert_catalog_report,
    "catalog_key_conflicts": reports.catalog_key_conflicts_report,
    "catalog_scd2_history": reports.catalog_scd2_history_report,
    "column_profile": reports.column_profile_report,
    "brand_spelling_variants": reports.brand_spelling_variants_report,
    "late_arrivals": reports.late_arrivals_report,
    "cross_file_duplicates": reports.cross_file_duplicates_report,
    "near_duplicate_events": reports.near_duplicate_events_report,
    "unmatched_products": reports.unmatched_products_report,
    "shared_sessions": reports.shared_sessions_report,
    "enrich_left_join": reports.enrich_left_join_report,
    "daily_event_counts": reports.daily_event_counts_report,
    "daily_active_users": reports.daily_active_users_report,
    "rolling_7day_active_users": reports.rolling_7day_active_users_report,
    "hourly_activity_heatmap": reports.hourly_activity_heatmap_report,
    "product_daily_activity": reports.product_daily_activity_report,
    "top_users_by_events": reports.top_users_by_events_report,
    "bot_user_detection": reports.bot_user_detection_report,
    "daily_revenue": reports.daily_revenue_report,
    "cumulative_revenue": reports.cumulative_revenue_report,
    "revenue_by_brand": reports.revenue_by_brand_report,
    "revenue_by_category_rollup": reports.revenue_by_category_rollup_report,
    "top_products_per_category": reports.top_products_per_category_report,
    "top_brands_per_category": reports.top_brands_per_category_report,
    "user_rfm": reports.user_rfm_report,
    "repeat_purchase_rate": reports.repeat_purchase_rate_report,
    "monthly_cohort_retention": reports.monthly_cohort_retention_report,
    "session_summary": reports.session_summary_report,
    "sessionize_by_gap": reports.sessionize_by_gap_report,
    "cart_abandonment": reports.cart_abandonment_report,
    "session_paths": reports.session_paths_report,
    "event_type_transitions": reports.event_type_transitions_report,
    "time_to_purchase": reports.time_to_purchase_report,
    "entry_product_conversion": reports.entry_product_conversion_report,
    "product_funnel": reports.product_funnel_report,
    "brand_funnel": reports.brand_funnel_report,
    "price_history": reports.price_history_report,
    "product_price_stats": reports.product_price_stats_report,
    "price_outliers": reports.price_outliers_report,
    "co_view_pairs": reports.co_view_pairs_report,
    "frequently_bought_together": reports.frequently_bought_together_report,
    "product_transitions": reports.product_transitions_report,
    "approx_distinct_users": reports.approx_distinct_users_report,
    "heavy_hitter_products": reports.heavy_hitter_products_report,
    "similar_products": reports.similar_products_report,
}

STREAM_JOBS = {
    "stream_ingest_events": stream_jobs.stream_ingest_events_job,
    "stream_dedup_watermark": stream_jobs.stream_dedup_watermark_job,
    "stream_enrich": stream_jobs.stream_enrich_job,
    "stream_hourly_counts": stream_jobs.stream_hourly_counts_job,
    "stream_session_windows": stream_jobs.stream_session_windows_job,
    "stream_revenue_by_brand": stream_jobs.stream_revenue_by_brand_job,
    "stream_bot_alerts": stream_jobs.stream_bot_alerts_job,
    "stream_purchase_attribution": stream_jobs.stream_purchase_attribution_job,
    "stream_cart_reminders": stream_jobs.stream_cart_reminders_job,
}

SQL = reference_sql.all_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    got = spark_rows(JOBS[name](spark, path))
    want = duck_rows(duck(path), SQL[name])
    assert close_enough(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_matches_batch(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    got = spark_rows(STREAM_JOBS[name](spark, path))
    want = duck_rows(duck(path), SQL[name])
    assert close_enough(got, want), diff(got, want)


def test_every_reference_has_a_job():
    assert set(SQL) <= set(JOBS) | set(STREAM_JOBS)
