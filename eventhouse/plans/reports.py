"""Runnable reports over a landing folder.

Each ``*_report`` function takes a SparkSession and the folder holding the
landed tables, builds the clean inputs it needs (typed events, deduplicated
events, the current product dimension, the left-enriched events) and returns
the report DataFrame. Clean events are stored once per state of the landing
folder (:mod:`eventhouse.plans.eventstore`). Nothing is collected; Spark runs
the report's plan when the caller writes or reads the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.operators import activity, catalog, graph, misspellings, models, prices, quality, revenue, sessions, sketches
from eventhouse.operators.conform import conform_events
from eventhouse.operators.enrich import enrich_as_of, enrich_left_join
from eventhouse.plans import dimension
from eventhouse.plans.eventstore import stored_events
from eventhouse.session import fresh_namespace, qualified, scratch_path
from eventhouse.sources.landing import catalog_lines, event_lines, landed_files


def products(spark: SparkSession, folder: str) -> DataFrame:
    """The current product dimension from all catalogue files."""
    return catalog.upsert_catalog(catalog_lines(spark, folder), landed_files(spark, folder, "items"))


def enriched_events(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every clean event with its current product attributes."""
    return enrich_left_join(stored_events(spark, folder, zone), products(spark, folder))


# catalogue
def _in_two_deliveries(apply, spark: SparkSession, folder: str) -> str:
    """A new namespace in which ``apply`` took the catalogue files landed first, then all of them."""
    namespace = fresh_namespace(spark, "catalogue")
    lines, files = catalog_lines(spark, folder), landed_files(spark, folder, "items")
    first = files.agg(F.min("landed_at").alias("first"))
    apply(spark, lines, files.join(first, F.col("landed_at") == F.col("first")).drop("first"), namespace)
    apply(spark, lines, files, namespace)
    return namespace


def upsert_catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension table after the first catalogue file and the later ones."""
    namespace = _in_two_deliveries(dimension.apply_to_products, spark, folder)
    return catalog.current_products(spark.table(qualified(namespace, dimension.PRODUCTS)))


def catalog_scd2_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """The version history table after the first catalogue file and the later ones."""
    namespace = _in_two_deliveries(dimension.apply_to_history, spark, folder)
    return spark.table(qualified(namespace, dimension.HISTORY)).drop("file_name")


def complete_product_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """One complete record per product, written as a table."""
    table = qualified(fresh_namespace(spark, "catalogue"), "complete_products")
    usable = catalog.usable_lines(catalog_lines(spark, folder), landed_files(spark, folder, "items"))
    catalog.complete_products(usable).write.saveAsTable(table)
    return spark.table(table)


def brand_misspellings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of catalogue brands whose names are nearly the same."""
    return misspellings.brand_misspellings(catalog_lines(spark, folder))


def shopper_weekly_features_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly feature table per shopper."""
    table = qualified(fresh_namespace(spark, "features"), "shopper_weeks")
    activity.weekly_features(stored_events(spark, folder)).write.saveAsTable(table)
    return spark.table(table)


def enrich_as_of_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean event with the product attributes in force when it happened."""
    history = catalog.catalog_scd2_history(catalog_lines(spark, folder), landed_files(spark, folder, "items"))
    return enrich_as_of(stored_events(spark, folder), history)


def catalog_key_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_key_conflicts(catalog_lines(spark, folder))


def brand_spelling_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.brand_spelling_variants(catalog_lines(spark, folder))


# data quality
def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(conform_events(event_lines(spark, folder)))


def cross_file_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cross_file_duplicates(conform_events(event_lines(spark, folder)))


def near_duplicate_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.near_duplicate_events(stored_events(spark, folder))


def column_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile(event_lines(spark, folder))


def unmatched_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_products(stored_events(spark, folder), catalog_lines(spark, folder))


def shared_sessions_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_sessions(stored_events(spark, folder))


def enrich_left_join_report(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_events(spark, folder)


# activity
def daily_event_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_event_counts(stored_events(spark, folder))


def daily_active_users_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_active_users(stored_events(spark, folder))


def rolling_7day_active_users_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_7day_active_users(stored_events(spark, folder))


def hourly_activity_heatmap_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_activity_heatmap(stored_events(spark, folder))


def product_daily_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.product_daily_activity(stored_events(spark, folder))


def top_users_by_events_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_users_by_events(stored_events(spark, folder))


def bot_user_detection_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.bot_user_detection(stored_events(spark, folder))


# revenue
def daily_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_revenue(stored_events(spark, folder))


def cumulative_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.cumulative_revenue(stored_events(spark, folder))


def revenue_by_brand_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_brand(enriched_events(spark, folder))


def revenue_by_category_rollup_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_category_rollup(enriched_events(spark, folder))


def top_products_per_category_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_products_per_category(enriched_events(spark, folder))


def top_brands_per_category_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_brands_per_category(enriched_events(spark, folder))


def user_rfm_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.user_rfm(stored_events(spark, folder))


def repeat_purchase_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.repeat_purchase_rate(stored_events(spark, folder))


def monthly_cohort_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_cohort_retention(stored_events(spark, folder))


# sessions and funnels
def session_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_summary(stored_events(spark, folder))


def sessionize_by_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessionize_by_gap(stored_events(spark, folder))


def cart_abandonment_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.cart_abandonment(stored_events(spark, folder))


def session_paths_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_paths(stored_events(spark, folder))


def event_type_transitions_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.event_type_transitions(stored_events(spark, folder))


def time_to_purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.time_to_purchase(stored_events(spark, folder))


def entry_product_conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.entry_product_conversion(stored_events(spark, folder))


def product_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.product_funnel(stored_events(spark, folder))


def brand_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.brand_funnel(enriched_events(spark, folder))


# prices
def price_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_history(stored_events(spark, folder))


def product_price_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    return prices.product_price_stats(stored_events(spark, folder))


def price_outliers_report(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_outliers(stored_events(spark, folder))


# baskets and browsing graph
def co_view_pairs_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.co_view_pairs(stored_events(spark, folder))


def frequently_bought_together_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.frequently_bought_together(stored_events(spark, folder))


def frequent_itemsets_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.frequent_itemsets(stored_events(spark, folder))


def product_transitions_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.product_transitions(stored_events(spark, folder))


def product_pagerank_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank(graph.product_transitions(stored_events(spark, folder)))


def product_components_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.product_components(stored_events(spark, folder))


# sketches and samples
def approx_distinct_users_report(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_users(stored_events(spark, folder))


def approx_price_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_price_quantiles(enriched_events(spark, folder))


def heavy_hitter_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_products(stored_events(spark, folder))


def stratified_event_sample_report(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return sketches.stratified_event_sample(stored_events(spark, folder), seed)


# models
def session_purchase_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of sessions from the cut-off on; the model is saved below the checkpoint folder."""
    scores, auc = models.session_purchase_model(stored_events(spark, folder), scratch_path(spark, "model"))
    print(f"session purchase model: area under ROC on scored sessions = {auc:.4f}")
    return scores


def als_recommendations_report(spark: SparkSession, folder: str) -> DataFrame:
    return models.als_recommendations(stored_events(spark, folder))


def user_segments_kmeans_report(spark: SparkSession, folder: str) -> DataFrame:
    return models.user_segments_kmeans(stored_events(spark, folder))


def category_demand_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    return models.category_demand_forecast(enriched_events(spark, folder))


def churn_prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_prediction(stored_events(spark, folder))


def similar_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.similar_products(stored_events(spark, folder))
