"""Runnable streaming jobs over a landing folder.

Each job replays the landed event lines of ``folder`` as a stream through the
stages it needs, each stage with its own sink and checkpoint below the shared
checkpoint folder, and returns the final content of its sink as a batch
DataFrame. Ingestion is run twice on the same checkpoint to show that a
restart neither loses nor repeats a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventhouse.operators.catalog import current_products
from eventhouse.plans.dimension import PRODUCTS
from eventhouse.plans.reports import products
from eventhouse.schemas import EVENT_FIELDS
from eventhouse.session import fresh_namespace, qualified, scratch_path
from eventhouse.sources.landing import landed_files
from eventhouse.streaming import followup
from eventhouse.streaming import pipeline as P


@dataclass
class StreamRoot:
    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _ingested(spark: SparkSession, folder: str, restarts: int = 1) -> tuple[StreamRoot, DataFrame]:
    r = StreamRoot(scratch_path(spark, "stream"))
    for _ in range(1 + restarts):
        P.ingest(spark, folder, r.sink("events"), r.sink("quarantine"), r.checkpoint("ingest"))
    return r, spark.read.parquet(r.sink("events")).drop("batch")


def _deduped(spark: SparkSession, folder: str) -> tuple[StreamRoot, DataFrame]:
    r = StreamRoot(scratch_path(spark, "stream"))
    P.dedup_replay(spark, folder, r.sink("replay"), r.sink("dedup"), r.checkpoint("dedup"))
    return r, spark.read.parquet(r.sink("dedup")).drop("batch")


def stream_ingest_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table after streaming every landed line, with a restart."""
    _, typed = _ingested(spark, folder)
    return typed.select("file_name", "line_no", *EVENT_FIELDS)


def stream_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table that the ingest stream wrote, with a restart."""
    r, _ = _ingested(spark, folder)
    return spark.read.parquet(r.sink("quarantine")).drop("batch")


def catalog_stream_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after streaming every catalogue file, with a restart."""
    r, namespace = StreamRoot(scratch_path(spark, "stream")), fresh_namespace(spark, "catalogue")
    for _ in range(2):
        P.catalogue(spark, folder, landed_files(spark, folder, "items"), namespace, r.checkpoint("catalogue"))
    return current_products(spark.table(qualified(namespace, PRODUCTS)))


def stream_dedup_watermark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed lines surviving the ten-minute repeat horizon."""
    _, deduped = _deduped(spark, folder)
    return deduped.select("file_name", "line_no", "landed_at", *EVENT_FIELDS)


def stream_hourly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly counts per type from the deduplicated stream."""
    r, deduped = _deduped(spark, folder)
    P.hourly_counts(spark, P.sink_stream(spark, r.sink("dedup"), deduped), r.sink("hourly"),
                    r.sink("hourly_late"), r.checkpoint("hourly"))
    return P.read_hourly_counts(spark, r.sink("hourly"))


def stream_session_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Final shopper session windows from the deduplicated stream."""
    r, deduped = _deduped(spark, folder)
    # A finite replay: windows still open when the landed lines run out are reported too.
    P.session_windows(spark, P.sink_stream(spark, r.sink("dedup"), deduped), r.sink("sessions"),
                      r.checkpoint("sessions"), output_mode="complete")
    return P.read_session_windows(spark, r.sink("sessions"))


def stream_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed line with its product's current attributes."""
    r, typed = _ingested(spark, folder, restarts=0)
    P.enrich(spark, P.sink_stream(spark, r.sink("events"), typed), products(spark, folder),
             r.sink("enriched"), r.checkpoint("enrich"))
    return spark.read.parquet(r.sink("enriched"))


def stream_revenue_by_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Brand revenue totals after the whole deduplicated stream."""
    r, deduped = _deduped(spark, folder)
    P.revenue_by_brand(spark, P.sink_stream(spark, r.sink("dedup"), deduped), products(spark, folder),
                       r.sink("brand_revenue"), r.checkpoint("brand_revenue"))
    return spark.read.parquet(r.sink("brand_revenue"))


def stream_bot_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute shopper alerts from the deduplicated stream."""
    r, deduped = _deduped(spark, folder)
    P.bot_alerts(spark, P.sink_stream(spark, r.sink("dedup"), deduped), r.sink("alerts"), r.checkpoint("alerts"))
    P.close_bot_alerts(spark, r.sink("alerts"))
    return spark.read.parquet(r.sink("alerts")).drop("batch")


def stream_purchase_attribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed purchase with the views that led to it in the hour before."""
    r, deduped = _deduped(spark, folder)
    followup.attribute_purchases(spark, P.sink_stream(spark, r.sink("dedup"), deduped), r.sink("purchases"), r.checkpoint("purchases"))
    followup.finish_purchases(spark, r.sink("purchases"))
    return spark.read.parquet(r.sink("purchases")).drop("batch")


def stream_cart_reminders_job(spark: SparkSession, folder: str) -> DataFrame:
    """One reminder per product left in the cart for an hour."""
    r, deduped = _deduped(spark, folder)
    followup.remind_of_carts(spark, P.sink_stream(spark, r.sink("dedup"), deduped), r.sink("reminders"), r.checkpoint("reminders"))
    followup.finish_carts(spark, r.sink("reminders"))
    return spark.read.parquet(r.sink("reminders")).drop("batch")
