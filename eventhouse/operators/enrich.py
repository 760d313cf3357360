"""Joining events to the product catalogue.

``enrich_join`` is the warehouse join: inner, on product_id compared as
numbers, so unmatched and NULL keys drop out and an event matching n
catalogue lines yields n rows. ``enrich_left_join`` attaches the current
product row to every event without dropping or multiplying any. Neither
forces a join strategy: the catalogue grows with the business, so adaptive
execution chooses broadcast or shuffle from run-time sizes, and splits a hot
product's partition when one product dominates the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse.schemas import ENRICHED


def enrich_join(events: DataFrame, items: DataFrame) -> DataFrame:
    """Inner equi-join of day-grain events and text-catalogue items, as the wide table."""
    e = events.alias("e")
    i = items.filter(F.col("product_id").isNotNull()).alias("i")
    joined = e.join(i, F.col("e.product_id") == F.col("i.product_id"), "inner")
    return joined.select(
        F.col("e.event_time"), F.col("e.event_type"), F.col("e.price"), F.col("e.user_id"),
        F.col("e.user_session"), F.col("e.product_id"), F.col("i.category_id"),
        F.col("i.category_code"), F.col("i.brand"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in ENRICHED.fields])


def enrich_left_join(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every event with category_id, category_code and brand of its product, and ``matched``.

    ``products`` must hold at most one row per product_id (as the upserted dimension does).
    """
    p = products.select(F.col("product_id").alias("_pid"), "category_id", "category_code", "brand",
                        F.lit(True).alias("_hit"))
    joined = events.join(p, events["product_id"] == p["_pid"], "left")
    return joined.select(*events.columns, "category_id", "category_code", "brand",
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))


def enrich_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Every event with the product attributes in force at its time.

    NULL where the product is unknown or the event precedes its first version.
    Versions of a product don't overlap, so no event is multiplied.
    """
    v = history.select(F.col("product_id").alias("_pid"), "category_id", "category_code", "brand",
                       F.col("valid_from").alias("version_from"), "valid_to")
    in_force = (F.col("product_id") == F.col("_pid")) & (F.col("version_from") <= F.col("event_time")) & (
        F.col("valid_to").isNull() | (F.col("event_time") < F.col("valid_to")))
    return events.join(v, in_force, "left").drop("_pid", "valid_to")
