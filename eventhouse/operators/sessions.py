"""Session analytics: summaries, gap-based sessions, paths, transitions, funnels.

Reports keyed by the given session id group on it directly (a session holds
at most a few hundred events). Rebuilding sessions from a shopper's whole
timeline would put a hot shopper's history into one task, so
:func:`sessionize_by_gap` orders events only within (shopper, time bucket)
groups (one hour by default) and stitches sessions across bucket edges using
one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventhouse.functions.text import norm_type, real_session
from eventhouse.operators.activity import type_counts
from eventhouse.operators.revenue import revenue_sum

GAP_MINUTES = 30


def sessions_only(events: DataFrame) -> DataFrame:
    """Events whose session id is neither NULL nor blank, with the normalised type as ``kind``."""
    return events.filter(real_session(F.col("user_session"))).withColumn("kind", norm_type(F.col("event_type")))


def _seconds(later: F.Column, earlier: F.Column) -> F.Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: owner, time span, counts by type, revenue and whether it bought."""
    s = sessions_only(events)
    is_p = F.col("kind") == "purchase"
    per = s.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"), F.count(F.lit(1)).alias("events"),
        *type_counts(F.col("kind"), {"view": "views", "cart": "carts", "purchase": "purchases"}),
        revenue_sum(F.when(is_p, F.col("price"))).alias("revenue"))
    return per.select("user_session", "user_id", "first_event", "last_event",
                      _seconds(F.col("last_event"), F.col("first_event")).alias("duration_s"),
                      "events", "views", "carts", "purchases", "revenue",
                      (F.col("purchases") > 0).alias("purchased"))


BUCKET_US = 3_600_000_000


def sessionize_by_gap(events: DataFrame, gap_minutes: int = GAP_MINUTES, bucket_us: int = BUCKET_US) -> DataFrame:
    """Sessions rebuilt per shopper: a new one starts after more than ``gap_minutes`` without events.

    Sessions are found inside (shopper, bucket) groups; a bucket's first
    session continues the previous non-empty bucket's last session when the
    gap between them is small enough, so sessions spanning many buckets come
    out whole.
    """
    gap_us = gap_minutes * 60_000_000
    e = events.filter(F.col("user_id").isNotNull()) \
        .select("user_id", "event_time", F.floor(F.unix_micros("event_time") / bucket_us).alias("bucket"))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_time")
    prev = F.lag("event_time").over(in_bucket)
    e = e.withColumn("start", (prev.isNull() | ((F.unix_micros("event_time") - F.unix_micros(prev)) > gap_us)).cast("int"))
    e = e.withColumn("local_no", F.sum("start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    # One row per session found inside a bucket; these aggregations keep the
    # window's (shopper, bucket) partitioning, so they add no exchange.
    local = e.groupBy("user_id", "bucket", "local_no").agg(
        F.min("event_time").alias("l_first"), F.max("event_time").alias("l_last"), F.count(F.lit(1)).alias("n"))
    # A bucket's few sessions travel with it, so that they needn't be found again for a join.
    buckets = local.groupBy("user_id", "bucket").agg(
        F.min("l_first").alias("b_first"), F.max("l_last").alias("b_last"), F.max("local_no").alias("starts"),
        F.collect_list(F.struct("local_no", "l_first", "l_last", "n")).alias("sessions"))
    by_user = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("b_last").over(by_user)
    buckets = buckets.withColumn(
        "joins_prev", (prev_last.isNotNull() & ((F.unix_micros("b_first") - F.unix_micros(prev_last)) <= gap_us)).cast("int"))
    buckets = buckets.withColumn("real_starts", F.col("starts") - F.col("joins_prev"))
    buckets = buckets.withColumn("before", F.coalesce(F.sum("real_starts").over(
        by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = buckets.select("user_id", "before", "joins_prev", F.inline("sessions"))
    session_no = (F.col("before") + F.col("local_no") - F.col("joins_prev")).cast("int")
    return numbered.groupBy("user_id", session_no.alias("session_no")).agg(
        F.min("l_first").alias("session_start"), F.max("l_last").alias("session_end"),
        F.sum("n").cast("bigint").alias("events"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Sessions with a cart event and no purchase: carts, distinct products, value left and last cart time."""
    s = sessions_only(events)
    is_cart = F.col("kind") == "cart"
    per = s.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"), F.count(F.when(is_cart, True)).alias("carts"),
        F.count(F.when(F.col("kind") == "purchase", True)).alias("buys"),
        F.countDistinct(F.when(is_cart, F.col("product_id"))).alias("cart_products"),
        revenue_sum(F.when(is_cart, F.col("price"))).alias("cart_value"),
        F.max(F.when(is_cart, F.col("event_time"))).alias("last_cart"))
    return per.filter((F.col("carts") > 0) & (F.col("buys") == 0)) \
        .select("user_session", "user_id", "carts", "cart_products", "cart_value", "last_cart")


def viewed_products(events: DataFrame) -> DataFrame:
    """View events with a product in real sessions."""
    return sessions_only(events).filter((F.col("kind") == "view") & F.col("product_id").isNotNull())


def session_paths(events: DataFrame) -> DataFrame:
    """The products each session viewed, in time order (ties by product_id), repeats kept."""
    v = viewed_products(events)
    per = v.groupBy("user_session").agg(F.array_sort(F.collect_list(F.struct("event_time", "product_id"))).alias("p"))
    return per.select("user_session", F.col("p.product_id").alias("products"),
                      F.size("p").cast("bigint").alias("n"))


def event_type_transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive (from_type, to_type) pairs within sessions."""
    s = sessions_only(events)
    w = Window.partitionBy("user_session").orderBy(
        F.asc_nulls_first("event_time"), F.asc_nulls_first("kind"),
        F.asc_nulls_first("product_id"), F.asc_nulls_first("price"))
    pairs = s.select(F.lag("kind").over(w).alias("from_type"), F.col("kind").alias("to_type"),
                     F.row_number().over(w).alias("rn"))
    return pairs.filter(F.col("rn") > 1).groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions"))


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Per purchase, seconds since the first view of that product in the same session."""
    s = sessions_only(events).filter(F.col("product_id").isNotNull())
    first_view = s.filter(F.col("kind") == "view").groupBy("user_session", "product_id") \
        .agg(F.min("event_time").alias("first_view"))
    buys = s.filter(F.col("kind") == "purchase").select(
        "user_session", "product_id", F.col("event_time").alias("purchase_time"), "price")
    j = buys.join(first_view, ["user_session", "product_id"]).filter(F.col("first_view") <= F.col("purchase_time"))
    return j.select("user_session", "product_id", "purchase_time", "price", "first_view",
                    _seconds(F.col("purchase_time"), F.col("first_view")).alias("seconds"))


def entry_product_conversion(events: DataFrame) -> DataFrame:
    """Sessions credited to their first viewed product: sessions, conversions and revenue."""
    s = sessions_only(events)
    is_p = F.col("kind") == "purchase"
    entry = F.when((F.col("kind") == "view") & F.col("product_id").isNotNull(), F.struct("event_time", "product_id"))
    per = s.groupBy("user_session").agg(
        F.min(entry).alias("entry"), F.max(is_p.cast("int")).alias("converted"),
        revenue_sum(F.when(is_p, F.col("price"))).alias("revenue"))
    return per.filter(F.col("entry").isNotNull()).groupBy(F.col("entry.product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("converted").cast("bigint").alias("converted"),
        revenue_sum(F.col("revenue")).alias("revenue"))


def product_funnel(events: DataFrame) -> DataFrame:
    """Per product: views, carts, removals, purchases, distinct viewing sessions and view-to-purchase rate."""
    e = events.filter(F.col("product_id").isNotNull()).withColumn("kind", norm_type(F.col("event_type")))
    view_session = F.when((F.col("kind") == "view") & real_session(F.col("user_session")), F.col("user_session"))
    per = e.groupBy("product_id").agg(
        *type_counts(F.col("kind"), {"view": "views", "cart": "carts", "remove_from_cart": "removes",
                                     "purchase": "purchases"}),
        F.countDistinct(view_session).alias("view_sessions"))
    rate = F.when(F.col("views") > 0, F.col("purchases") / F.col("views")).cast("double")
    return per.select("product_id", "views", "carts", "removes", "purchases", "view_sessions",
                      rate.alias("purchase_rate"))


def brand_funnel(enriched: DataFrame) -> DataFrame:
    """Per normalised brand: views, carts, purchases, cart rate and purchase rate."""
    from eventhouse.functions.text import norm_brand

    kind = norm_type(F.col("event_type"))
    e = enriched.withColumn("kind", kind).filter(F.col("kind").isin("view", "cart", "purchase"))
    per = e.groupBy(norm_brand(F.col("brand")).alias("brand")).agg(
        *type_counts(F.col("kind"), {"view": "views", "cart": "carts", "purchase": "purchases"}))
    return per.select("brand", "views", "carts", "purchases",
                      F.when(F.col("views") > 0, F.col("carts") / F.col("views")).cast("double").alias("cart_rate"),
                      F.when(F.col("carts") > 0, F.col("purchases") / F.col("carts")).cast("double").alias("purchase_rate"))
