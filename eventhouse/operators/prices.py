"""Price reports over clean events: price change history, statistics, outliers.

A popular product can hold a large share of all events, so the change
history never orders one product's whole timeline in one task: changes are
found inside (product, hour) buckets, and each bucket's first row is
compared with the previous bucket's last row through one summary row per
bucket. The exact median uses Spark's percentile aggregate, whose buffer
holds one count per distinct price (not every value) and merges partially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def priced(events: DataFrame) -> DataFrame:
    return events.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())


BUCKET_US = 3_600_000_000


def price_history(events: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Per product, one row at its first priced event and at each event whose price differs from the previous one."""
    x = priced(events).select("product_id", "event_time", "price").distinct() \
        .withColumn("bucket", F.floor(F.unix_micros("event_time") / bucket_us))
    in_bucket = Window.partitionBy("product_id", "bucket").orderBy("event_time", "price")
    x = x.withColumn("prev_price", F.lag("price").over(in_bucket)).withColumn("rn", F.row_number().over(in_bucket))
    buckets = x.groupBy("product_id", "bucket").agg(F.max(F.struct("event_time", "price")).alias("last"))
    by_product = Window.partitionBy("product_id").orderBy("bucket")
    buckets = buckets.select("product_id", "bucket", F.lag("last.price").over(by_product).alias("bucket_prev"))
    x = x.join(buckets, ["product_id", "bucket"])
    before = F.when(F.col("rn") == 1, F.col("bucket_prev")).otherwise(F.col("prev_price"))
    changes = x.filter(before.isNull() | (F.col("price") != before)) \
        .select("product_id", "bucket", F.col("event_time").alias("valid_from"), "price")
    # valid_to: the next change of the product, in this bucket or the first change of a later bucket.
    nxt_in_bucket = F.lead("valid_from").over(Window.partitionBy("product_id", "bucket").orderBy("valid_from", "price"))
    changes = changes.withColumn("next_in_bucket", nxt_in_bucket)
    firsts = changes.groupBy("product_id", "bucket").agg(F.min("valid_from").alias("first_change"))
    later = Window.partitionBy("product_id").orderBy("bucket")
    firsts = firsts.select("product_id", "bucket", F.lead("first_change").over(later).alias("next_bucket_change"))
    out = changes.join(firsts, ["product_id", "bucket"])
    return out.select("product_id", "valid_from", "price",
                      F.coalesce("next_in_bucket", "next_bucket_change").alias("valid_to"))


def product_price_stats(events: DataFrame) -> DataFrame:
    """Per product: priced events, min, max, mean and exact median price, distinct prices."""
    return priced(events).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        # exact decimal sum over the count: avg() of a decimal rounds the mean to six places
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("mean_price"),
        F.percentile(F.col("price"), F.lit(0.5)).cast("double").alias("median_price"),
        F.countDistinct("price").alias("distinct_prices"))


def price_outliers(events: DataFrame, factor: float = 3.0) -> DataFrame:
    """Events priced above ``factor`` times or below 1/``factor`` of their product's median price."""
    p = priced(events)
    medians = p.groupBy("product_id").agg(
        F.percentile(F.col("price"), F.lit(0.5)).cast("double").alias("median_price"))
    j = p.join(medians, "product_id")
    price = F.col("price").cast("double")
    flagged = j.filter((price > F.col("median_price") * factor) | (price < F.col("median_price") / factor))
    ratio = F.when(F.col("median_price") != 0, price / F.col("median_price"))
    return flagged.select("event_time", "event_type", "product_id", "price", "user_id", "user_session",
                          "median_price", ratio.alias("ratio"))
