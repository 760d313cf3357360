"""What follows or comes before an event within an hour, decided as the stream goes on.

Both jobs look at pairs of events of one shopper and product at most an hour
apart, and take only lines that landed within an hour of their event. So once a
line has landed at some time, every event more than an hour older is known for
good. Each micro-batch decides the events that this settles, publishes the
result once, and hands on the lines that later events can still need; older
ones are dropped. A last call decides what a finite stream leaves open.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventhouse.functions.text import norm_type
from eventhouse.streaming.pipeline import NONE_CLOSED, _run, publish

HOUR = 3_600_000_000  # in microseconds, as all times here
END = 1 << 62
_PAIR = ["user_id", "product_id", "event_time", "kind", "at"]
_PURCHASE = ["file_name", "line_no", "price", *_PAIR]

# Lines of one shopper and product, and the stretch of event times that is to be decided.
Decide = Callable[[DataFrame, int, int], DataFrame]


def _within(low: int, high: int, at: Column) -> Column:
    return (at >= F.lit(low)) & (at < F.lit(high))


def purchase_views(lines: DataFrame, low: int, high: int) -> DataFrame:
    """Purchases from ``low`` to before ``high``, each with how many views led to it in the hour before, and the latest."""
    purchase = ["file_name", "line_no", "user_id", "product_id", "price", "event_time"]
    bought = lines.filter((F.col("kind") == "purchase") & _within(low, high, F.col("at"))).select(*purchase, "at")
    seen = lines.filter((F.col("kind") == "view") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()) \
        .groupBy(F.col("user_id").alias("_user"), F.col("product_id").alias("_product"), F.col("at").alias("_seen"),
                 F.col("event_time").alias("_time")).agg(F.count(F.lit(1)).alias("_views"))
    led = (F.col("user_id") == F.col("_user")) & (F.col("product_id") == F.col("_product")) \
        & (F.col("_seen") <= F.col("at")) & (F.col("_seen") >= F.col("at") - HOUR)
    return bought.join(seen, led, "left").groupBy(*purchase).agg(
        F.max("_time").alias("view_time"), F.coalesce(F.sum("_views"), F.lit(0)).alias("views")) \
        .select("file_name", "line_no", "user_id", "product_id", "price", F.col("event_time").alias("purchase_time"), "view_time", "views")


def carts_left(lines: DataFrame, low: int, high: int) -> DataFrame:
    """Carts whose hour ends from ``low`` to before ``high`` without a purchase, a removal or another cart."""
    lines = lines.filter(F.col("kind").isin("cart", "purchase", "remove_from_cart") & F.col("user_id").isNotNull()
                         & F.col("product_id").isNotNull())
    # One row per shopper, product and time, so that a window holds few rows.
    times = lines.groupBy("user_id", "product_id", "at", "event_time").agg(
        F.max(F.col("kind") == "cart").alias("cart"), F.max(F.col("kind") != "cart").alias("settled"))
    order = Window.partitionBy("user_id", "product_id").orderBy("at")
    settled = F.max("settled").over(order.rangeBetween(0, HOUR)) | F.coalesce(F.max("cart").over(order.rangeBetween(1, HOUR)), F.lit(False))
    left = times.withColumn("over", settled).filter(F.col("cart") & ~F.col("over") & _within(low, high, F.col("at") + HOUR))
    return left.select("user_id", "product_id", F.col("event_time").alias("cart_time"),
                       (F.col("event_time") + F.expr("INTERVAL 1 HOUR")).alias("due_at"))


def _follow(spark: SparkSession, deduped: DataFrame, target: str, checkpoint: str, decide: Decide,
            kinds: list[str], columns: list[str]) -> None:
    """Publish what ``decide`` finds below ``target``, batch by batch; ``target``_open holds the lines still needed.

    ``decide`` gets the ``columns`` of lines of the given ``kinds``; all others only tell how far the stream has come.
    """
    at = F.unix_micros("event_time")
    lines = deduped.withColumns({"kind": norm_type(F.col("event_type")), "at": at, "_landed": F.unix_micros("landed_at")}) \
        .select(*columns, "_landed")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = batch.filter(F.col("kind").isin(*kinds) & (F.col("_landed") <= F.col("at") + HOUR)).select(*columns)
        low = NONE_CLOSED
        if batch_id:
            known = known.unionByName(session.read.parquet(f"{target}_open/batch={batch_id - 1}"))
            low = session.read.parquet(f"{target}_settled/batch={batch_id - 1}").first()[0]
        last = batch.agg(F.max("_landed")).first()[0]
        high = max(low, last - HOUR) if last is not None else low
        known = known.persist()
        publish(decide(known, low, high), target, batch_id)
        publish(known.filter(F.col("at") >= high - HOUR), f"{target}_open", batch_id)
        publish(session.createDataFrame([(high,)], "settled long"), f"{target}_settled", batch_id)
        known.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)


def _finish(spark: SparkSession, target: str, decide: Decide) -> None:
    """At the end of a finite stream, decide what is open."""
    last = spark.read.parquet(f"{target}_settled").agg(F.max("batch")).first()[0]
    low = spark.read.parquet(f"{target}_settled/batch={last}").first()[0]
    publish(decide(spark.read.parquet(f"{target}_open/batch={last}"), low, END), target, last + 1)


attribute_purchases = partial(_follow, decide=purchase_views, kinds=["purchase", "view"], columns=_PURCHASE)
finish_purchases = partial(_finish, decide=purchase_views)
remind_of_carts = partial(_follow, decide=carts_left, kinds=["cart", "purchase", "remove_from_cart"], columns=_PAIR)
finish_carts = partial(_finish, decide=carts_left)
