"""Purchases and carts followed over a stream that comes in several batches and is restarted between them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from eventhouse.streaming import followup
from eventhouse.streaming.pipeline import sink_stream

T0 = dt.datetime(2023, 1, 1, 10)
SCHEMA = ("file_name string, line_no long, landed_at timestamp, event_time timestamp, event_type string, product_id long, "
          "price decimal(19,2), user_id decimal(38,0), user_session string")
HOUR = dt.timedelta(hours=1)


def made_up_lines():
    draw = random.Random(4)
    rows = []
    for i in range(600):
        t = T0 + dt.timedelta(minutes=15 * draw.randint(0, 60))
        kind = draw.choice(["view", " View", "cart", "purchase", "remove_from_cart"])
        user, product = draw.choice([1, 1, 2, None]), draw.choice([*range(12), None])
        landed = t + dt.timedelta(minutes=draw.choice([0, 1, 30, 60, 61]))
        rows.append(("a.csv", i, landed, t, kind, product, Decimal("1.00"), user and Decimal(user), None))
    return sorted(rows, key=lambda r: r[2])


def test_batches_and_restarts_give_the_same_as_all_lines_at_once(spark, scratch):
    rows = made_up_lines()
    timely = [(n, t, k.strip().lower(), p, u) for _, n, landed, t, k, p, _, u, _ in rows if landed <= t + HOUR]
    views = lambda t, p, u: [v for _, v, k, x, y in timely if k == "view" and (x, y) == (p, u) and None not in (p, u) and t - HOUR <= v <= t]
    bought = sorted((n, max(views(t, p, u), default=None), len(views(t, p, u))) for n, t, k, p, u in timely if k == "purchase")
    left = {(u, p, t) for _, t, k, p, u in timely if k == "cart" and None not in (p, u) and not any(
        (x, y) == (p, u) and t <= o <= t + HOUR and (kind in ("purchase", "remove_from_cart") or kind == "cart" and o > t)
        for _, o, kind, x, y in timely)}
    source = f"{scratch}/lines"
    for start in range(0, 600, 150):  # each call goes on where the last one stopped
        spark.createDataFrame(rows[start:start + 150], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        followup.attribute_purchases(spark, sink_stream(spark, source), f"{scratch}/bought", f"{scratch}/c1")
        followup.remind_of_carts(spark, sink_stream(spark, source), f"{scratch}/left", f"{scratch}/c2")
    early = spark.read.parquet(f"{scratch}/left").count()
    followup.finish_purchases(spark, f"{scratch}/bought")
    followup.finish_carts(spark, f"{scratch}/left")
    assert sorted((r.line_no, r.view_time, r.views) for r in spark.read.parquet(f"{scratch}/bought").collect()) == bought
    found = [(r.user_id, r.product_id, r.cart_time) for r in spark.read.parquet(f"{scratch}/left").collect()]
    assert len(found) == len(left) and set(found) == left and 0 < early
    assert spark.read.parquet(f"{scratch}/left_open/batch=3").count() < 200  # what can't matter any more is gone


def test_lines_that_cannot_settle_a_cart_are_not_kept(spark, scratch):
    spark.createDataFrame(made_up_lines(), SCHEMA).coalesce(1).write.parquet(f"{scratch}/lines")
    followup.remind_of_carts(spark, sink_stream(spark, f"{scratch}/lines"), f"{scratch}/left", f"{scratch}/c")
    still_open = spark.read.parquet(f"{scratch}/left_open/batch=0")
    assert "file_name" not in still_open.columns
    assert {r.kind for r in still_open.collect()} == {"cart", "purchase", "remove_from_cart"}
