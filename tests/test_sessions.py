"""Gap sessions and price history against brute force, with buckets split at midnight."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from eventhouse.operators.prices import price_history
from eventhouse.operators.sessions import sessionize_by_gap
from eventhouse.schemas import EVENTS_TS


def rows_at(times, prices=None):
    """Made-up view events of one shopper and product at the given times."""
    prices = prices or [Decimal("1.00")] * len(times)
    return [(t, "view", 7, p, Decimal(1), "s".ljust(36)) for t, p in zip(times, prices)]


def test_sessions_cross_midnight_and_split_only_after_more_than_the_gap(spark):
    d = dt.datetime(2023, 1, 1, 23, 40)
    times = [d, d + dt.timedelta(minutes=25), d + dt.timedelta(minutes=55),  # crosses midnight, one session
             d + dt.timedelta(minutes=85, seconds=1),  # 30 min 1 s later: new session
             d + dt.timedelta(minutes=85, seconds=1),  # equal time, same session
             d + dt.timedelta(days=1, minutes=85), d + dt.timedelta(days=1, minutes=115)]  # exactly 30 min: same
    got = sorted((r.session_no, r.events) for r in sessionize_by_gap(spark.createDataFrame(rows_at(times), EVENTS_TS)).collect())
    assert got == [(1, 3), (2, 2), (3, 2)]


def test_price_history_across_days(spark):
    d = dt.datetime(2023, 1, 1, 23, 0)
    times = [d, d + dt.timedelta(hours=2), d + dt.timedelta(hours=3), d + dt.timedelta(days=2)]
    prices = [Decimal("1.00"), Decimal("1.00"), Decimal("2.00"), Decimal("2.00")]
    got = [(r.valid_from, r.price, r.valid_to) for r in
           price_history(spark.createDataFrame(rows_at(times, prices), EVENTS_TS)).orderBy("valid_from").collect()]
    assert [(p, vt is None) for _, p, vt in got] == [(Decimal("1.00"), False), (Decimal("2.00"), True)]
    assert got[0][2] == got[1][0]
