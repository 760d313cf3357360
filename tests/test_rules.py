"""Field rules and conformance on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from eventhouse.operators.conform import check_events, check_items
from eventhouse.schemas import EVENT_FIELDS, ITEM_FIELDS

RAW = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                    T.StructField("n_fields", T.IntegerType())]
                   + [T.StructField(c, T.StringType()) for c in EVENT_FIELDS])

# A made-up event line; each test varies one field of it.
GOOD = ["2022-10-01 09:00:00 UTC", "view", "1", "2.50", "10", "s1"]


def lines(spark, rows):
    data = [("f.csv", i + 2, n, *fields) for i, (n, fields) in enumerate(rows)]
    return spark.createDataFrame(data, RAW)


def with_field(name, value):
    out = list(GOOD)
    out[EVENT_FIELDS.index(name)] = value
    return out


def checked(spark, rows, grain="ts"):
    return {r.line_no: r for r in check_events(lines(spark, rows), grain).collect()}


def test_prices_round_half_away_and_accept_dollar_and_commas(spark):
    cases = {"$1,234.50": Decimal("1234.50"), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"),
             "12.5": Decimal("12.50"), "0.00": Decimal("0.00"), "7": Decimal("7.00"), "$-0": None,
             "n/a": None, "1,23": None, "": None, " 5": None, "1.": None, "99999999999999999.99": Decimal("99999999999999999.99"),
             "100000000000000000.00": None, "99999999999999999.995": None,
             "1.00" + "4" + "9" * 60: Decimal("1.00"), "0" * 50 + "7.005" + "0" * 50: Decimal("7.01")}
    rows = [(6, with_field("price", p)) for p in cases]
    got = checked(spark, rows)
    for i, (text, want) in enumerate(cases.items()):
        r = got[i + 2]
        if want is None:
            assert r.reason == "price", text
        else:
            assert r.reason is None and r.price == want, text


def test_event_time_zone_and_calendar(spark):
    rows = [(6, with_field("event_time", "2022-10-31 23:30:00 UTC")),
            (6, with_field("event_time", "2022-10-31 23:30:00")),
            (6, with_field("event_time", "2022-13-35 10:00:00 UTC")),
            (6, with_field("event_time", "2022-02-29 10:00:00")),
            (6, with_field("event_time", "2022-01-01 23:59:60 UTC")),
            (6, with_field("event_time", None)),
            (6, with_field("event_time", "2022-10-31T23:30:00"))]
    ts = checked(spark, rows, "ts")
    utc = dt.timezone.utc
    assert ts[2].event_time.replace(tzinfo=utc) == dt.datetime(2022, 10, 31, 23, 30, tzinfo=utc)
    # without the suffix the wall clock is Bangkok time, seven hours ahead of UTC
    assert ts[3].event_time.replace(tzinfo=utc) == dt.datetime(2022, 10, 31, 16, 30, tzinfo=utc)
    assert [ts[i].reason for i in range(4, 9)] == ["event_time"] * 5
    day = checked(spark, rows, "day")
    assert day[2].event_time == dt.date(2022, 10, 31) and day[3].event_time == dt.date(2022, 10, 31)
    assert day[7].reason is None and day[7].event_time is None
    assert day[4].reason == "event_time"


def test_ids_sessions_and_reason_order(spark):
    long_session = "x" * 37
    rows = [(6, with_field("product_id", "1.5")),
            (6, with_field("product_id", "9223372036854775808")),
            (6, with_field("user_session", long_session)),
            (6, with_field("user_session", "")),
            (5, with_field("price", "n/a")),
            (6, with_field("event_type", " " + "v" * 32)),
            (6, with_field("user_id", "1" * 39))]
    ts = checked(spark, rows, "ts")
    assert [ts[i].reason for i in range(2, 9)] == [
        "product_id", "product_id", "user_session", None, "field_count", "event_type", "user_id"]
    assert ts[5].user_session == " " * 36
    day = checked(spark, rows, "day")
    assert day[3].reason is None and day[3].product_id == Decimal("9223372036854775808")
    assert day[4].reason is None and day[4].user_session == long_session
    assert day[5].user_session == ""


def test_item_rules(spark):
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in ITEM_FIELDS])
    # Made-up catalogue lines for the test.
    rows = [("i.csv", 2, "1", "007", None, "acme"), ("i.csv", 3, None, None, None, "nokey"),
            ("i.csv", 4, "2", "1", "c" * 256, None), ("i.csv", 5, "2.5", "1", None, None)]
    df = spark.createDataFrame(rows, schema)
    text = {r.line_no: r for r in check_items(df, "text").collect()}
    num = {r.line_no: r for r in check_items(df, "numeric").collect()}
    assert text[2].category_id == "007" and num[2].category_id == Decimal(7)
    assert text[3].reason is None and num[3].reason is None
    assert text[4].reason == "category_code" and num[4].reason is None
    assert text[5].reason == "product_id" and num[5].reason == "product_id"


def test_day_grain_limits_and_unparseable_price(spark):
    rows = [(6, with_field("event_type", "t" * 21)), (6, with_field("event_type", "t" * 20)),
            (6, with_field("user_session", "s" * 65)), (6, with_field("user_session", "s" * 64)),
            (6, with_field("price", "abc")), (7, GOOD)]
    day = checked(spark, rows, "day")
    assert [day[i].reason for i in range(2, 8)] == ["event_type", None, "user_session", None, "price", "field_count"]
