"""Typed table contracts.

Two event grains exist. The timestamp grain keeps the instant of each event;
the warehouse (day) grain keeps only the written date, so events of one day
that differ only in time of day become equal rows. The catalogue comes as a
numeric-category or a text-category table. ``ENRICHED`` is the wide table.
"""

from pyspark.sql import types as T

EVENT_FIELDS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]
ITEM_FIELDS = ["product_id", "category_id", "category_code", "brand"]

# Header lines that event and catalogue files are expected to carry.
EVENT_HEADER = "event_time,event_type,product_id,price,user_id,user_session"
ITEM_HEADER = "product_id,category_id,category_code,brand"

PRICE = T.DecimalType(19, 2)
BIGNUM = T.DecimalType(38, 0)
REVENUE = T.DecimalType(29, 2)

EVENTS_TS = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("price", PRICE),
    T.StructField("user_id", BIGNUM),
    T.StructField("user_session", T.StringType()),
])

EVENTS_DAY = T.StructType([
    T.StructField("event_time", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", BIGNUM),
    T.StructField("price", PRICE),
    T.StructField("user_id", BIGNUM),
    T.StructField("user_session", T.StringType()),
])

ITEMS_NUM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", BIGNUM),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

ITEMS_TEXT = T.StructType([
    T.StructField("product_id", BIGNUM),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

ENRICHED = T.StructType([
    T.StructField("event_time", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("user_id", BIGNUM),
    T.StructField("user_session", T.StringType()),
    T.StructField("product_id", BIGNUM),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
])

# Raw text layout of a landed event line (a CSV reader with an all-text schema).
RAW_EVENTS = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_FIELDS])
RAW_ITEMS = T.StructType([T.StructField(c, T.StringType()) for c in ITEM_FIELDS])


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
