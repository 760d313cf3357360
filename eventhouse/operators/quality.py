"""Data-quality reports over landed lines and typed events.

Late arrivals per period table, events delivered in several files, one-second
retry copies, per-file field profiles, products missing from the catalogue
and session ids shared by several shoppers. All are grouped aggregates or
key joins; none gathers a group's rows in one place beyond the short lists
they report (file names of one event, spellings, users of one session).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE, INTEGER_PATTERN, event_rules
from eventhouse.functions.text import real_session, table_of_file
from eventhouse.functions.timeparts import utc_month
from eventhouse.schemas import BIGNUM, EVENT_FIELDS

# English month abbreviations, January to December, as used in period table names.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def period_month(table_name: F.Column) -> F.Column:
    """`YYYY-MM` of a period table named `data_YYYY_mon`, NULL when the name does not parse."""
    m = F.regexp_extract(table_name, r"^data_(\d{4})_([a-z]{3})$", 2)
    y = F.regexp_extract(table_name, r"^data_(\d{4})_([a-z]{3})$", 1)
    lookup = F.create_map(*[x for i, name in enumerate(MONTHS) for x in (F.lit(name), F.lit(i + 1))])
    num = F.element_at(lookup, F.lower(m))
    return F.when((y != "") & num.isNotNull(), F.format_string("%s-%02d", y, num))


def late_arrivals(conformed: DataFrame) -> DataFrame:
    """Conforming lines per (period table, UTC event month), flagging months before the period."""
    t = conformed.select(table_of_file(F.col("file_name")).alias("table_name"),
                         utc_month(F.col("event_time")).alias("event_month"))
    per = t.groupBy("table_name", "event_month").agg(F.count(F.lit(1)).alias("lines"))
    period = period_month(F.col("table_name"))
    return per.select("table_name", "event_month", "lines",
                      F.when(period.isNotNull(), F.col("event_month") < period).alias("late"))


def cross_file_duplicates(conformed: DataFrame) -> DataFrame:
    """Typed events that occur in two or more landed files, with counts and the sorted file names."""
    per = conformed.groupBy(*EVENT_FIELDS).agg(
        F.countDistinct("file_name").alias("n_files"), F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("file_name")).alias("files"))
    return per.filter(F.col("n_files") >= 2)


def near_duplicate_events(events: DataFrame) -> DataFrame:
    """Events that recur exactly one second later with all other fields equal (NULL-safe)."""
    later = events.select(*[F.col(c).alias(f"l_{c}") for c in EVENT_FIELDS])
    cond = F.col("l_event_time") == F.col("event_time") + F.expr("INTERVAL 1 SECOND")
    for c in EVENT_FIELDS[1:]:
        cond = cond & F.col(c).eqNullSafe(F.col(f"l_{c}"))
    hit = events.join(later, cond, "left_semi")
    return hit.select(*EVENT_FIELDS, (F.col("event_time") + F.expr("INTERVAL 1 SECOND")).alias("later_time"))


def column_profile(lines: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per landed file and raw field: lines, NULLs, empty strings and values failing the field's rule."""
    rules = event_rules("ts", zone)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in EVENT_FIELDS:
        c = F.col(f)
        ok, _ = rules[f](c)
        aggs += [F.count(F.when(c.isNull(), True)).alias(f"{f}__nulls"),
                 F.count(F.when(c == "", True)).alias(f"{f}__empties"),
                 F.count(F.when(c.isNotNull() & ~ok, True)).alias(f"{f}__invalid")]
    per = lines.groupBy("file_name").agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f"{f}__nulls").alias("nulls"),
                                            F.col(f"{f}__empties").alias("empties"),
                                            F.col(f"{f}__invalid").alias("invalid")) for f in EVENT_FIELDS]))
    return per.select("file_name", "lines", stacked.alias("p")).select(
        "file_name", "p.column_name", "lines", "p.nulls", "p.empties", "p.invalid")


def unmatched_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event products with no catalogue line: event count, first and last sighting, distinct users."""
    keys = catalog.filter(F.col("product_id").rlike(INTEGER_PATTERN)) \
        .select(F.col("product_id").try_cast(BIGNUM).alias("k")).filter(F.col("k").isNotNull()).distinct()
    e = events.filter(F.col("product_id").isNotNull())
    missing = e.join(keys, e["product_id"].cast(BIGNUM) == keys["k"], "left_anti")
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"), F.countDistinct("user_id").alias("users"))


def shared_sessions(events: DataFrame) -> DataFrame:
    """Session ids used by two or more shoppers, with their sorted user ids."""
    e = events.filter(F.col("user_id").isNotNull() & real_session(F.col("user_session")))
    per = e.groupBy("user_session").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set("user_id")).alias("user_ids"))
    return per.filter(F.col("users") >= 2)
