"""Clean event sets that most reports start from.

``dedup_rows`` keeps one row per distinct typed event. Spark plans it as a
partial hash aggregate in every scan task (duplicates collapse before the
shuffle) and a final aggregate after one exchange on the whole row, so even
a key that holds a third of all rows spreads over the exchange by its other
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.functions.text import norm_type
from eventhouse.operators.conform import conform_events
from eventhouse.schemas import EVENT_FIELDS
from eventhouse.sources.landing import event_lines


def dedup_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct rows; with ``keys``, one arbitrary row per distinct key."""
    return df.dropDuplicates(keys) if keys else df.distinct()


def typed_events(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE,
                 grain: str = "ts") -> DataFrame:
    """Every conforming landed event line, typed, without its file position."""
    return conform_events(event_lines(spark, folder), grain, zone, keep=[]).select(*EVENT_FIELDS)


def clean_events(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct conforming events at timestamp grain: the input of most reports."""
    return dedup_rows(typed_events(spark, folder, zone))


def purchases(events: DataFrame) -> DataFrame:
    """Events whose type, trimmed and lower-cased, is `purchase`."""
    return events.filter(norm_type(F.col("event_type")) == "purchase")
