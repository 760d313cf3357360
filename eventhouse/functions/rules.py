"""Field rules of the event and catalogue contracts, as Spark column expressions.

Each rule returns a pair ``(ok, value)``: ``ok`` is a non-NULL boolean telling
whether the raw text passes, ``value`` is the typed value (only meaningful
when ``ok``). Text is gated by an exact regular expression before any cast,
because Spark casts trim spaces and would accept `` 5`` as 5. All rules are
built-in expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventhouse.functions.timeparts import utc_date
from eventhouse.schemas import BIGNUM, PRICE

DEFAULT_ZONE = "Asia/Bangkok"

# `YYYY-MM-DD HH:MM:SS` with an optional ` UTC` suffix.
EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?\z"
# Optionally signed whole number.
INTEGER_PATTERN = r"\A[+-]?\d+\z"
# Optionally signed whole number of at most 38 digits.
NUMERIC38_PATTERN = r"\A[+-]?\d{1,38}\z"
# Optional minus, optional `$`, digits with optional thousands commas, optional fraction.
PRICE_PATTERN = r"\A-?\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?\z"

def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def event_instant(s: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Instant of a well-formed event time; NULL when it is not a real date and time.

    A ` UTC` suffix pins the zone; without it the wall-clock time is read in
    ``zone``. The result does not depend on the session time zone.
    """
    days = F.unix_date(F.substring(s, 1, 10).try_cast("date"))
    hour, minute, second = (F.substring(s, at, 2).cast("int") for at in (12, 15, 18))
    wall = F.timestamp_seconds(days.cast("bigint") * 86_400 + hour * 3_600 + minute * 60 + second)
    return F.when(s.rlike(EVENT_TIME_PATTERN),
                  F.when(s.endswith(" UTC"), wall).otherwise(F.to_utc_timestamp(wall, zone)))


def event_time_ts(s: Column, zone: str = DEFAULT_ZONE) -> tuple[Column, Column]:
    """Timestamp grain: required, well-formed, real; converted to an instant."""
    value = event_instant(s, zone)
    return _ok(value.isNotNull()), value


def event_time_day(s: Column) -> tuple[Column, Column]:
    """Day grain: NULL allowed; otherwise well-formed and real; the written date."""
    instant = event_instant(s, "UTC")
    return _ok(s.isNull() | instant.isNotNull()), utc_date(instant)


def bounded_text(s: Column, max_len: int) -> tuple[Column, Column]:
    """NULL or at most ``max_len`` characters, kept verbatim."""
    return _ok(s.isNull() | (F.length(s) <= max_len)), s


def padded_text(s: Column, width: int) -> tuple[Column, Column]:
    """NULL or at most ``width`` characters, right-padded with spaces to ``width``."""
    ok = _ok(s.isNull() | (F.length(s) <= width))
    return ok, F.when(s.isNotNull(), F.rpad(s, width, " "))


def int64(s: Column) -> tuple[Column, Column]:
    """NULL or an optionally signed integer in the signed 64-bit range."""
    value = F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))
    return _ok(s.isNull() | value.isNotNull()), value


def numeric38(s: Column) -> tuple[Column, Column]:
    """NULL or an integer of at most 38 digits, never rounded."""
    value = F.when(s.rlike(NUMERIC38_PATTERN), s.try_cast(BIGNUM))
    return _ok(s.isNull() | value.isNotNull()), value


def money(s: Column) -> tuple[Column, Column]:
    """NULL or a dollar amount, rounded half away from zero to cents, that fits DECIMAL(19,2).

    The cast reads every digit of the text before it rounds once.
    """
    value = F.when(s.rlike(PRICE_PATTERN), F.translate(s, "$,", "").try_cast(PRICE))
    return _ok(s.isNull() | value.isNotNull()), value


def event_rules(grain: str, zone: str = DEFAULT_ZONE) -> dict[str, callable]:
    """Per-field rules of an event contract, in the order failures are reported."""
    if grain == "ts":
        return {
            "event_time": lambda c: event_time_ts(c, zone),
            "event_type": lambda c: bounded_text(c, 32),
            "product_id": int64,
            "price": money,
            "user_id": numeric38,
            "user_session": lambda c: padded_text(c, 36),
        }
    if grain == "day":
        return {
            "event_time": event_time_day,
            "event_type": lambda c: bounded_text(c, 20),
            "product_id": numeric38,
            "price": money,
            "user_id": numeric38,
            "user_session": lambda c: bounded_text(c, 64),
        }
    raise ValueError(f"unknown event grain {grain!r}; use 'ts' or 'day'")


def item_rules(kind: str) -> dict[str, callable]:
    """Per-field rules of a catalogue contract: ``numeric`` or ``text`` category ids."""
    if kind == "numeric":
        return {
            "product_id": int64,
            "category_id": numeric38,
            "category_code": lambda c: (F.lit(True), c),
            "brand": lambda c: bounded_text(c, 255),
        }
    if kind == "text":
        return {
            "product_id": numeric38,
            "category_id": lambda c: bounded_text(c, 255),
            "category_code": lambda c: bounded_text(c, 255),
            "brand": lambda c: bounded_text(c, 255),
        }
    raise ValueError(f"unknown catalogue kind {kind!r}; use 'numeric' or 'text'")
