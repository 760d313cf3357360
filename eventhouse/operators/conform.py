"""Validate raw landed lines against a typed contract and convert them.

One narrow projection per line (no shuffle): each field's rule gives a pass
flag and a typed value, and the first failing check becomes the line's
``reason``. Conforming lines (``reason`` NULL) feed the tables; the others
feed the quarantine. Both outputs come from the same checked plan, so they
partition the input by (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE, event_rules, item_rules
from eventhouse.schemas import EVENT_FIELDS, ITEM_FIELDS

RAW_KEEP = ["file_name", "line_no"]


def _first_failure(checks: list[tuple[str, F.Column]]) -> F.Column:
    expr = None
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(name)) if expr is None else F.when(~ok, F.lit(name)).otherwise(expr)
    return expr


def check_events(lines: DataFrame, grain: str = "ts", zone: str = DEFAULT_ZONE,
                 keep: list[str] | None = None) -> DataFrame:
    """Checked event lines: kept columns, raw fields as ``raw_*``, typed fields and ``reason``.

    ``reason`` is NULL for a conforming line, else the first failing check in the
    order field_count, event_time, event_type, product_id, price, user_id,
    user_session. Lines without an ``n_fields`` column are taken as six-field lines.
    """
    keep = [c for c in (keep if keep is not None else RAW_KEEP) if c in lines.columns]
    rules = event_rules(grain, zone)
    n_fields = F.col("n_fields") if "n_fields" in lines.columns else F.lit(6)
    checks = [("field_count", F.coalesce(n_fields == 6, F.lit(False)))]
    typed = []
    for field in EVENT_FIELDS:
        ok, value = rules[field](F.col(field))
        checks.append((field, ok))
        typed.append(value.alias(field))
    raw = [F.col(f).alias(f"raw_{f}") for f in EVENT_FIELDS]
    return lines.select(*[F.col(c) for c in keep], *raw, *typed,
                        _first_failure(checks).alias("reason"))


def conform_events(lines: DataFrame, grain: str = "ts", zone: str = DEFAULT_ZONE,
                   keep: list[str] | None = None) -> DataFrame:
    """Conforming event lines with kept columns and the six typed fields."""
    checked = check_events(lines, grain, zone, keep)
    kept = [c for c in checked.columns if c not in EVENT_FIELDS and c != "reason" and not c.startswith("raw_")]
    return checked.filter(F.col("reason").isNull()).select(*kept, *EVENT_FIELDS)


def flag_events(lines: DataFrame, keep: list[str], grain: str = "ts", zone: str = DEFAULT_ZONE) -> DataFrame:
    """All event lines with kept columns, the six typed fields and whether the line ``conforms``.

    A filter on the checks makes Spark read every text once for the filter and again for its value. Here the
    flag stands beside the values, so that each text is read once; filter on it when the lines have been written.
    """
    rules = event_rules(grain, zone)
    checked = {field: rules[field](F.col(field)) for field in EVENT_FIELDS}
    conforms = F.coalesce(F.col("n_fields") == 6, F.lit(False))
    for ok, _ in checked.values():
        conforms = conforms & ok
    return lines.select(*keep, *[value.alias(field) for field, (_, value) in checked.items()], conforms.alias("conforms"))


def quarantine_events(lines: DataFrame, grain: str = "ts", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Failing event lines: file_name, line_no, the raw text fields and the first reason."""
    checked = check_events(lines, grain, zone)
    return checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", *[F.col(f"raw_{f}").alias(f) for f in EVENT_FIELDS], "reason")


def check_items(lines: DataFrame, kind: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Checked catalogue lines: kept columns, typed fields and ``reason``.

    Lines with an ``n_fields`` column are also checked for having four fields.
    """
    keep = [c for c in (keep if keep is not None else RAW_KEEP) if c in lines.columns]
    rules = item_rules(kind)
    checks, typed = [], []
    if "n_fields" in lines.columns:
        checks.append(("field_count", F.coalesce(F.col("n_fields") == 4, F.lit(False))))
    for field in ITEM_FIELDS:
        ok, value = rules[field](F.col(field))
        checks.append((field, ok))
        typed.append(value.alias(field))
    return lines.select(*[F.col(c) for c in keep], *typed, _first_failure(checks).alias("reason"))


def quarantine_items(lines: DataFrame, kind: str = "text") -> DataFrame:
    """Failing catalogue lines: file_name, line_no, the raw text fields and the first failing check."""
    raw = [F.col(f).alias(f"raw_{f}") for f in ITEM_FIELDS]
    checked = check_items(lines.select("*", *raw), kind, keep=[*RAW_KEEP, *[f"raw_{f}" for f in ITEM_FIELDS]])
    return checked.filter(F.col("reason").isNotNull()).select(
        *RAW_KEEP, *[F.col(f"raw_{f}").alias(f) for f in ITEM_FIELDS], "reason")
