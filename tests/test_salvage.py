"""Salvage of rejected files: nothing lost, nothing doubled, whatever step a run stopped at."""

from __future__ import annotations

from eventhouse.plans.loads import load_events, read_period_tables
from eventhouse.plans.salvage import QUARANTINE, SALVAGED, salvage_rejected
from eventhouse.schemas import EVENTS_TS
from eventhouse.session import fresh_namespace, qualified


def test_salvage_is_exact_and_repeatable(spark):
    # Made-up landed lines: one good file, one with a broken line, one without any good line, one badly named.
    good, bad = ("2022-10-01 09:00:00 UTC", "view", "1", "2.50", "10", "s1"), (None, "view", "1", "2.50", "10", "s1")
    files = {"data_a.csv": [good, good], "data_a.x.csv": [good, bad, good], "data_b.csv": [bad], "data-c.csv": [good]}
    rows = [(name, i + 2, 6, *line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, n_fields int, event_time string, event_type string, "
                                        "product_id string, price string, user_id string, user_session string")
    ns = fresh_namespace(spark, "t")
    tables = load_events(spark, lines, lines.select("file_name").distinct(), ns).tables
    count = lambda: {r.table_name: r["count"] for r in read_period_tables(spark, ns, tables, EVENTS_TS).groupBy("table_name").count().collect()}
    assert count() == {"data_a": 2}
    assert salvage_rejected(spark, lines, ns) == 2
    assert count() == {"data_a": 4} and spark.table(qualified(ns, QUARANTINE)).count() == 2
    assert salvage_rejected(spark, lines, ns) == 0
    # A run that stopped before its record was written is done again.
    spark.sql(f"DROP TABLE {qualified(ns, SALVAGED)}")
    assert salvage_rejected(spark, lines, ns) == 2
    assert count() == {"data_a": 4} and spark.table(qualified(ns, QUARANTINE)).count() == 2
