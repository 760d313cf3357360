"""Updates of the whole warehouse: any order of files, stops at any table, and runs without news."""

from __future__ import annotations

import pytest

from eventhouse.plans import update
from eventhouse.plans.tables import StopRequested
from eventhouse.session import fresh_namespace, qualified

EVENT = "file_name string, line_no long, n_fields int, event_time string, event_type string, product_id string, price string, user_id string, user_session string"


def test_stopped_and_repeated_runs_lose_and_double_nothing(spark, monkeypatch):
    # Made-up lines: an event delivered twice, a file with a broken line, and a catalogue that grows.
    event = lambda name, i, day, product, price="1.00": (name, i, 6, f"2022-10-{day:02} 09:00:00 UTC", "view", product, price, "5", "s")
    events = spark.createDataFrame([
        event("data_2022_oct.csv", 2, 1, "1"), event("data_2022_oct.csv", 3, 2, "2"), event("data_2022_oct.b.csv", 2, 1, "1"),
        event("data_2022_oct.b.csv", 3, 3, "1"), event("data_2022_nov.csv", 2, 4, "1", "n/a"), event("other.csv", 2, 5, "1")], EVENT)
    items = spark.createDataFrame([("items.csv", 2, "1", "7", "a", "x"), ("items.b.csv", 2, "1", "7", "a", "y"), ("items.b.csv", 3, "2", "8", "b", "z")],
                                  "file_name string, line_no long, product_id string, category_id string, category_code string, brand string")
    files = lambda df, *names: df.select("file_name").distinct().filter(df.file_name.isin(*names))
    every = files(events, "data_2022_oct.csv", "data_2022_oct.b.csv", "data_2022_nov.csv", "other.csv"), files(items, "items.csv", "items.b.csv")
    run = lambda ns, e, i: update.update_warehouse(spark, events, e, items, i, ns)
    wide = lambda ns: sorted(map(str, spark.table(qualified(ns, "customer_items")).drop("batch").collect()))

    whole = fresh_namespace(spark, "t")
    assert run(whole, *every) == 6 and run(whole, *every) == 0
    assert len(wide(whole)) == 2 + 2 + 1  # two days of product 1 with two lines each, one of product 2

    parts, real = fresh_namespace(spark, "t"), update._replace_batch
    run(parts, files(events, "data_2022_oct.b.csv"), files(items, "items.b.csv"))
    for stop_at in ("customer", "customer_items"):
        def stopping(rows, namespace, table, schema, batch):
            if table == stop_at:
                raise StopRequested(table)
            real(rows, namespace, table, schema, batch)
        monkeypatch.setattr(update, "_replace_batch", stopping)
        with pytest.raises(StopRequested):
            run(parts, *every)
    monkeypatch.setattr(update, "_replace_batch", real)
    assert run(parts, *every) == 4 and wide(parts) == wide(whole)
