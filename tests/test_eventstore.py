"""The store of clean events: same rows, reused, renewed, and never read half-written."""

from __future__ import annotations

import os

from eventhouse.operators.events import clean_events
from eventhouse.operators.sessions import session_summary
from eventhouse.plans import eventstore
from eventhouse.session import checkpoint_root
from eventhouse.sources.landing import event_lines


def folders(spark) -> set[str]:
    root = f"{checkpoint_root(spark).removeprefix('file:')}/eventhouse/clean_events"
    return {path for path, _, files in os.walk(root) if "_SUCCESS" in files}


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stored_events_are_the_clean_ones_and_are_reused(spark, sf_small):
    stored = eventstore.stored_events(spark, sf_small)
    assert stored.schema == eventstore.EVENTS_TS and same(stored, clean_events(spark, sf_small))
    before = folders(spark)
    assert same(eventstore.stored_events(spark, sf_small + "/"), stored) and folders(spark) == before


def test_new_files_renew_the_store(spark, sf_small, scratch):
    lines = event_lines(spark, sf_small)
    path = f"{scratch}/shop_events.parquet"
    lines.limit(0).write.parquet(path)
    assert eventstore.stored_events(spark, scratch).count() == 0
    for part in ("data_2022_oct.csv", "data_2022_nov.csv"):
        lines.filter(lines.file_name.startswith(part[:13])).write.mode("append").parquet(path)
        stored = eventstore.stored_events(spark, scratch)
        assert stored.count() > 0 and same(stored, clean_events(spark, scratch))


def test_tasks_grow_in_number_not_in_size(spark, sf_small, scratch):
    eventstore.write_clean_events(spark, sf_small, f"{scratch}/events", 1 << 30)
    assert len([f for f in os.listdir(f"{scratch}/events") if f.endswith(".parquet")]) >= 60


def test_a_stopped_write_is_not_read(spark, sf_small, scratch):
    path = f"{scratch}/shop_events.parquet"
    event_lines(spark, sf_small).limit(500).write.parquet(path)
    before = folders(spark)
    eventstore.stored_events(spark, scratch)
    (home,) = folders(spark) - before
    # What a write leaves that stopped before its mark: all files but that one.
    os.replace(f"{home}/_SUCCESS", f"{scratch}/mark")
    assert same(eventstore.stored_events(spark, scratch), clean_events(spark, scratch))
    assert home not in folders(spark)


def test_reports_neither_parse_nor_deduplicate(spark, sf_small):
    plan = session_summary(eventstore.stored_events(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    assert "try_to_timestamp" not in plan and "n_fields" not in plan and "regexp" not in plan.lower()


def test_one_exchange_orders_and_deduplicates(spark, sf_small):
    events = eventstore.dedup_rows(eventstore.typed_events(spark, sf_small).repartitionByRange(4, "event_time"))
    plan = events.sortWithinPartitions("event_time")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
