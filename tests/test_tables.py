"""Table maintenance: safe swaps under interruption, idempotent dedup, prefix union, restartable loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from eventhouse.operators.conform import conform_events
from eventhouse.plans.incremental import incremental_load, ledger, loaded_rows
from eventhouse.plans.loads import LOAD_REPORT, load_events
from eventhouse.plans.tables import BACKUP_TAG, STAGING_TAG, StopRequested, dedup_in_place, recover, recover_all, union_by_prefix
from eventhouse.schemas import EVENTS_DAY
from eventhouse.session import fresh_namespace, qualified
from eventhouse.sources.landing import event_lines, landed_files

# Made-up day-grain fact rows with exact repeats and NULL versus empty sessions.
ROWS = [(dt.date(2022, 10, 1), "view", Decimal(1), Decimal("2.50"), Decimal(10), "s1"),
        (dt.date(2022, 10, 1), "view", Decimal(1), Decimal("2.50"), Decimal(10), "s1"),
        (dt.date(2022, 10, 2), "cart", Decimal(2), None, Decimal(11), None),
        (dt.date(2022, 10, 2), "cart", Decimal(2), None, Decimal(11), ""),
        (dt.date(2022, 10, 2), "cart", Decimal(2), None, Decimal(11), None)]


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def make_fact(spark, ns, name="customer"):
    spark.createDataFrame(ROWS, EVENTS_DAY).write.saveAsTable(qualified(ns, name))


@pytest.mark.parametrize("step", ["staging", "backup", "swap"])
def test_dedup_in_place_survives_a_stop_at_any_step(spark, step):
    ns = fresh_namespace(spark, "t")
    make_fact(spark, ns)
    old = bag(spark.createDataFrame(ROWS, EVENTS_DAY))
    new = bag(spark.createDataFrame(ROWS, EVENTS_DAY).distinct())
    with pytest.raises(StopRequested):
        dedup_in_place(spark, ns, "customer", fail_after=step)
    recover(spark, ns, "customer")
    assert bag(spark.table(qualified(ns, "customer"))) in (old, new)
    dedup_in_place(spark, ns, "customer")
    assert bag(spark.table(qualified(ns, "customer"))) == new
    dedup_in_place(spark, ns, "customer")
    assert bag(spark.table(qualified(ns, "customer"))) == new
    assert len(new) == 3


def test_union_by_prefix_is_literal_and_skips_views_and_others(spark):
    ns = fresh_namespace(spark, "t")
    for name in ["data_2022_oct", "data_2022_nov", "data_2019_dec", "items", "datax202_jan"]:
        make_fact(spark, ns, name)
    spark.createDataFrame(ROWS, EVENTS_DAY).createOrReplaceTempView("data_2022_view")
    merged = union_by_prefix(spark, ns, "data_202", "customer", EVENTS_DAY)
    assert merged == ["data_2022_nov", "data_2022_oct"]
    assert spark.table(qualified(ns, "customer")).count() == 2 * len(ROWS)
    with pytest.raises(RuntimeError):
        union_by_prefix(spark, ns, "data_202", "customer", EVENTS_DAY)
    spark.catalog.dropTempView("data_2022_view")
    empty = union_by_prefix(spark, ns, "nothing_", "empty_fact", EVENTS_DAY)
    assert empty == [] and spark.table(qualified(ns, "empty_fact")).count() == 0


def test_day_load_refuses_existing_tables(spark, sf_small):
    ns = fresh_namespace(spark, "t")
    lines, files = event_lines(spark, sf_small), landed_files(spark, sf_small, "customer")
    first = load_events(spark, lines, files, ns, grain="day")
    counts = {t: spark.table(qualified(ns, t)).count() for t in first.tables}
    with pytest.raises(RuntimeError):
        load_events(spark, lines, files, ns, grain="day")
    again = load_events(spark, lines, files, ns, grain="day", mode="ignore")
    assert again.tables == []
    assert {t: spark.table(qualified(ns, t)).count() for t in first.tables} == counts
    statuses = {f.status for f in first.report(spark).collect()}
    assert "rejected" in statuses and "empty" in statuses and "loaded" in statuses


def test_timestamp_load_appends_again(spark, sf_small):
    ns = fresh_namespace(spark, "t")
    lines, files = event_lines(spark, sf_small), landed_files(spark, sf_small, "customer")
    load_events(spark, lines, files, ns)
    names = [t.name for t in spark.catalog.listTables(ns) if not t.isTemporary and t.name != LOAD_REPORT]
    once = {t: spark.table(qualified(ns, t)).count() for t in names}
    load_events(spark, lines, files, ns)
    twice = {t: spark.table(qualified(ns, t)).count() for t in names}
    assert twice == {t: 2 * n for t, n in once.items()}


@pytest.mark.parametrize("stop_after", [1, 2])
def test_incremental_load_restarts_exactly_once(spark, sf_small, stop_after):
    lines, files = event_lines(spark, sf_small), landed_files(spark, sf_small, "customer")
    reference_ns = fresh_namespace(spark, "t")
    incremental_load(spark, lines, files, reference_ns)
    want = bag(loaded_rows(spark, reference_ns))
    ns = fresh_namespace(spark, "t")
    early = files.orderBy("landed_at").limit(5)
    for batch, stop in ((early, stop_after), (files, 1)):
        try:
            incremental_load(spark, lines, batch, ns, stop_after_tables=stop)
        except StopRequested:
            pass
    incremental_load(spark, lines, files, ns)
    assert incremental_load(spark, lines, files, ns) == 0
    assert bag(loaded_rows(spark, ns)) == want
    handled = {r.file_name: r.status for r in ledger(spark, ns).collect()}
    assert set(handled) == {r.file_name for r in files.collect()}


def test_load_rejects_a_file_whose_name_is_no_table_name(spark):
    # Made-up landed lines of two files, one named with a hyphen.
    lines = spark.createDataFrame(
        [("data-2022_oct.csv", 2, 6, "2022-10-01 09:00:00 UTC", "view", "1", "2.50", "10", "s1"),
         ("data_2022_oct.csv", 2, 6, "2022-10-01 09:00:00 UTC", "view", "1", "2.50", "10", "s1")],
        "file_name string, line_no long, n_fields int, event_time string, event_type string, product_id string, "
        "price string, user_id string, user_session string")
    files = lines.select("file_name").distinct()
    ns = fresh_namespace(spark, "t")
    res = load_events(spark, lines, files, ns)
    status = {f.file_name: (f.status, f.first_bad_reason) for f in res.report(spark).collect()}
    assert status == {"data-2022_oct.csv": ("rejected", "table_name"), "data_2022_oct.csv": ("loaded", None)}
    assert res.tables == ["data_2022_oct"] and spark.table(qualified(ns, "data_2022_oct")).count() == 1


def test_export_rerun_replaces_only_written_dates(spark, scratch):
    from eventhouse.plans.tables import export_by_date
    from eventhouse.schemas import EVENTS_TS

    # Made-up events on two UTC dates.
    t = [dt.datetime(2023, 1, 1, 23, 0), dt.datetime(2023, 1, 2, 1, 0)]
    rows = [(x, "view", 1, Decimal("1.00"), Decimal(1), "s".ljust(36)) for x in t]
    events = spark.createDataFrame(rows, EVENTS_TS)
    path = f"{scratch}/export"
    export_by_date(events, path)
    export_by_date(events, path)
    assert spark.read.parquet(path).count() == 2
    later = spark.createDataFrame([(t[1], "cart", 2, Decimal("2.00"), Decimal(2), None)], EVENTS_TS)
    export_by_date(later, path)
    back = {(str(r.event_date), r.event_type) for r in spark.read.parquet(path).collect()}
    assert back == {("2023-01-01", "view"), ("2023-01-02", "cart")}


def test_erasing_shoppers_is_idempotent_and_keeps_null_users(spark):
    from eventhouse.plans.tables import delete_users

    ns = fresh_namespace(spark, "t")
    rows = ROWS + [(dt.date(2022, 10, 3), "view", Decimal(3), None, None, "s9")]
    spark.createDataFrame(rows, EVENTS_DAY).write.saveAsTable(qualified(ns, "customer"))
    delete_users(spark, ns, ["customer"], [11])
    once = bag(spark.table(qualified(ns, "customer")))
    delete_users(spark, ns, ["customer"], [11])
    assert bag(spark.table(qualified(ns, "customer"))) == once
    assert sorted((r[4] for r in once), key=repr) == sorted([Decimal(10), Decimal(10), None], key=repr)


def test_materialize_appends_by_name(spark):
    from eventhouse.plans.tables import materialize

    ns = fresh_namespace(spark, "t")
    df = spark.createDataFrame(ROWS, EVENTS_DAY)
    materialize(df, ns, "wide")
    materialize(df.select(*reversed(df.columns)), ns, "wide")
    stored = spark.table(qualified(ns, "wide"))
    assert stored.columns == df.columns
    assert bag(stored) == sorted(list(map(tuple, df.collect())) * 2, key=repr)


def leftovers(spark, ns):
    return [t.name for t in spark.catalog.listTables(ns) if BACKUP_TAG in t.name or STAGING_TAG in t.name]


def test_a_swap_stopped_between_its_renames_is_completed(spark):
    ns = fresh_namespace(spark, "t")
    make_fact(spark, ns, f"customer{BACKUP_TAG}7")
    spark.table(qualified(ns, f"customer{BACKUP_TAG}7")).limit(1).write.saveAsTable(qualified(ns, f"customer{STAGING_TAG}7"))
    recover_all(spark, ns)
    assert spark.table(qualified(ns, "customer")).count() == 1 and leftovers(spark, ns) == []


def test_no_backup_outlives_the_next_run_or_comes_back(spark):
    ns = fresh_namespace(spark, "t")
    make_fact(spark, ns)
    with pytest.raises(StopRequested):
        dedup_in_place(spark, ns, "customer", fail_after="swap")  # leaves a backup with the repeats
    assert len(leftovers(spark, ns)) == 1
    dedup_in_place(spark, ns, "customer")
    assert leftovers(spark, ns) == []
    with pytest.raises(StopRequested):
        dedup_in_place(spark, ns, "customer", fail_after="swap")
    spark.sql(f"DROP TABLE {qualified(ns, 'customer')}")
    assert union_by_prefix(spark, ns, "data_", "customer", EVENTS_DAY) == []  # a new table, not the old rows
    assert spark.table(qualified(ns, "customer")).count() == 0 and leftovers(spark, ns) == []


def made_up_lines(spark, *names):
    """One conforming line, made up for the test, for each file name."""
    rows = [(n, 2, 6, "2022-10-01 09:00:00 UTC", "view", "1", "2.50", "10", "s1") for n in names]
    return spark.createDataFrame(rows, "file_name string, line_no long, n_fields int, event_time string, event_type string, "
                                       "product_id string, price string, user_id string, user_session string")


def test_files_committed_but_not_registered_are_not_doubled(spark):
    ns = fresh_namespace(spark, "t")
    lines = made_up_lines(spark, "data_2022_oct.csv")
    incremental_load(spark, lines, spark.createDataFrame([("data_2022_oct.empty.csv",)], "file_name string"), ns)
    table = qualified(ns, "data_2022_oct")
    place = spark.sql(f"DESCRIBE FORMATTED {table}").filter("col_name = 'Location'").first().data_type
    # What a stop leaves when a file's rows are written and its partition isn't registered yet.
    left = conform_events(lines, "ts", keep=[])
    left.write.parquet(f"{place}/source_file=data_2022_oct.csv")
    assert spark.table(table).count() == 0
    incremental_load(spark, lines, lines.select("file_name"), ns)
    assert loaded_rows(spark, ns).count() == 1 == spark.read.parquet(place).count()


def test_later_files_of_a_period_leave_its_earlier_ones(spark):
    ns = fresh_namespace(spark, "t")
    lines = made_up_lines(spark, "data_2022_oct.1.csv", "data_2022_oct.2.csv")
    for last in ("data_2022_oct.1.csv", "data_2022_oct.2.csv"):
        incremental_load(spark, lines, lines.filter(lines.file_name <= last).select("file_name"), ns)
    incremental_load(spark, lines, spark.createDataFrame([("data_2022_oct.empty.csv",)], "file_name string"), ns)
    assert loaded_rows(spark, ns).count() == 2


def test_incremental_load_rejects_a_badly_named_file_and_goes_on(spark):
    ns = fresh_namespace(spark, "t")
    lines = made_up_lines(spark, "data-2022_oct.csv", "data_2022_oct.csv")
    incremental_load(spark, lines, lines.select("file_name"), ns)
    assert {r.file_name: r.status for r in ledger(spark, ns).collect()} == {"data-2022_oct.csv": "rejected", "data_2022_oct.csv": "loaded"}
    assert loaded_rows(spark, ns).count() == 1


def test_files_of_any_name_survive_a_stopped_load_once(spark):
    ns = fresh_namespace(spark, "t")
    # A made-up line of a file whose table has no special prefix.
    line = ("events_2023.csv", 2, dt.datetime(2023, 1, 1), 6, "2023-01-01 00:00:00 UTC", "view", "1234567", "1.00", "1", "s")
    lines = spark.createDataFrame([line], "file_name string, line_no long, landed_at timestamp, n_fields int, event_time string, "
                                          "event_type string, product_id string, price string, user_id string, user_session string")
    files = lines.select("file_name").distinct()
    with pytest.raises(StopRequested):
        incremental_load(spark, lines, files, ns, stop_after_tables=1)
    incremental_load(spark, lines, files, ns)
    assert loaded_rows(spark, ns).count() == ledger(spark, ns).count() == 1
