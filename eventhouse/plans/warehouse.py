"""The warehouse pipeline and runnable jobs over a landing folder.

``build_warehouse`` takes landed lines to the wide table: day-grain period
tables and the text catalogue table are loaded (a rejected file is reported
and the rest continue), the period tables are consolidated into the fact
table, the fact table is deduplicated in place, and the join of facts and
catalogue is stored as the wide table. The fact table keeps one name from
start to end.

The ``*_job`` functions take a SparkSession and the folder of landed tables
and return a DataFrame; table-writing jobs work in a new namespace below the
shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.operators.catalog import upsert_catalog
from eventhouse.operators.compare import bag_difference
from eventhouse.operators.conform import conform_events, quarantine_events, quarantine_items
from eventhouse.operators.enrich import enrich_join
from eventhouse.operators.events import clean_events
from eventhouse.plans.loads import LoadResult, load_events, load_items, read_period_tables
from eventhouse.plans.salvage import salvage_rejected
from eventhouse.plans.tables import (append_table, dedup_in_place, delete_users, export_by_date,
                                     materialize, union_by_prefix)
from eventhouse.plans.update import update_warehouse
from eventhouse.plans.upkeep import join_new_periods, read_daily_mart, refresh_daily_mart, withdraw_file
from eventhouse.schemas import (EVENT_FIELDS, EVENT_HEADER, EVENTS_DAY, EVENTS_TS, ITEM_HEADER, RAW_EVENTS,
                                RAW_ITEMS)
from eventhouse.session import delete_own_folder, fresh_namespace, qualified, scratch_path
from eventhouse.sources.csvfiles import csv_files, landed_records
from eventhouse.sources.landing import catalog_lines, event_lines, landed_files


@dataclass
class WarehouseRun:
    namespace: str
    fact_table: str
    wide_table: str
    event_load: LoadResult
    item_load: LoadResult
    merged_tables: list[str] = field(default_factory=list)

    def load_report(self, spark: SparkSession) -> DataFrame:
        """One row per landed file of both loads: status, rows loaded and first failing line."""
        return self.event_load.report(spark).unionByName(self.item_load.report(spark))


def build_from_lines(spark: SparkSession, events: DataFrame, event_files: DataFrame, items: DataFrame,
                     item_files: DataFrame, namespace: str, prefix: str = "data_202",
                     fact_table: str = "customer", wide_table: str = "customer_items",
                     items_table: str = "items") -> WarehouseRun:
    """Landed event and catalogue lines to the enriched wide table, in one namespace."""
    event_load = load_events(spark, events, event_files, namespace, grain="day", mode="error")
    item_load = load_items(spark, items, item_files, namespace, kind="text", table=items_table)
    merged = union_by_prefix(spark, namespace, prefix, fact_table, EVENTS_DAY)
    dedup_in_place(spark, namespace, fact_table)
    wide = enrich_join(spark.table(qualified(namespace, fact_table)),
                       spark.table(qualified(namespace, items_table)))
    materialize(wide, namespace, wide_table)
    return WarehouseRun(namespace, fact_table, wide_table, event_load, item_load, merged)


def build_warehouse(spark: SparkSession, folder: str, namespace: str, **names: str) -> WarehouseRun:
    """The warehouse from a folder of landed lines kept as tables; ``names`` as in :func:`build_from_lines`."""
    return build_from_lines(spark, event_lines(spark, folder), landed_files(spark, folder, "customer"),
                            catalog_lines(spark, folder), landed_files(spark, folder, "items"), namespace, **names)


def build_from_csv(spark: SparkSession, event_folder: str, item_folder: str, namespace: str,
                   multi_line: bool = False, **names: str) -> WarehouseRun:
    """The warehouse from two folders of CSV files.

    ``multi_line`` allows line breaks within quoted fields, at the price of one task per file.
    """
    events, event_copy = landed_records(spark, event_folder, RAW_EVENTS, multi_line)
    items, item_copy = landed_records(spark, item_folder, RAW_ITEMS, multi_line)
    try:
        return build_from_lines(spark, events, csv_files(spark, event_folder), items, csv_files(spark, item_folder),
                                namespace, **names)
    finally:
        delete_own_folder(spark, event_copy)
        delete_own_folder(spark, item_copy)


def load_from_csv(spark: SparkSession, folder: str, namespace: str, zone: str = DEFAULT_ZONE,
                  multi_line: bool = False) -> LoadResult:
    """Load a folder of event CSV files into period tables at timestamp grain.

    Missing tables are created, also for files without records, and existing
    ones appended to. A file with a failing record adds no rows; the result's
    report names it and the record.
    """
    lines, copy = landed_records(spark, folder, RAW_EVENTS, multi_line)
    try:
        return load_events(spark, lines, csv_files(spark, folder), namespace, "ts", zone)
    finally:
        delete_own_folder(spark, copy)


# ---- jobs over a landing folder -------------------------------------------------


def _write_quarantine(spark: SparkSession, folder: str, grain: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The failing event lines of a grain, written to the table ``quarantine`` of a new namespace."""
    table = qualified(fresh_namespace(spark, "quarantine"), "quarantine")
    quarantine_events(event_lines(spark, folder), grain, zone).write.saveAsTable(table)
    return spark.table(table)


def conform_events_ts_job(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Conforming event lines typed at timestamp grain, with their file position."""
    _write_quarantine(spark, folder, "ts", zone)
    return conform_events(event_lines(spark, folder), "ts", zone)


def conform_events_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Conforming event lines typed at day grain, with their file position."""
    _write_quarantine(spark, folder, "day")
    return conform_events(event_lines(spark, folder), "day")


def quarantine_job(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Event lines failing the timestamp-grain contract, with the first reason."""
    return _write_quarantine(spark, folder, "ts", zone)


def catalog_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines failing the text contract, with the first failing field, written to a table."""
    table = qualified(fresh_namespace(spark, "quarantine"), "catalog_quarantine")
    quarantine_items(catalog_lines(spark, folder)).write.saveAsTable(table)
    return spark.table(table)


def dedup_rows_job(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct typed events at timestamp grain."""
    return clean_events(spark, folder, zone)


def _events_load(spark: SparkSession, folder: str, grain: str, namespace: str | None = None) -> LoadResult:
    ns = namespace or fresh_namespace(spark, "load")
    return load_events(spark, event_lines(spark, folder), landed_files(spark, folder, "customer"), ns, grain)


def load_events_timestamped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all period tables after a timestamp-grain load into a new namespace."""
    res = _events_load(spark, folder, "ts")
    return read_period_tables(spark, res.namespace, res.tables, EVENTS_TS)


def load_events_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written by a day-grain load into a new namespace."""
    res = _events_load(spark, folder, "day")
    return read_period_tables(spark, res.namespace, res.tables, EVENTS_DAY)


def _items_load(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    ns = fresh_namespace(spark, "items")
    load_items(spark, catalog_lines(spark, folder), landed_files(spark, folder, "items"), ns, kind)
    return spark.table(qualified(ns, "items"))


def load_items_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue table with numeric category ids."""
    return _items_load(spark, folder, "numeric")


def load_items_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse catalogue table with text category ids."""
    return _items_load(spark, folder, "text")


def load_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed event file: target table, status, rows loaded and first bad line."""
    res = _events_load(spark, folder, "ts")
    return res.report(spark).drop("first_bad_reason")


def validate_file_manifest(files: DataFrame, events: DataFrame, items: DataFrame) -> DataFrame:
    """Pre-load check per landed file: table, emptiness, header match and data line count."""
    counts = (events.select("file_name").unionByName(items.select("file_name"))
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines")))
    header = F.regexp_replace(F.col("header"), "^\ufeff", "")
    expected = F.when(F.col("folder") == "customer", F.lit(EVENT_HEADER)).otherwise(F.lit(ITEM_HEADER))
    j = files.join(counts, "file_name", "left").withColumn("data_lines", F.coalesce("data_lines", F.lit(0)).cast("bigint"))
    return j.select(
        "file_name", "folder", "table_name",
        F.when(F.col("header").isNull(), "zero_bytes").when(F.col("data_lines") == 0, "header_only")
        .otherwise("ok").alias("status"),
        "data_lines",
        F.when(F.col("header").isNotNull(), header == expected).alias("header_matches"))


def validate_file_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_file_manifest(landed_files(spark, folder), event_lines(spark, folder),
                                  catalog_lines(spark, folder))


def append_table_job(spark: SparkSession, folder: str, source: str = "data_2022_nov",
                     target: str = "data_2022_oct") -> DataFrame:
    """Target period table after appending the source period table to it."""
    res = _events_load(spark, folder, "day")
    append_table(spark, res.namespace, source, target)
    return spark.table(qualified(res.namespace, target))


def _loaded_warehouse_namespace(spark: SparkSession, folder: str) -> str:
    ns = fresh_namespace(spark, "wh")
    load_events(spark, event_lines(spark, folder), landed_files(spark, folder, "customer"), ns, "day")
    load_items(spark, catalog_lines(spark, folder), landed_files(spark, folder, "items"), ns, "text")
    return ns


def union_by_prefix_job(spark: SparkSession, folder: str, prefix: str = "data_202",
                        target: str = "customer") -> DataFrame:
    """The fact table consolidated from the period tables named ``prefix``*."""
    ns = _loaded_warehouse_namespace(spark, folder)
    union_by_prefix(spark, ns, prefix, target, EVENTS_DAY)
    return spark.table(qualified(ns, target))


def dedup_in_place_job(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated fact table after in-place deduplication."""
    ns = _loaded_warehouse_namespace(spark, folder)
    union_by_prefix(spark, ns, "data_202", "customer", EVENTS_DAY)
    dedup_in_place(spark, ns, "customer")
    return spark.table(qualified(ns, "customer"))


def enrich_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated day-grain facts joined to the text catalogue (not stored)."""
    ns = _loaded_warehouse_namespace(spark, folder)
    union_by_prefix(spark, ns, "data_202", "customer", EVENTS_DAY)
    dedup_in_place(spark, ns, "customer")
    return enrich_join(spark.table(qualified(ns, "customer")), spark.table(qualified(ns, "items")))


def materialize_job(spark: SparkSession, folder: str, target: str = "customer_items") -> DataFrame:
    """The wide table after storing the enrichment result twice into a new namespace."""
    wide = enrich_join_job(spark, folder)
    ns = fresh_namespace(spark, "mat")
    materialize(wide, ns, target)
    materialize(wide, ns, target)
    return spark.table(qualified(ns, target))


def build_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table after one warehouse build into a new namespace."""
    run = build_warehouse(spark, folder, fresh_namespace(spark, "wh"))
    return spark.table(qualified(run.namespace, run.wide_table))


def update_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table after runs over the older half of the landed files, all of them, and all of them again."""
    ns = fresh_namespace(spark, "wh")
    files = landed_files(spark, folder)
    half = files.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0] or 0
    for seen in (files.filter(F.unix_micros("landed_at") <= half), files, files):
        update_warehouse(spark, event_lines(spark, folder), seen.filter(F.col("folder") == "customer"),
                         catalog_lines(spark, folder), seen.filter(F.col("folder") == "items"), ns)
    return spark.table(qualified(ns, "customer_items")).drop("batch")


def compare_wide_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide-table rows that change if the product dimension takes the place of the raw catalogue."""
    run = build_warehouse(spark, folder, fresh_namespace(spark, "wh"))
    products = upsert_catalog(catalog_lines(spark, folder), landed_files(spark, folder, "items"))
    return bag_difference(spark.table(qualified(run.namespace, run.wide_table)),
                          enrich_join(spark.table(qualified(run.namespace, run.fact_table)), products))


def enrich_join_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table after joining the period tables of 2022 first and the later ones in a second run."""
    ns = _loaded_warehouse_namespace(spark, folder)
    join_new_periods(spark, ns, "data_2022")
    join_new_periods(spark, ns, "data_202")
    return spark.table(qualified(ns, "customer_items")).drop("period")


def withdraw_file_job(spark: SparkSession, folder: str, file_name: str = "data_2022_dec.000.csv") -> DataFrame:
    """The fact table after a warehouse build and the withdrawal of one event file."""
    run = build_warehouse(spark, folder, fresh_namespace(spark, "wh"))
    withdraw_file(spark, event_lines(spark, folder), run.namespace, file_name)
    return spark.table(qualified(run.namespace, run.fact_table))


def refresh_daily_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures after taking in the event files of 2022 first and the later ones in a second run."""
    mart = scratch_path(spark, "mart")
    lines, files = event_lines(spark, folder), landed_files(spark, folder, "customer")
    refresh_daily_mart(spark, lines, files.filter(F.col("table_name").startswith("data_2022")), mart)
    refresh_daily_mart(spark, lines, files, mart)
    return read_daily_mart(spark, mart)


def delete_user_events_job(spark: SparkSession, folder: str, user_ids: tuple[int, ...] = (512004207,)) -> DataFrame:
    """The fact table after erasing the given shoppers from the fact and wide tables."""
    run = build_warehouse(spark, folder, fresh_namespace(spark, "wh"))
    delete_users(spark, run.namespace, [run.fact_table, run.wide_table], list(user_ids))
    return spark.table(qualified(run.namespace, run.fact_table))


def partitioned_fact_export_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Deduplicated events written by UTC event date and read back."""
    path = target or scratch_path(spark, "export")
    export_by_date(clean_events(spark, folder), path)
    return spark.read.parquet(path).select(*EVENT_FIELDS, "event_date")


def restart_load_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Period tables after an incremental load that stops midway and is restarted.

    The first run sees only the files landed up to the middle of the landing
    period and stops after its first table append; the restart sees every
    file; a third run finds nothing new.
    """
    from eventhouse.plans.incremental import incremental_load, loaded_rows
    from eventhouse.plans.tables import StopRequested

    ns = fresh_namespace(spark, "inc")
    lines = event_lines(spark, folder)
    files = landed_files(spark, folder, "customer")
    cutoff = files.agg(F.percentile_approx(F.col("landed_at").cast("double"), 0.5)).first()[0]
    try:
        incremental_load(spark, lines, files.filter(F.col("landed_at").cast("double") <= cutoff), ns,
                         stop_after_tables=1)
    except StopRequested:
        pass
    incremental_load(spark, lines, files, ns)
    incremental_load(spark, lines, files, ns)
    return loaded_rows(spark, ns)


def salvage_rejected_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all period tables after a timestamp-grain load and the salvage of its rejected files, done twice."""
    res = _events_load(spark, folder, "ts")
    for _ in range(2):
        salvage_rejected(spark, event_lines(spark, folder), res.namespace)
    return read_period_tables(spark, res.namespace, res.tables, EVENTS_TS)


def reload_period_job(spark: SparkSession, folder: str, period: str = "data_2022_dec") -> DataFrame:
    """The period table after a timestamp-grain load and two backfills of that period."""
    from eventhouse.plans.incremental import reload_period

    res = _events_load(spark, folder, "ts")
    lines, files = event_lines(spark, folder), landed_files(spark, folder, "customer")
    reload_period(spark, lines, files, res.namespace, period)
    reload_period(spark, lines, files, res.namespace, period)
    return spark.table(qualified(res.namespace, period))


def load_items_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue file: status, rows loaded, first failing line and its rule, after a text-catalogue load."""
    ns = fresh_namespace(spark, "items")
    res = load_items(spark, catalog_lines(spark, folder), landed_files(spark, folder, "items"), ns, "text")
    return res.report(spark)


def period_reconciliation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per period table: landed files and lines, conforming lines, rejected files, rows a
    day-grain load writes, and the distinct warehouse rows they hold.

    One checked pass and grouped aggregates; no table is written.
    """
    from eventhouse.functions.text import table_of_file
    from eventhouse.operators.conform import check_events

    checked = check_events(lines, "day", keep=["file_name", "line_no"]).withColumn(
        "table_name", table_of_file(F.col("file_name")))
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("reason").isNull(), True)).alias("ok_lines"))
    per_file = files.select("file_name", table_of_file(F.col("file_name")).alias("table_name")) \
        .join(per_file, "file_name", "left").fillna(0, ["lines", "ok_lines"])
    tables = per_file.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("ok_lines").cast("bigint").alias("conforming_lines"),
        F.count(F.when(F.col("ok_lines") < F.col("lines"), True)).alias("rejected_files"),
        F.sum(F.when(F.col("ok_lines") == F.col("lines"), F.col("lines")).otherwise(0)).cast("bigint").alias("rows_loaded"))
    accepted = per_file.filter(F.col("ok_lines") == F.col("lines")).select("file_name")
    distinct = checked.join(accepted, "file_name", "left_semi").select("table_name", *EVENT_FIELDS).distinct() \
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return tables.join(distinct, "table_name", "left").select(
        "table_name", "files", "lines", "conforming_lines", "rejected_files", "rows_loaded",
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"))


def period_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return period_reconciliation(event_lines(spark, folder), landed_files(spark, folder, "customer"))
