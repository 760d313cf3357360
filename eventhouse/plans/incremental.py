"""Restartable incremental event loads and period backfills.

Incremental load: period tables are partitioned by ``source_file``, and a
ledger names the files handled, with their status. A run takes the files that
the ledger lacks, replaces each accepted file's own partition, and writes the
ledger last. Whatever a stopped run left of a file, registered or not, is
therefore overwritten by the same rows, so every accepted file is there exactly
once, and no run reads what earlier ones loaded.

Period backfill: the period table is rebuilt from all of its landed files
through a staging table and a rename swap, so readers see the old or the
new rows, never a mix, and any number of runs gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.functions.text import table_of_file
from eventhouse.operators.conform import check_events
from eventhouse.plans.loads import TABLE_NAME, file_status, with_refusals
from eventhouse.plans.tables import BACKUP_TAG, STAGING_TAG, StopRequested, create_table, recover_all, replace_table
from eventhouse.schemas import EVENT_FIELDS, EVENTS_TS, ddl
from eventhouse.session import check_name, delete_own_folder, ensure_namespace, qualified, stage

LEDGER = "load_ledger"
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])


def _tracked_tables(spark: SparkSession, namespace: str) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables(namespace)
                  if not t.isTemporary and t.name != LEDGER and BACKUP_TAG not in t.name and STAGING_TAG not in t.name
                  and "source_file" in spark.table(qualified(namespace, t.name)).columns)


def incremental_load(spark: SparkSession, lines: DataFrame, files: DataFrame, namespace: str,
                     zone: str = DEFAULT_ZONE, stop_after_tables: int | None = None) -> int:
    """Load event files not handled before; returns how many files this run handled.

    ``stop_after_tables`` stops the run after that many table appends, before
    the ledger is written, to exercise restarts.
    """
    ensure_namespace(spark, namespace)
    recover_all(spark, namespace)
    create_table(spark, namespace, LEDGER, LEDGER_SCHEMA)
    done = spark.table(qualified(namespace, LEDGER)).select("file_name")
    # written down once: the ledger changes while the load goes on
    new, new_folder = stage(files.select("file_name").join(done, "file_name", "left_anti"), spark, "new_files")
    folders = [new_folder]
    try:
        if new.isEmpty():
            return 0
        checked = check_events(lines.join(new, "file_name", "left_semi"), "ts", zone, keep=["file_name", "line_no"])
        every = [r[0] for r in new.select(table_of_file(F.col("file_name")).alias("t")).distinct().filter(F.col("t").rlike(TABLE_NAME)).collect()]
        status, status_folder = stage(with_refusals(file_status(checked, new), every), spark, "incremental_status")
        folders.append(status_folder)
        accepted = status.filter(F.col("status") == "loaded").select("table_name", "file_name")
        fed = {r[0] for r in accepted.select("table_name").distinct().collect()}
        appended = 0
        for t in sorted(every):
            replace_files(checked, accepted.filter(F.col("table_name") == t) if t in fed else None, namespace, t, EVENTS_TS)
            if t not in fed:
                continue
            appended += 1
            if stop_after_tables is not None and appended >= stop_after_tables:
                raise StopRequested(f"stopped after {appended} table appends")
        status.select(*LEDGER_SCHEMA.names).write.insertInto(qualified(namespace, LEDGER))
        return status.count()
    finally:
        for folder in folders:
            delete_own_folder(spark, folder)


def replace_files(checked: DataFrame, accepted: DataFrame | None, namespace: str, table: str, schema: T.StructType) -> None:
    """Write the checked lines of the ``accepted`` files into ``table``, each file's in place of what the table has of it.

    The table is created, partitioned by ``source_file``, if it is missing.
    """
    target = qualified(namespace, table)
    checked.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {target} ({ddl(schema)}, source_file STRING) USING parquet PARTITIONED BY (source_file)")
    if accepted is not None:
        rows = checked.join(accepted, "file_name", "left_semi").select(*schema.names, F.col("file_name").alias("source_file"))
        # Only the session's setting makes an insert replace no more than the partitions that it writes.
        setting = "spark.sql.sources.partitionOverwriteMode"
        conf = checked.sparkSession.conf
        before = conf.get(setting)
        conf.set(setting, "dynamic")
        try:
            rows.write.mode("overwrite").insertInto(target)
        finally:
            conf.set(setting, before)


def loaded_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows of all incrementally loaded period tables, with table_name and the six typed columns."""
    frames = [spark.table(qualified(namespace, t)).select(F.lit(t).alias("table_name"), *EVENT_FIELDS)
              for t in _tracked_tables(spark, namespace)]
    if not frames:
        return spark.createDataFrame([], T.StructType([T.StructField("table_name", T.StringType())] + EVENTS_TS.fields))
    return reduce(DataFrame.unionByName, frames)


def ledger(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per handled file with its status."""
    return spark.table(qualified(namespace, LEDGER)).dropDuplicates(["file_name"])


def reload_period(spark: SparkSession, lines: DataFrame, files: DataFrame, namespace: str, period: str,
                  zone: str = DEFAULT_ZONE) -> None:
    """Rebuild period table ``period`` from all of its landed files, replacing its rows."""
    check_name(period)
    ensure_namespace(spark, namespace)
    mine = files.filter(table_of_file(F.col("file_name")) == period).select("file_name")
    checked = check_events(lines.join(mine, "file_name", "left_semi"), "ts", zone, keep=["file_name", "line_no"])
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_name").distinct()
    rows = checked.filter(F.col("reason").isNull()).join(rejected, "file_name", "left_anti").select(*EVENT_FIELDS)
    recover_all(spark, namespace)
    create_table(spark, namespace, period, EVENTS_TS)
    replace_table(spark, namespace, period, rows)
