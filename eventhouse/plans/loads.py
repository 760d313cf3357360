"""Loading landed files into catalog tables.

Every event file feeds the period table named by the lower-cased text of its
name before the first dot; several files may share a table. A file is loaded
all or nothing: one failing line rejects it whole, and the rest continue.

Plan: one pass over the landed lines checks them and sums up each file's
status (partial aggregation per task, one small exchange), and only that is
kept. Then each table takes the lines of its accepted files straight from the
landing table, in one write job whose commit makes the append atomic: readers
see all of the table's new files or none. The range of the files' names is
pushed to the scan, so a table's job skips what other periods landed, and
several tables are written at a time. Accepted rows are written once. The
status of every file is stored in the table ``load_report``; only the tables'
names and ranges, one per period, reach the driver.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.functions.text import table_of_file
from eventhouse.operators.conform import check_events, check_items
from eventhouse.plans.tables import create_table, recover_all
from eventhouse.schemas import EVENT_FIELDS, EVENTS_DAY, EVENTS_TS, ITEM_FIELDS, ITEMS_NUM, ITEMS_TEXT
from eventhouse.session import delete_own_folder, ensure_namespace, qualified, stage, table_exists

REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("first_bad_line", T.LongType()),
    T.StructField("first_bad_reason", T.StringType()),
])


LOAD_REPORT = "load_report"
TABLE_NAME = r"^[a-z_][a-z0-9_]*$"


@dataclass
class LoadResult:
    """What a folder load did: the tables it wrote, and the id of its rows in ``load_report``."""
    namespace: str
    tables: list[str]
    load_id: str

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per landed file: its table, status, rows loaded and first failing line."""
        return spark.table(qualified(self.namespace, LOAD_REPORT)) \
            .filter(F.col("load_id") == self.load_id).select(*REPORT_SCHEMA.names)


def file_status(checked: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: table_name, status (`loaded`, `rejected`, `empty`), rows and first bad line."""
    stats = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))).alias("bad"))
    joined = files.select("file_name", table_of_file(F.col("file_name")).alias("table_name")) \
        .join(stats, "file_name", "left")
    status = (F.when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("empty"))
              .when(F.col("bad").isNotNull(), F.lit("rejected"))
              .otherwise(F.lit("loaded")))
    return joined.select(
        "file_name", "table_name", status.alias("status"),
        F.when(status == "loaded", F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("bad.line_no").cast("bigint").alias("first_bad_line"),
        F.col("bad.reason").alias("first_bad_reason"))


def _store_report(spark: SparkSession, namespace: str, report: DataFrame) -> str:
    load_id = uuid.uuid4().hex
    create_table(spark, namespace, LOAD_REPORT, T.StructType(REPORT_SCHEMA.fields + [T.StructField("load_id", T.StringType())]))
    report.select(*REPORT_SCHEMA.names, F.lit(load_id)).write.insertInto(qualified(namespace, LOAD_REPORT))
    return load_id


def _load(spark: SparkSession, checked: DataFrame, files: DataFrame, namespace: str,
          schema: T.StructType, fields: list[str], mode: str, table: str | None = None) -> LoadResult:
    """Shared body of the event and catalogue loads.

    ``mode``: `append` creates missing tables and appends; `error` refuses to run
    when a target exists; `ignore` leaves existing targets untouched.
    """
    ensure_namespace(spark, namespace)
    recover_all(spark, namespace)
    target = F.lit(table) if table else table_of_file(F.col("file_name"))
    names = sorted(r[0] for r in files.select(target.alias("t")).filter(F.col("t").rlike(TABLE_NAME)).distinct().collect())
    existing = [t for t in names if table_exists(spark, namespace, t)]
    if mode == "error" and existing:
        raise RuntimeError(f"tables already exist in {namespace}: {', '.join(existing)}")
    tables = [t for t in names if mode != "ignore" or t not in existing]
    status, status_folder = stage(with_refusals(file_status(checked, files).withColumn("table_name", target), tables),
                                  spark, "load_status")
    try:
        append_accepted(checked, status, namespace, tables, schema, fields)
        return LoadResult(namespace, tables, _store_report(spark, namespace, status))
    finally:
        delete_own_folder(spark, status_folder)


def append_accepted(checked: DataFrame, status: DataFrame, namespace: str, tables: list[str], schema: T.StructType,
                    fields: list[str], at_once: int = 4) -> None:
    """Append to each table the checked lines of its files with status `loaded`; missing tables are created."""
    spark = checked.sparkSession
    accepted = status.filter(F.col("status") == "loaded").select("table_name", "file_name")
    names = {r.table_name: r for r in accepted.groupBy("table_name").agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).collect()}

    def append(table: str) -> None:
        mine = accepted.filter(F.col("table_name") == table).select("file_name")
        rows = checked.filter(F.col("file_name").between(names[table].first, names[table].last)).join(mine, "file_name", "left_semi")
        rows.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(fields, schema.fields)]) \
            .write.insertInto(qualified(namespace, table))

    for table in tables:
        create_table(spark, namespace, table, schema)
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(append, [t for t in tables if t in names]))


def with_refusals(status: DataFrame, tables: list[str]) -> DataFrame:
    """File status in which files without a valid table name are rejected, and those of tables left alone skipped."""
    named = F.coalesce(F.col("table_name").rlike(TABLE_NAME), F.lit(False))
    skipped = (F.col("status") == "loaded") & ~F.col("table_name").isin(tables)
    return status.select(
        "file_name", "table_name",
        F.when(~named, "rejected").when(skipped, "skipped").otherwise(F.col("status")).alias("status"),
        F.when(named & ~skipped, F.col("rows_loaded")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.when(named, F.col("first_bad_line")).alias("first_bad_line"),
        F.when(named, F.col("first_bad_reason")).otherwise("table_name").alias("first_bad_reason"))


def load_events(spark: SparkSession, lines: DataFrame, files: DataFrame, namespace: str,
                grain: str = "ts", zone: str = DEFAULT_ZONE, mode: str | None = None) -> LoadResult:
    """Load event files into period tables.

    ``grain="ts"`` (default mode `append`) types events at timestamp grain;
    ``grain="day"`` (default mode `error`) keeps only the written date.
    ``files`` lists the landed event files (so empty files still get a table);
    ``lines`` holds their lines.
    """
    mode = mode or ("append" if grain == "ts" else "error")
    checked = check_events(lines, grain, zone, keep=["file_name", "line_no"]) \
        .drop(*[f"raw_{c}" for c in EVENT_FIELDS])
    schema = EVENTS_TS if grain == "ts" else EVENTS_DAY
    return _load(spark, checked, files, namespace, schema, EVENT_FIELDS, mode)


def load_items(spark: SparkSession, lines: DataFrame, files: DataFrame, namespace: str,
               kind: str = "text", table: str = "items", mode: str = "error") -> LoadResult:
    """Load catalogue files into one product table (``kind`` `text` or `numeric` category ids)."""
    checked = check_items(lines, kind, keep=["file_name", "line_no"])
    schema = ITEMS_TEXT if kind == "text" else ITEMS_NUM
    return _load(spark, checked, files, namespace, schema, ITEM_FIELDS, mode, table=table)


def read_period_tables(spark: SparkSession, namespace: str, tables: list[str],
                       schema: T.StructType) -> DataFrame:
    """Rows of several period tables with their table_name, as one DataFrame."""
    frames = [spark.table(qualified(namespace, t)).select(F.lit(t).alias("table_name"), *schema.names)
              for t in tables]
    if not frames:
        return spark.createDataFrame([], T.StructType([T.StructField("table_name", T.StringType())] + schema.fields))
    return reduce(DataFrame.unionByName, frames)
