"""Good lines of rejected event files.

A load rejects a file whole when one of its lines fails. ``salvage_rejected``
brings the file's other lines into its period table and the failing ones into a
quarantine table.

An append can't be undone, and a stop may hide whether it was done. So each
piece of a landed file is written as one Parquet file whose name tells the
landed file and the piece, and moving it into the table is the append: a rerun
finds the name there and leaves it. The record of salvaged files, written last,
only saves the rerun its work. This holds as long as the period table isn't
rewritten between a stop and the rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.operators.conform import conform_events, quarantine_events
from eventhouse.plans.loads import LOAD_REPORT, TABLE_NAME
from eventhouse.plans.tables import create_table, recover_all
from eventhouse.schemas import EVENT_FIELDS, EVENTS_TS
from eventhouse.session import delete_own_folder, move_new_files, qualified, scratch_path

SALVAGED = "salvaged_files"
QUARANTINE = "quarantine"
PIECE_LINES = 1_000_000


def append_once(rows: DataFrame, namespace: str, table: str) -> None:
    """Append the rows of landed files to a table, once however often this is done.

    ``rows`` has file_name, line_no and the table's columns; the same file must give the same rows each time.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, "pieces")
    columns = spark.table(qualified(namespace, table)).columns
    pieces = rows.select(F.md5("file_name").alias("_of"), F.floor(F.col("line_no") / PIECE_LINES).alias("_piece"), *columns)
    pieces.repartition("_of", "_piece").write.option("maxRecordsPerFile", 0).partitionBy("_of", "_piece").parquet(folder)
    try:
        place = spark.sql(f"DESCRIBE FORMATTED {qualified(namespace, table)}").filter("col_name = 'Location'").first().data_type
        move_new_files(spark, folder, place, lambda path: "part-" + "-".join(step.split("=")[1] for step in path.split("/")[-3:-1]) + ".parquet")
        spark.catalog.refreshTable(qualified(namespace, table))
    finally:
        delete_own_folder(spark, folder)


def salvage_rejected(spark: SparkSession, lines: DataFrame, namespace: str, zone: str = DEFAULT_ZONE) -> int:
    """Salvage the files that timestamp-grain loads into ``namespace`` rejected; returns how many this run took.

    Files without a valid table name stay rejected. A second run finds nothing to do.
    """
    recover_all(spark, namespace)
    report = spark.table(qualified(namespace, LOAD_REPORT)).filter((F.col("status") == "rejected") & F.col("table_name").rlike(TABLE_NAME))
    rejected = report.select("file_name", "table_name").distinct()
    create_table(spark, namespace, SALVAGED, rejected.schema)
    rejected = rejected.join(spark.table(qualified(namespace, SALVAGED)), "file_name", "left_anti").checkpoint()
    tables = sorted(r[0] for r in rejected.select("table_name").distinct().collect())
    if not tables:
        return 0
    bad = quarantine_events(lines.join(rejected, "file_name", "left_semi"), "ts", zone)
    create_table(spark, namespace, QUARANTINE, bad.schema)
    append_once(bad, namespace, QUARANTINE)
    for table in tables:
        mine = lines.join(rejected.filter(F.col("table_name") == table), "file_name", "left_semi")
        good = conform_events(mine, "ts", zone, keep=["file_name", "line_no"])
        append_once(good.select("file_name", "line_no", *[F.col(f.name).cast(f.dataType) for f in EVENTS_TS.fields]), namespace, table)
    rejected.write.insertInto(qualified(namespace, SALVAGED))
    return rejected.count()
