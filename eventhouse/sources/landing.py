"""The landing area as tables.

Landed lines arrive as three Parquet tables in one folder: ``shop_events``
(one row per data line of an event file), ``product_catalog`` (one row per
catalogue line) and ``landed_files`` (one row per file, with its header text).
Every job takes the folder as an argument and reads only the columns it uses,
so Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.functions.text import table_of_file

EVENT_LINES = "shop_events"
CATALOG_LINES = "product_catalog"
LANDED_FILES = "landed_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event lines: file_name, line_no, landed_at, n_fields and six text fields."""
    return read_table(spark, folder, EVENT_LINES)


def catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalogue lines: file_name, line_no and four text fields."""
    return read_table(spark, folder, CATALOG_LINES)


def landed_files(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Landed files, optionally only those of one landing folder (`customer` or `items`)."""
    files = read_table(spark, folder, LANDED_FILES)
    if kind:
        files = files.filter(F.col("folder") == kind)
    return files.withColumn("table_name", table_of_file(F.col("file_name")))
