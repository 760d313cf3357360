"""Table maintenance: append, consolidate, deduplicate in place, store, erase, export.

Rewrites never overwrite a table from itself. The new content goes to a
staging table first; then the live table is renamed to a backup, the staging
table takes the live name, and only then is the backup dropped. If a step
fails, the backup is renamed back. Staging and backup of one swap share a tag,
so what a stop leaves tells how far the swap came, and :func:`recover`
completes it: with both there, the new rows are complete and take the live
name; a backup alone is of a swap that was done. So no backup outlives the
next job on its table or comes back once the table is dropped. One job at a
time may rewrite a table.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse.functions.timeparts import utc_date
from eventhouse.schemas import ddl
from eventhouse.session import check_name, ensure_namespace, qualified, table_exists

BACKUP_TAG = "__backup_"
STAGING_TAG = "__staging_"


def create_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType,
                 if_not_exists: bool = True) -> None:
    guard = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {guard}{qualified(namespace, table)} ({ddl(schema)}) USING parquet")


def append_table(spark: SparkSession, namespace: str, source: str, target: str) -> None:
    """Append all rows of ``source`` to the existing ``target``, binding columns by position."""
    if not table_exists(spark, namespace, target):
        raise RuntimeError(f"target table {namespace}.{target} does not exist")
    spark.table(qualified(namespace, source)).write.insertInto(qualified(namespace, target))


def materialize(df: DataFrame, namespace: str, table: str) -> None:
    """Create ``table`` with the columns of ``df`` if absent, then append ``df`` by column name."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    create_table(spark, namespace, table, df.schema)
    target_cols = spark.table(qualified(namespace, table)).columns
    missing = set(target_cols) ^ set(df.columns)
    if missing:
        raise ValueError(f"columns differ from {namespace}.{table}: {sorted(missing)}")
    df.select(*target_cols).write.insertInto(qualified(namespace, table))


def period_tables(spark: SparkSession, namespace: str, prefix: str) -> list[str]:
    """Catalog tables (not temporary views) of ``namespace`` whose names start with ``prefix``."""
    return sorted(t.name for t in spark.catalog.listTables(namespace)
                  if not t.isTemporary and t.name.startswith(prefix)
                  and BACKUP_TAG not in t.name and STAGING_TAG not in t.name)


def union_by_prefix(spark: SparkSession, namespace: str, prefix: str, target: str,
                    schema: T.StructType) -> list[str]:
    """Store the bag union of all tables named ``prefix``* as the new table ``target``.

    The prefix is literal. The job fails if ``target`` exists; with no matching
    table the target is still created, empty. The union is one scan job with no
    shuffle. Returns the tables that were merged.
    """
    check_name(target)
    recover_all(spark, namespace)
    if table_exists(spark, namespace, target):
        raise RuntimeError(f"table {namespace}.{target} already exists")
    sources = [t for t in period_tables(spark, namespace, prefix) if t != target]
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    frames = [spark.table(qualified(namespace, t)).select(*cols) for t in sources]
    if frames:
        merged = reduce(DataFrame.union, frames)
    else:
        merged = spark.createDataFrame([], schema)
    merged.write.mode("errorifexists").format("parquet").saveAsTable(qualified(namespace, target))
    return sources


def recover(spark: SparkSession, namespace: str, table: str) -> None:
    """Complete a swap of ``table`` that was stopped between its renames, and drop what older swaps left."""
    names = {t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary}
    backups, staged = ({n.split(tag, 1)[1] for n in names if n.startswith(f"{table}{tag}")} for tag in (BACKUP_TAG, STAGING_TAG))
    halfway = sorted(backups & staged)
    if halfway and table not in names:
        spark.sql(f"ALTER TABLE {qualified(namespace, f'{table}{STAGING_TAG}{halfway[-1]}')} RENAME TO {qualified(namespace, table)}")
        staged.remove(halfway[-1])
    for left in [f"{table}{STAGING_TAG}{t}" for t in staged] + [f"{table}{BACKUP_TAG}{t}" for t in backups]:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, left)}")


def recover_all(spark: SparkSession, namespace: str) -> None:
    """Complete the stopped swaps of every table of the namespace."""
    for table in {t.name.split(tag)[0] for t in spark.catalog.listTables(namespace) for tag in (BACKUP_TAG, STAGING_TAG) if tag in t.name}:
        recover(spark, namespace, table)


def replace_table(spark: SparkSession, namespace: str, table: str, content: DataFrame,
                  fail_after: str | None = None) -> None:
    """Replace ``table``'s rows with ``content`` (which may read ``table``) through a safe swap.

    Steps: write staging; rename live to backup; rename staging to live; drop the
    backup; refresh. ``fail_after`` names a step after which to stop, for tests.
    """
    tag = f"{time.time_ns():020d}_{uuid.uuid4().hex[:6]}"  # names of backups are in order of time
    live = qualified(namespace, table)
    staging = qualified(namespace, f"{table}{STAGING_TAG}{tag}")
    backup = qualified(namespace, f"{table}{BACKUP_TAG}{tag}")
    spark.sql(f"CREATE TABLE {staging} LIKE {live} USING parquet")
    try:
        content.select(*spark.table(live).columns).write.insertInto(staging)
        _maybe_stop(fail_after, "staging")
        spark.sql(f"ALTER TABLE {live} RENAME TO {backup}")
        try:
            _maybe_stop(fail_after, "backup")
            spark.sql(f"ALTER TABLE {staging} RENAME TO {live}")
        except BaseException:
            if not table_exists(spark, namespace, table):
                spark.sql(f"ALTER TABLE {backup} RENAME TO {live}")
            raise
    except BaseException:
        # the staging table was made by this call; the live table is untouched or restored
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
        raise
    _maybe_stop(fail_after, "swap")
    spark.sql(f"DROP TABLE IF EXISTS {backup}")
    spark.sql(f"REFRESH TABLE {live}")


class StopRequested(RuntimeError):
    """Raised by ``fail_after`` to simulate a job stopped between steps."""


def _maybe_stop(fail_after: str | None, step: str) -> None:
    if fail_after == step:
        raise StopRequested(f"stopped after step {step}")


def dedup_in_place(spark: SparkSession, namespace: str, table: str, fail_after: str | None = None) -> None:
    """Replace ``table`` by its distinct rows over all columns, keeping name and schema."""
    recover(spark, namespace, table)
    distinct = spark.table(qualified(namespace, table)).distinct()
    replace_table(spark, namespace, table, distinct, fail_after)


def delete_users(spark: SparkSession, namespace: str, tables: list[str], user_ids: list[int]) -> None:
    """Rewrite each table without rows whose user_id is listed; NULL user ids stay."""
    ids = [F.lit(int(u)).cast("decimal(38,0)") for u in user_ids]
    for table in tables:
        recover(spark, namespace, table)
        df = spark.table(qualified(namespace, table))
        keep = df.filter(F.col("user_id").isNull() | ~F.col("user_id").isin(*ids))
        replace_table(spark, namespace, table, keep)


def export_by_date(events: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write events under one folder per UTC event date, replacing only the dates written.

    Rows are range-partitioned on (event_date, event_time), so a busy day is
    split over several tasks instead of landing in one, and each task writes
    few files.
    """
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = events.withColumn("event_date", utc_date(F.col("event_time")))
    (dated.repartitionByRange(n, "event_date", "event_time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))
