"""Bringing the whole warehouse up to date with the files that landed since the last run.

A run takes the event and catalogue files that the ledger ``handled_files``
lacks, under the next batch number. Period tables and the product table keep
each file in its own partition, the fact and the wide table each batch in one,
and all of these are replaced, not appended to; the ledger comes last. So a
stopped run is simply done again, with whatever files have landed by then.

The fact table gains the new files' events that no earlier batch holds; events
are looked up only among those of the same days. The wide table gains the new
events joined to all catalogue lines, and the earlier events joined to the new
lines. Its rows are therefore those of a build from scratch, in whatever order
and runs the files come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventhouse.functions.text import table_of_file
from eventhouse.operators.conform import check_events, check_items
from eventhouse.operators.enrich import enrich_join
from eventhouse.plans.incremental import replace_files
from eventhouse.plans.loads import REPORT_SCHEMA, TABLE_NAME, file_status, with_refusals
from eventhouse.plans.tables import create_table
from eventhouse.plans.upkeep import same_event
from eventhouse.schemas import ENRICHED, EVENT_FIELDS, EVENTS_DAY, ITEMS_TEXT, ddl
from eventhouse.session import delete_own_folder, ensure_namespace, qualified, stage

HANDLED = "handled_files"
_LEDGER = T.StructType(REPORT_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def _replace_batch(rows: DataFrame, namespace: str, table: str, schema: T.StructType, batch: int) -> None:
    target = qualified(namespace, table)
    rows.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {target} ({ddl(schema)}, batch BIGINT) USING parquet PARTITIONED BY (batch)")
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {target} PARTITION (batch = {batch}) SELECT * FROM {{rows}}", rows=rows.select(*schema.names))


def update_warehouse(spark: SparkSession, events: DataFrame, event_files: DataFrame, items: DataFrame, item_files: DataFrame,
                     namespace: str, prefix: str = "data_202", fact_table: str = "customer", wide_table: str = "customer_items",
                     items_table: str = "items") -> int:
    """Take the files not handled before into all tables; returns how many there were.

    Files are accepted or rejected whole; ``handled_files`` has each one's
    status, rows and first failing line.
    """
    ensure_namespace(spark, namespace)
    create_table(spark, namespace, HANDLED, _LEDGER)
    handled = spark.table(qualified(namespace, HANDLED))
    batch = (handled.agg(F.max("batch")).first()[0] or 0) + 1
    folders = []

    def kept(df: DataFrame, kind: str) -> DataFrame:
        df, folder = stage(df, spark, kind)
        folders.append(folder)
        return df

    try:
        new_events, new_items = (kept(f.select("file_name").join(handled, "file_name", "left_anti"), "new_files") for f in (event_files, item_files))
        count = new_events.count() + new_items.count()
        if not count:
            return 0
        lines = check_events(events.join(new_events, "file_name", "left_semi"), "day", keep=["file_name", "line_no"])
        tables = sorted(r[0] for r in new_events.select(table_of_file(F.col("file_name")).alias("t")).distinct().filter(F.col("t").rlike(TABLE_NAME)).collect())
        status = kept(with_refusals(file_status(lines, new_events), tables), "status")
        item_lines = check_items(items.join(new_items, "file_name", "left_semi"), "text", keep=["file_name", "line_no"])
        item_status = kept(file_status(item_lines, new_items).withColumn("table_name", F.lit(items_table)), "status")
        accepted, accepted_items = (s.filter(F.col("status") == "loaded").select("file_name", "table_name") for s in (status, item_status))

        for table in tables:
            replace_files(lines, accepted.filter(F.col("table_name") == table), namespace, table, EVENTS_DAY)
        replace_files(item_lines, accepted_items, namespace, items_table, ITEMS_TEXT)

        def of_files(table: str, files: DataFrame) -> DataFrame:
            return spark.table(qualified(namespace, table)).join(files, F.col("source_file") == F.col("file_name"), "left_semi")

        none = spark.createDataFrame([], EVENTS_DAY)
        fresh = kept(reduce(DataFrame.union, [of_files(t, accepted).select(*EVENTS_DAY.names) for t in tables if t.startswith(prefix)], none).distinct(), "events")
        _replace_batch(none, namespace, fact_table, EVENTS_DAY, batch)
        facts = spark.table(qualified(namespace, fact_table)).filter(F.col("batch") < batch).select(*EVENT_FIELDS)
        days = [r[0] for r in fresh.select("event_time").distinct().collect()]  # bounded by the calendar
        fresh = kept(same_event(fresh, facts.filter(F.col("event_time").isin(days)), "left_anti"), "events")
        _replace_batch(fresh, namespace, fact_table, EVENTS_DAY, batch)

        known_items = spark.table(qualified(namespace, items_table))
        wide = enrich_join(fresh, known_items).unionByName(enrich_join(facts, of_files(items_table, accepted_items)))
        _replace_batch(wide, namespace, wide_table, ENRICHED, batch)
        status.unionByName(item_status).select(*REPORT_SCHEMA.names, F.lit(batch).cast("long")).write.insertInto(qualified(namespace, HANDLED))
        return count
    finally:
        for folder in folders:
            delete_own_folder(spark, folder)
