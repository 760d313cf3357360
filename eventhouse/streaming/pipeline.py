"""Structured Streaming jobs over landed event lines.

Landed-line Parquet files are read as a file stream. Each stage writes to a
durable sink with its own checkpoint, and later stages read that sink as a
stream again, so every stage can be stopped and restarted on its own:

* ingest: validate each line; conforming lines go to the typed table and
  failing lines to the quarantine. Each micro-batch is published once, by a
  rename, so a replayed batch adds nothing and later stages never read a line
  twice;
* dedup: drop a line when the line before it with the same typed event
  landed at most ``horizon`` earlier; beside its output, each batch writes when
  its latest events last landed, which the next batch looks back to;
* hourly counts, bot alerts: event-time windows whose lines count only if
  they landed before the window's end plus the lateness allowance;
* session windows: windows with a 30-minute gap, written as they close; each
  batch goes on from those that the batch before left open;
* enrichment and revenue by brand: a stream-static join with the product
  dimension.
"""

from __future__ import annotations

import math
import uuid

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.functions.text import norm_brand, norm_type
from eventhouse.functions.timeparts import utc_hour_start, utc_minute
from eventhouse.operators.conform import conform_events, flag_events, quarantine_events
from eventhouse.plans.dimension import apply_to_products
from eventhouse.schemas import EVENT_FIELDS
from eventhouse.sources.landing import CATALOG_LINES, EVENT_LINES, event_lines

HORIZON_MINUTES = 10
BATCH_LINES = 8_000_000
BATCH_BYTES = 256 << 20  # of landed Parquet files
NONE_CLOSED = -(1 << 60)  # microseconds, before every event


def raw_event_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Landed event-line Parquet files of ``folder`` as a stream, about ``BATCH_BYTES`` or ``max_files`` files per micro-batch."""
    pattern = f"{folder.rstrip('/')}/{EVENT_LINES}*.parquet"
    schema = spark.read.parquet(pattern).schema
    size = {"maxFilesPerTrigger": max_files} if max_files else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schema).options(**size).parquet(pattern)


def sink_stream(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """A sink folder written by an earlier stage, read as a stream."""
    schema = (like.schema if like is not None else spark.read.parquet(path).schema)
    return spark.readStream.schema(schema).parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def publish(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Add a micro-batch's rows to ``folder`` once.

    They are written under a hidden name and then renamed, so readers see all
    of them or none. A batch that was published before keeps its files.
    """
    fs, path = _file_system(rows.sparkSession, folder)
    final = path(f"{folder}/batch={batch_id}")
    if fs.exists(final):
        return
    hidden = f"{folder}/_unfinished/{uuid.uuid4().hex}"
    rows.write.parquet(hidden)
    if not fs.rename(path(hidden), final):
        raise OSError(f"could not publish {final}")


def ingest(spark: SparkSession, folder: str, target: str, quarantine: str, checkpoint: str,
           zone: str = DEFAULT_ZONE) -> None:
    """Validate streamed lines into the typed table ``target`` and the ``quarantine`` folder."""
    # Checking a line twice costs less than keeping all lines of a batch.
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish(conform_events(batch, "ts", zone, keep=["file_name", "line_no", "landed_at"]), target, batch_id)
        publish(quarantine_events(batch, "ts", zone), quarantine, batch_id)

    _run(raw_event_stream(spark, folder).writeStream.foreachBatch(write_batch), checkpoint)


def typed_event_stream(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE, max_files: int = 1) -> DataFrame:
    """Conforming landed lines as a stream, ``max_files`` files per micro-batch."""
    return conform_events(raw_event_stream(spark, folder, max_files), "ts", zone, keep=["file_name", "line_no", "landed_at"])


def dedup_replay(spark: SparkSession, folder: str, root: str, target: str, checkpoint: str,
                 batch_lines: int = BATCH_LINES) -> None:
    """Deduplicate all landed lines of ``folder``, whatever order its Parquet files are in.

    The times of files say nothing about when their lines landed. So the lines
    are checked and written below the new folder ``root`` by ranges of landing
    time, and those of about ``batch_lines`` lines at a time move on into the
    streamed folder, as one micro-batch.
    """
    lines = event_lines(spark, folder)
    batches = max(1, math.ceil(lines.count() / batch_lines))
    checked = flag_events(lines, ["file_name", "line_no", "landed_at"])
    # The task of a range writes one file, and its number comes first in the file's name.
    by_landing(checked, 32 * batches).write.option("maxRecordsPerFile", 0).parquet(f"{root}/ranges")
    fs, path = _file_system(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path(f"{root}/ranges"))]
    names = sorted((n for n in names if n.startswith("part-")), key=lambda n: int(n.split("-")[1]))
    fs.mkdirs(path(f"{root}/landed"))
    step = math.ceil(len(names) / batches)
    for i in range(0, len(names), step):
        for name in names[i:i + step]:
            if not fs.rename(path(f"{root}/ranges/{name}"), path(f"{root}/landed/{name}")):
                raise OSError(f"could not move {root}/ranges/{name}")
        landed = spark.readStream.schema(checked.schema).option("maxFilesPerTrigger", step).parquet(f"{root}/landed")
        dedup(spark, landed.filter("conforms"), target, checkpoint)


def by_landing(lines: DataFrame, ranges: int) -> DataFrame:
    """``lines`` in about ``ranges`` partitions of equal size, in order of landing time.

    ``repartitionByRange`` would compute all columns of all lines twice, first to
    find the ranges. Here their bounds come from the landing times alone.
    """
    at = F.unix_micros("landed_at").cast("double")
    shares = [i / ranges for i in range(1, ranges)]
    bounds = lines.select(at.alias("at")).approxQuantile("at", shares, 1 / (8 * ranges)) or [0.0]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    numbered = Bucketizer(splits=splits, inputCol="_at", outputCol="_range", handleInvalid="keep").transform(lines.withColumn("_at", at))
    return numbered.withColumn("_range", F.col("_range").cast("int")).drop("_at").repartitionById(len(splits), "_range").drop("_range")


def dedup(spark: SparkSession, typed: DataFrame, target: str, checkpoint: str,
          horizon_minutes: int = HORIZON_MINUTES) -> None:
    """Drop a line whose previous copy (same six typed values) landed at most ``horizon_minutes`` earlier.

    Batches must come in landing order; one that starts before the end of the
    batch before it is refused. The folder ``target``_recent keeps, per batch,
    the last landing time of each event that landed within the horizon before
    the batch's end.
    """
    cols = ["file_name", "line_no", "landed_at", *EVENT_FIELDS]
    horizon = F.expr(f"INTERVAL {horizon_minutes} MINUTES")
    recent = f"{target}_recent"
    span = [F.min("landed_at"), F.max("landed_at"), F.max(F.unix_micros("landed_at"))]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*cols).persist()  # before its span is asked for: checking lines costs more than keeping them
        lines, (start, _, end) = fresh, fresh.agg(*span).first()
        if batch_id:
            before = batch.sparkSession.read.parquet(f"{recent}/batch={batch_id - 1}")
            _, last, known = before.agg(*span).first()
            if start and last and start < last:
                fresh.unpersist()
                raise ValueError(f"batch {batch_id} has a line landed at {start}, before the last batch's end at {last}")
            lines, end = fresh.unionByName(before, allowMissingColumns=True), known if end is None else end
        in_order = Window.partitionBy(*EVENT_FIELDS).orderBy("landed_at", "file_name", "line_no")
        marked = lines.withColumn("_previous", F.lag("landed_at").over(in_order))
        new = F.col("file_name").isNotNull()  # what is known from the batch before has no file name
        again = F.col("landed_at") <= F.col("_previous") + horizon
        publish(marked.filter(new & (F.col("_previous").isNull() | ~again)).select(*cols), target, batch_id)
        late = lines.filter(F.col("landed_at") + horizon >= F.timestamp_micros(F.lit(end).cast("bigint")))
        publish(late.groupBy(*EVENT_FIELDS).agg(F.max("landed_at").alias("landed_at")), recent, batch_id)
        fresh.unpersist()

    _run(typed.writeStream.foreachBatch(write_batch), checkpoint)


def hourly_counts(spark: SparkSession, deduped: DataFrame, target: str, late_log: str, checkpoint: str,
                  lateness_minutes: int = 60) -> None:
    """Hourly event counts per type; a line counts only if it landed before its hour's end plus lateness.

    Each micro-batch writes its partial counts and its number of late lines
    under the batch id; the final counts are the sum of the partials.
    """
    ws = utc_hour_start(F.col("event_time"))
    lines = deduped.select(ws.alias("window_start"), norm_type(F.col("event_type")).alias("event_type"),
                           "landed_at")
    on_time = F.col("landed_at") < F.col("window_start") + F.expr(f"INTERVAL {60 + lateness_minutes} MINUTES")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both outputs are sums of these few rows, so the lines are read once and not kept.
        hours = batch.groupBy("window_start", "event_type").agg(
            F.count(F.when(on_time, True)).alias("events"), F.count(F.when(~on_time, True)).alias("late_lines")).persist()
        publish(hours.filter(F.col("events") > 0).drop("late_lines"), target, batch_id)
        publish(hours.agg(F.coalesce(F.sum("late_lines"), F.lit(0)).alias("late_lines")), late_log, batch_id)
        hours.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return (spark.read.parquet(target).groupBy("window_start", "event_type")
            .agg(F.sum("events").cast("bigint").alias("events"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "event_type", "events"))


def session_windows(spark: SparkSession, deduped: DataFrame, target: str, checkpoint: str,
                    gap_minutes: int = 30, lateness_minutes: int = 60, output_mode: str = "append") -> None:
    """Per-shopper session windows with an inactivity gap, over lines landed within the lateness.

    Batches must come in landing order, as :func:`dedup` writes them. A window
    is closed once a line has landed a gap and the lateness after its last
    event, since no later line can join it. Each batch adds the windows that it
    closed to ``target`` and writes those still open to ``target``_open, which
    the next batch goes on from. ``append`` (for a continuous stream) leaves it
    at that; for a finite replay, ``complete`` also adds the windows still open
    at its end. :func:`read_session_windows` leaves them out once more lines came.
    """
    gap, lateness = (F.expr(f"INTERVAL {m} MINUTES") for m in (gap_minutes, lateness_minutes))
    lines = deduped.filter(F.col("user_id").isNotNull() & (F.col("landed_at") <= F.col("event_time") + lateness)) \
        .select("user_id", F.col("event_time").alias("first"), F.col("event_time").alias("last"), F.lit(1).cast("bigint").alias("events"), "landed_at")
    still_open = f"{target}_open"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(batch.sparkSession.read.parquet(f"{still_open}/batch={batch_id - 1}"))
        windows = _joined_windows(batch, gap_minutes).persist()
        end = windows.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        closed = F.coalesce(F.col("last") + gap + lateness <= F.timestamp_micros(F.lit(end).cast("bigint")), F.lit(False))
        publish(_as_windows(windows.filter(closed), gap), target, batch_id)
        publish(windows.filter(~closed), still_open, batch_id)
        windows.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)
    if output_mode == "complete":
        last = _last_batch(spark, still_open)
        publish(_as_windows(spark.read.parquet(f"{still_open}/batch={last}"), gap), target, -1 - last)


def _joined_windows(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Lines and open windows, both with their ``first`` and ``last`` event, joined where less than the gap parts them.

    What begins in the same stretch of one gap's length always belongs together.
    So it is summed up first, and only the sums are put in order.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    sums = [F.max("last").alias("last"), F.sum("events").alias("events"), F.max("landed_at").alias("landed_at")]
    stretch = F.floor(F.unix_micros("first") / F.lit(gap_minutes * 60_000_000))
    parts = parts.groupBy("user_id", stretch.alias("_stretch")).agg(F.min("first").alias("first"), *sums)
    in_order = Window.partitionBy("user_id").orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("first") >= before + gap), F.col("first"))
    return parts.withColumn("_begins", begins).withColumn("_start", F.max("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("user_id", F.col("_start").alias("first")).agg(*sums)


def _as_windows(windows: DataFrame, gap: Column) -> DataFrame:
    return windows.select("user_id", F.col("first").alias("window_start"), (F.col("last") + gap).alias("window_end"), "events")


def _last_batch(spark: SparkSession, folder: str) -> int:
    """The number of the latest batch published to ``folder``."""
    fs, path = _file_system(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(path(folder))]
    return max(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))


def read_session_windows(spark: SparkSession, target: str) -> DataFrame:
    """All closed windows, and those open at the end of a finite replay if no more lines came since."""
    replay_end = -1 - _last_batch(spark, target)
    return spark.read.parquet(target).filter((F.col("batch") >= 0) | (F.col("batch") == replay_end)).drop("batch")


def enrich(spark: SparkSession, typed: DataFrame, products: DataFrame, target: str, checkpoint: str) -> None:
    """Streamed lines with the current attributes of their product (NULL when unknown)."""
    p = products.select(F.col("product_id").alias("_pid"), "category_id", "category_code", "brand")
    out = typed.join(p, typed["product_id"] == p["_pid"], "left").drop("_pid")
    out = out.select("file_name", "line_no", *EVENT_FIELDS, "category_id", "category_code", "brand")
    _run(out.writeStream.format("parquet").option("path", target), checkpoint)


def revenue_by_brand(spark: SparkSession, deduped: DataFrame, products: DataFrame, target: str,
                     checkpoint: str) -> None:
    """Running purchases, revenue and distinct buyers per brand, rewritten after every micro-batch."""
    p = products.select(F.col("product_id").alias("_pid"), "brand")
    buys = deduped.filter(norm_type(F.col("event_type")) == "purchase")
    j = buys.join(p, buys["product_id"] == p["_pid"], "left")
    per_buyer = j.groupBy(norm_brand(F.col("brand")).alias("brand"), "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("brand").agg(
            F.sum("purchases").cast("bigint").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(29,2)").alias("revenue"),
            F.count("user_id").alias("buyers"))
         .write.mode("overwrite").parquet(target))

    _run(per_buyer.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def bot_alerts(spark: SparkSession, deduped: DataFrame, target: str, checkpoint: str,
               threshold: int = 10, lateness_minutes: int = 5) -> None:
    """Alerts per (shopper, UTC minute) whose counted events reach ``threshold``, written as minutes close.

    A line counts only if it landed before its minute's end plus the lateness,
    so a minute closes for good once a line has landed that late. Each batch
    writes its counts to ``target``_counts and how far minutes have closed to
    ``target``_closed, then the alerts of the minutes that it closed.
    """
    minute = utc_minute(F.col("event_time"))
    allowance = F.expr(f"INTERVAL {1 + lateness_minutes} MINUTES")
    counts, closed = f"{target}_counts", f"{target}_closed"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        on_time = batch.filter(F.col("user_id").isNotNull() & (F.col("landed_at") < F.col("window_start") + allowance))
        publish(on_time.groupBy("user_id", "window_start").agg(F.count(F.lit(1)).alias("events")), counts, batch_id)
        end = batch.agg(F.coalesce(F.max(F.unix_micros(F.col("landed_at") - allowance)), F.lit(NONE_CLOSED)).alias("closed_to"))
        if batch_id:
            before = session.read.parquet(f"{closed}/batch={batch_id - 1}")
            end = end.union(before).agg(F.max("closed_to").alias("closed_to"))
        publish(end, closed, batch_id)
        publish(_alerts(session, target, threshold, batch_id - 1, batch_id), target, batch_id)

    # A batch reads every column of its stream, so the stream has only those needed.
    lines = deduped.select("user_id", "landed_at", minute.alias("window_start"))
    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)


def _alerts(spark: SparkSession, target: str, threshold: int, after: int, to: int | None) -> DataFrame:
    """Alerts of the minutes closed after batch ``after`` and up to batch ``to`` (None: all that are left)."""
    def closed_to(batch_id: int):
        return F.timestamp_micros(F.lit(spark.read.parquet(f"{target}_closed/batch={batch_id}").first()[0]))
    minutes = spark.read.parquet(f"{target}_counts")
    if after >= 0:
        minutes = minutes.filter(F.col("window_start") > closed_to(after))
    if to is not None:
        minutes = minutes.filter(F.col("window_start") <= closed_to(to))
    return minutes.groupBy("user_id", "window_start").agg(F.sum("events").alias("events")) \
        .filter(F.col("events") >= threshold)


def close_bot_alerts(spark: SparkSession, target: str, threshold: int = 10) -> None:
    """At the end of a finite replay, write the alerts of the minutes still open."""
    last = spark.read.parquet(f"{target}_closed").agg(F.max("batch")).first()[0]
    publish(_alerts(spark, target, threshold, last, None), target, last + 1)


def catalogue(spark: SparkSession, folder: str, files: DataFrame, namespace: str, checkpoint: str) -> None:
    """Apply streamed catalogue lines to the product dimension of ``namespace``, each once.

    A landed file's lines may lie in several Parquet files and so come in several micro-batches.
    """
    pattern = f"{folder.rstrip('/')}/{CATALOG_LINES}*.parquet"
    lines = spark.readStream.schema(spark.read.parquet(pattern).schema).option("maxFilesPerTrigger", 1).parquet(pattern) \
        .withColumn("part", F.col("_metadata.file_path"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        apply_to_products(batch.sparkSession, batch, files, namespace)
        batch.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), checkpoint)
