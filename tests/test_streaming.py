"""Streaming deduplication semantics on lines built here, and a restart of the ingest stream."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventhouse.streaming import pipeline as P
from eventhouse.streaming.jobs import catalog_stream_upsert_job, stream_dedup_watermark_job, stream_ingest_events_job

T0 = dt.datetime(2023, 1, 1, 10, 0, 0)


def test_dedup_drops_lines_within_horizon_of_the_previous_copy(spark, scratch):
    # Made-up typed lines: one event repeated 0, 8, 16 and 40 minutes after it first lands,
    # and a second event that differs only by a NULL session.
    base = (T0, "view", 1, Decimal("2.50"), Decimal(10), "s".ljust(36))
    other = (T0, "view", 1, Decimal("2.50"), Decimal(10), None)
    rows = []
    for i, minutes in enumerate([0, 8, 16, 40]):
        rows.append(("a.csv", i + 2, T0 + dt.timedelta(minutes=minutes), *base))
    rows.append(("a.csv", 10, T0 + dt.timedelta(minutes=1), *other))
    schema = ("file_name string, line_no long, landed_at timestamp, event_time timestamp, event_type string, "
              "product_id long, price decimal(19,2), user_id decimal(38,0), user_session string")
    src = os.path.join(scratch, "typed")
    spark.createDataFrame(rows, schema).write.parquet(src)
    P.dedup(spark, P.sink_stream(spark, src), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    kept = sorted(r.line_no for r in spark.read.parquet(os.path.join(scratch, "out")).collect())
    assert kept == [2, 5, 10]


LINE = ("file_name string, line_no long, landed_at timestamp, n_fields int, event_time string, event_type string, "
        "product_id string, price string, user_id string, user_session string")


def land(spark, folder, number, minutes):
    """A made-up landed file: one event seen again after each of ``minutes``, and one line that fails."""
    rows = [("a.csv", 100 * number + i, T0 + dt.timedelta(minutes=m), 6, "2023-01-01 10:00:00 UTC", "view", "1", "2.50", "10", "s")
            for i, m in enumerate(minutes)]
    rows.append(("a.csv", 100 * number + 99, rows[-1][2], 6, None, "view", "1", "2.50", "10", "s"))
    spark.createDataFrame(rows, LINE).coalesce(1).write.parquet(f"{folder}/shop_events.{number}.parquet")


def forget_last_commit(checkpoint):
    """Leave the checkpoint as a stop between a batch's write and its commit does."""
    last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def test_stopped_batches_are_neither_lost_nor_doubled(spark, scratch):
    def run():
        P.ingest(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/bad", f"{scratch}/ck1")
        typed = P.sink_stream(spark, f"{scratch}/events", spark.read.parquet(f"{scratch}/events").drop("batch"))
        typed.select("line_no").writeStream.format("parquet").option("path", f"{scratch}/later") \
            .option("checkpointLocation", f"{scratch}/ck2").trigger(availableNow=True).start().awaitTermination()
        P.dedup(spark, P.typed_event_stream(spark, f"{scratch}/in"), f"{scratch}/dedup", f"{scratch}/ck3")

    land(spark, f"{scratch}/in", 1, [0, 5])
    run()
    forget_last_commit(f"{scratch}/ck1")
    forget_last_commit(f"{scratch}/ck3")
    land(spark, f"{scratch}/in", 2, [14, 25])
    run()
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/later").collect()) == [100, 101, 200, 201]
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/bad").collect()) == [199, 299]
    # 14 follows 5 within ten minutes, across the batches; 25 comes eleven minutes later
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/dedup").collect()) == [100, 201]


def test_small_files_share_a_batch(spark, scratch):
    for number in (1, 2, 3):
        land(spark, f"{scratch}/in", number, [0, 5])
    P.ingest(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/bad", f"{scratch}/ck")
    assert len(glob.glob(f"{scratch}/events/batch=*")) == len(glob.glob(f"{scratch}/bad/batch=*")) == 1
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/bad").collect()) == [199, 299, 399]


def test_repeats_are_dropped_whatever_the_order_of_the_files(spark, scratch):
    # Made-up landed lines in three parts; the part that landed first was modified last.
    table = f"{scratch}/in/shop_events.parquet"
    for number, minutes in enumerate([[0, 5], [14, 25], [30, 50]]):
        land(spark, f"{scratch}/made", number, minutes)
        made, = glob.glob(f"{scratch}/made/shop_events.{number}.parquet/part-*")
        os.makedirs(table, exist_ok=True)
        shutil.copy(made, f"{table}/part-{number}.parquet")
        os.utime(f"{table}/part-{number}.parquet", (1_700_000_000 - number,) * 2)
    assert sorted(r.line_no for r in stream_dedup_watermark_job(spark, f"{scratch}/in").collect()) == [0, 101, 201]
    P.dedup_replay(spark, f"{scratch}/in", f"{scratch}/replay", f"{scratch}/out", f"{scratch}/ck", batch_lines=3)
    assert len(glob.glob(f"{scratch}/out/batch=*")) == 3
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 101, 201]
    with pytest.raises(StreamingQueryException, match="before the last batch's end"):
        P.dedup(spark, P.typed_event_stream(spark, f"{scratch}/in"), f"{scratch}/out2", f"{scratch}/ck2")


def test_dedup_checks_each_line_once(spark, scratch):
    checked = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def check(line_no):
        checked.add(1)
        return line_no is not None

    for number, minutes in enumerate([[0, 5], [14, 25], [30, 50]]):
        land(spark, f"{scratch}/in", number, minutes)
        P.dedup(spark, P.typed_event_stream(spark, f"{scratch}/in").filter(check("line_no")), f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 101, 201]
    assert checked.value == 6


def test_a_replayed_batch_is_spread_over_many_files(spark, scratch):
    land(spark, f"{scratch}/made", 1, range(0, 400, 20))
    spark.read.parquet(f"{scratch}/made/shop_events.1.parquet").write.parquet(f"{scratch}/in/shop_events.parquet")
    P.dedup_replay(spark, f"{scratch}/in", f"{scratch}/replay", f"{scratch}/out", f"{scratch}/ck")
    assert len(glob.glob(f"{scratch}/out/batch=*")) == 1 and len(glob.glob(f"{scratch}/replay/landed/*.parquet")) > 8
    assert spark.read.parquet(f"{scratch}/out").count() == 20


def test_lines_are_computed_once_to_order_them_by_landing(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def number(i):
        made.add(1)
        return i

    # Made-up lines, landed one second apart in mixed order.
    lines = spark.range(1000).select(F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 7 % 1000).alias("landed_at"), number("id").alias("n"))
    P.by_landing(lines, 10).write.parquet(f"{scratch}/ranges")
    assert made.value == 1000
    files = spark.read.parquet(f"{scratch}/ranges").groupBy(F.input_file_name().alias("f")) \
        .agg(F.min("landed_at").alias("low"), F.max("landed_at").alias("high"), F.count("n").alias("n")).collect()
    files.sort(key=lambda r: r.f.rsplit("/part-", 1)[1])
    assert len(files) == 10 and sum(r.n for r in files) == 1000 and max(r.n for r in files) < 150
    assert all(a.high < b.low for a, b in zip(files, files[1:]))


def test_alerts_are_written_as_minutes_close(spark, scratch):
    schema = "user_id decimal(38,0), event_time timestamp, landed_at timestamp"
    # Made-up lines of one shopper: three in a minute, then one much later.
    for number, seconds in enumerate([[0, 10, 20], [3600]]):
        times = [T0 + dt.timedelta(seconds=s) for s in seconds]
        spark.createDataFrame([(Decimal(1), t, t) for t in times], schema).write.mode("append").parquet(f"{scratch}/lines")
        P.bot_alerts(spark, P.sink_stream(spark, f"{scratch}/lines"), f"{scratch}/alerts", f"{scratch}/ck", threshold=3)
        assert spark.read.parquet(f"{scratch}/alerts").count() == number
    P.close_bot_alerts(spark, f"{scratch}/alerts", threshold=1)
    got = sorted((r.window_start, r.events) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    assert got == [(T0, 3), (T0 + dt.timedelta(hours=1), 1)]


def test_ingest_restart_keeps_every_line_once(spark, sf_small):
    df = stream_ingest_events_job(spark, sf_small)
    keys = [(r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect()]
    assert len(keys) == len(set(keys)) > 0


def test_ingest_quarantine_equals_batch_quarantine(spark, sf_small, scratch):
    from compare import close_enough, diff, duck, duck_rows, spark_rows
    from eventhouse.plans.reference_sql import QUARANTINE_BAD_LINES

    P.ingest(spark, sf_small, f"{scratch}/events", f"{scratch}/quarantine", f"{scratch}/ck")
    got = spark_rows(spark.read.parquet(f"{scratch}/quarantine").drop("batch"))
    want = duck_rows(duck(sf_small), QUARANTINE_BAD_LINES)
    assert close_enough(got, want), diff(got, want)


def test_lines_a_full_gap_apart_are_two_sessions(spark, scratch):
    # Made-up lines of one shopper: 29 minutes apart, then exactly 30.
    times = [T0, T0 + dt.timedelta(minutes=29), T0 + dt.timedelta(minutes=59)]
    spark.createDataFrame([(Decimal(1), t, t) for t in times], "user_id decimal(38,0), event_time timestamp, landed_at timestamp") \
        .write.parquet(f"{scratch}/lines")
    P.session_windows(spark, P.sink_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/ck", output_mode="complete")
    got = sorted((r.window_start, r.window_end, r.events) for r in spark.read.parquet(f"{scratch}/out").collect())
    half = dt.timedelta(minutes=30)
    assert got == [(times[0], times[1] + half, 2), (times[2], times[2] + half, 1)]


def test_only_open_session_windows_are_kept_for_the_next_batch(spark, scratch):
    # Made-up lines of one shopper: two close together and one three hours later, which a later line joins.
    half = dt.timedelta(minutes=30)
    at = [T0, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=3, minutes=20)]
    first, second = (at[0], at[1] + half, 2), (at[2], at[2] + half, 1)
    for times, want in ((at[:3], [first, second]), (at[3:], [first, (at[2], at[3] + half, 2)])):
        spark.createDataFrame([(Decimal(1), t, t) for t in times], "user_id decimal(38,0), event_time timestamp, landed_at timestamp") \
            .write.mode("append").parquet(f"{scratch}/lines")
        P.session_windows(spark, P.sink_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/ck", output_mode="complete")
        got = P.read_session_windows(spark, f"{scratch}/out").collect()
        assert sorted((r.window_start, r.window_end, r.events) for r in got) == want
    assert not os.path.exists(f"{scratch}/ck/state")
    assert [r.events for r in spark.read.parquet(f"{scratch}/out_open/batch=1").collect()] == [2]


def test_hourly_counts_keep_no_lines(spark, scratch, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.count()) or persist(self, *level))
    # Made-up lines of one hour: nine in time and one that landed two hours after it began.
    rows = [("view", T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m if m else 120)) for m in range(10)]
    spark.createDataFrame(rows, "event_type string, event_time timestamp, landed_at timestamp").write.parquet(f"{scratch}/lines")
    P.hourly_counts(spark, P.sink_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/late", f"{scratch}/ck")
    assert [(r.window_start, r.events) for r in P.read_hourly_counts(spark, f"{scratch}/out").collect()] == [(T0, 9)]
    assert [r.late_lines for r in spark.read.parquet(f"{scratch}/late").collect()] == [1]
    assert all(n <= 1 for n in kept)


def test_bot_alerts_read_only_their_columns(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def session(user):
        read.add(1)
        return str(user)

    # Made-up lines of one shopper in one minute.
    spark.createDataFrame([(Decimal(1), T0, T0)] * 3, "user_id decimal(38,0), event_time timestamp, landed_at timestamp").write.parquet(f"{scratch}/lines")
    lines = P.sink_stream(spark, f"{scratch}/lines").withColumn("user_session", session("user_id"))
    P.bot_alerts(spark, lines, f"{scratch}/alerts", f"{scratch}/ck", threshold=3)
    P.close_bot_alerts(spark, f"{scratch}/alerts", threshold=3)
    assert [(r.window_start, r.events) for r in spark.read.parquet(f"{scratch}/alerts").collect()] == [(T0, 3)]
    assert read.value == 0


def test_catalogue_file_in_two_parts_is_applied_whole(spark, scratch):
    # Made-up catalogue lines: one landed file over two Parquet parts, and an older file in the second part.
    lines = [("new.csv", 2, "1", "10", "a", "x"), ("new.csv", 3, "2", "10", "a", "x"),
             ("new.csv", 4, "2", "10", "b", "y"), ("new.csv", 5, "3", None, None, None), ("old.csv", 2, "1", "9", "z", "z")]
    schema = "file_name string, line_no long, product_id string, category_id string, category_code string, brand string"
    for part in (lines[:2], lines[2:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/product_catalog.parquet")
    spark.createDataFrame([("new.csv", "items", T0), ("old.csv", "items", T0 - dt.timedelta(days=1))],
                          "file_name string, folder string, landed_at timestamp").write.parquet(f"{scratch}/landed_files.parquet")
    before = {d.name for d in spark.catalog.listDatabases()}
    got = sorted((r.product_id, r.source_file, r.source_line) for r in catalog_stream_upsert_job(spark, scratch).collect())
    assert got == [(1, "new.csv", 2), (2, "new.csv", 4), (3, "new.csv", 5)]
    namespace, = {d.name for d in spark.catalog.listDatabases()} - before
    assert sorted(r.file_name for r in spark.table(f"{namespace}.products_files").collect()) == ["new.csv", "old.csv"]
