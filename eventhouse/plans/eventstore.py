"""Clean events, stored once for all reports over a landing folder.

Reports start from distinct, typed events. Parsing and deduplicating the
landed text is most of a report's work, so the first report stores the clean
events below the shared checkpoint folder, and later ones read them until
files land or change. Files are cut and sorted by time: a report on some days
skips the others by the files' statistics, and a shopper or product with a
large share of all events spreads over all files.

Each write goes to a folder of its own, which counts only once Spark has
marked it complete. A stopped write is therefore never read, and jobs that
start together at worst store the same events twice. The folder
``clean_events`` may be deleted whenever no report runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.functions.rules import DEFAULT_ZONE
from eventhouse.operators.events import dedup_rows, typed_events
from eventhouse.schemas import EVENTS_TS
from eventhouse.session import checkpoint_root
from eventhouse.sources.landing import EVENT_LINES

LAYOUT = 1  # raise it whenever the rules for clean events change
BYTES_PER_FILE = 16 << 20  # of landed files; a task deduplicates and sorts one file's events in memory


def landed_state(spark: SparkSession, folder: str) -> tuple[str, int]:
    """A digest of the names, sizes and times of the event table's files, and their total size."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder.rstrip('/')}/{EVENT_LINES}.parquet")
    digest, count, size = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.count(F.lit(1)), F.sum("length")).first()
    return f"{(digest or 0) & (1 << 64) - 1:016x}_{count}", size or 0


def write_clean_events(spark: SparkSession, folder: str, path: str, size: int, zone: str = DEFAULT_ZONE) -> None:
    """Write the distinct typed events of a landing folder, whose event files have ``size`` bytes, in order of time."""
    # Equal rows have equal times, so the exchange that orders them also brings them together.
    files = max(spark.sparkContext.defaultParallelism, size // BYTES_PER_FILE + 1)
    events = dedup_rows(typed_events(spark, folder, zone).repartitionByRange(files, "event_time"))
    events.sortWithinPartitions("event_time").write.parquet(path)


def _complete(spark: SparkSession, home: str) -> list[str]:
    """The folders below ``home`` whose write has finished."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{home}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or ())


def stored_events(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The distinct conforming events of a landing folder at timestamp grain, stored first if they aren't yet."""
    state, size = landed_state(spark, folder)
    home = f"{checkpoint_root(spark)}/eventhouse/clean_events/{LAYOUT}_{zone.replace('/', '-').replace(':', '-')}_{state}"
    if not _complete(spark, home):
        write_clean_events(spark, folder, f"{home}/{uuid.uuid4().hex}", size, zone)
    return spark.read.schema(EVENTS_TS).parquet(_complete(spark, home)[0])
