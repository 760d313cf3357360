"""Session settings, shared scratch space and catalog namespaces.

Jobs that write keep their staging data under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never on a machine-local path. The folder is
read from the session; :func:`local_session` sets one only when it is unset.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")

# Settings that suit this workload: AQE re-plans joins and sizes shuffle
# partitions at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # remove checkpoint files once the checkpointed data is no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(master: str = "local[*]", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8, app: str = "eventhouse") -> SparkSession:
    """A local session for development and tests, with a checkpoint folder if unset."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder the session names.

    When the session names none, a folder below the catalog's warehouse
    location (shared storage on a cluster) is set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and required:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_eventhouse_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/") if root else None


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new, unique folder path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventhouse/{kind}/{uuid.uuid4().hex}"


def check_name(name: str) -> str:
    """Validate a table or namespace name: lower-case letters, digits and underscores."""
    if not _NAME.match(name or ""):
        raise ValueError(f"invalid table or namespace name {name!r}")
    return name


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the namespace (a catalog database) if it is absent."""
    check_name(namespace)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")
    return namespace


def fresh_namespace(spark: SparkSession, prefix: str = "wh") -> str:
    """A new, empty namespace whose tables live below the checkpoint folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    return ensure_namespace(spark, name, f"{checkpoint_root(spark)}/eventhouse/namespaces/{name}.db")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"`{namespace}`.`{table}`")


def qualified(namespace: str, table: str) -> str:
    return f"`{check_name(namespace)}`.`{check_name(table)}`"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself (staging data), through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def move_new_files(spark: SparkSession, source: str, target: str, name: Callable[[str], str]) -> None:
    """Move the Parquet files below a folder this job wrote into ``target``, each as ``name`` of its path, unless that is there."""
    jvm = spark.sparkContext._jvm
    into = jvm.org.apache.hadoop.fs.Path(target)
    fs = into.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listFiles(jvm.org.apache.hadoop.fs.Path(source), True)
    while found.hasNext():
        path = found.next().getPath()
        if not path.getName().endswith(".parquet"):
            continue
        new = jvm.org.apache.hadoop.fs.Path(into, name(path.toString()))
        if not fs.exists(new) and not fs.rename(path, new):
            raise RuntimeError(f"could not move {path.toString()} to {new.toString()}")


def stage(df: DataFrame, spark: SparkSession, kind: str, partition_by: list[str] | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a new shared folder and read it back, cutting its lineage.

    Returns the re-read DataFrame and the folder, which the caller removes when done.
    """
    path = scratch_path(spark, kind)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path), path
