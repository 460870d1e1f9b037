"""Session construction and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_REMOVE_EXCHANGES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "fundingspark",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    UTC session time zone (partition dates and minute truncation are UTC),
    adaptive execution with partition coalescing and skew-join splitting,
    Arrow transfer for pandas-backed steps, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("SPARK_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh scratch
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs "
                "that write tables or checkpoints"
            )
        root = tempfile.mkdtemp(prefix="fundingspark-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, folder: str | None = None):
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    Cuts the lineage of an intermediate that several later steps read, so it
    is computed once; the table lives in the cluster's checkpoint folder and
    so survives the loss of an executor.  A caller that removes its intermediates
    gives a new ``folder`` of its own to hold them.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_parts(parts: Iterable[DataFrame], name: str, folder: str) -> DataFrame:
    """Write several parts of one table after one another and read them back as a whole.

    Inside ``exchanges_removed`` the disk holds the exchanged rows of one part at a time.
    """
    for part in parts:
        part.write.mode("append").parquet(f"{folder}/{name}")
    return part.sparkSession.read.schema(part.schema).parquet(f"{folder}/{name}")


@contextmanager
def exchanges_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the rows that a query exchanged when it ends, not when the driver frees memory.

    For steps that write their results; a DataFrame made here must not be run twice.
    """
    before = spark.conf.get(_REMOVE_EXCHANGES, "false")
    spark.conf.set(_REMOVE_EXCHANGES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_EXCHANGES, before)
