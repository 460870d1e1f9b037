"""The stored funding history: day-partitioned Parquet under a log of versions.

Layout under a store root::

    <root>/data/batch=<id>/year=YYYY/month=MM/day=DD/part-*.zstd.parquet
    <root>/_versions/<number>        the day folders that are live as of a version

Every write makes a batch folder of its own, which nobody sees until a new version names its day
folders.  A version is a whole list, created under the next number in one step that fails if another
writer was faster; the loser applies its change to that writer's list and tries again.  So appends
and compactions may run at once, readers see each day before or after its rewrite, and a job that
stops before its version exists has changed nothing and can run again.

Rows loaded from payloads are stored with the ``tick_id`` they came from, which readers do not see:
a later load uses it to decide whether its row for the same natural key replaces the stored one.

Nothing is deleted here: readers may still be in folders that are no longer live, and those of
stopped jobs were never live.  The owner of a store may remove both when no reader needs them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fundingspark.functions.columns import utc_date, utc_partition_values
from fundingspark.schema import CANONICAL_COLUMNS, HISTORY_SCHEMA, NATURAL_KEY, PARTITION_COLUMNS

VERSIONS_DIR, DATA_DIR = "_versions", "data"
#: How the batch folders of appends and of compactions begin.
APPENDED, COMPACTED = "batch=a", "batch=c"
#: The payload a stored row came from; null for rows that no payload brought, which nothing replaces.
ORIGIN = "tick_id"
#: Lines of a version that say what a day of a derived table was made from, instead of naming a folder.
MADE_FROM = "from="
STORED_SCHEMA = StructType([*HISTORY_SCHEMA.fields, StructField(ORIGIN, LongType())])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under a folder, from file-system metadata only."""
    fs, p = _hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def _newest_version(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """The number of the newest version, 0 for a new store, and its live day folders."""
    fs, folder = _hadoop_path(spark, f"{root.rstrip('/')}/{VERSIONS_DIR}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(name) for name in names if name.isdigit()), default=0)
    if not number:
        return 0, []
    _, path = _hadoop_path(spark, f"{root.rstrip('/')}/{VERSIONS_DIR}/{number:012d}")
    stream = fs.open(path)
    try:
        return number, spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def live_folders(spark: SparkSession, root: str) -> list[str]:
    """The day folders that hold the stored rows now, relative to the store's data folder."""
    return [line for line in _newest_version(spark, root)[1] if not line.startswith(MADE_FROM)]


def current_data_path(spark: SparkSession, root: str) -> str:
    """The batch folder of the newest live write, or the empty data folder of a new store."""
    live = live_folders(spark, root)
    return "/".join([root.rstrip("/"), DATA_DIR, *(live[-1].split("/")[:1] if live else [])])


def _commit(spark: SparkSession, root: str, change: Callable[[list[str]], list[str]]) -> bool:
    """Make ``change`` of the live folders the next version, on top of whatever others commit first.

    Returns whether there was anything to change.
    """
    jvm = spark.sparkContext._jvm
    while True:
        number, live = _newest_version(spark, root)
        changed = change(live)
        if changed == live:
            return False
        versions = f"{root.rstrip('/')}/{VERSIONS_DIR}"
        fs, draft = _hadoop_path(spark, f"{versions}/_draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write("\n".join(changed).encode())
        stream.close()
        _, version = _hadoop_path(spark, f"{versions}/{number + 1:012d}")
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        keep_others = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(draft, version, keep_others)
            return True
        except Py4JJavaError:
            fs.delete(draft, False)
            if not fs.exists(version):
                raise


def _day_folders(spark: SparkSession, root: str, batch: str) -> list[str]:
    """The day folders of a batch folder, relative to the store's data folder."""
    fs, pattern = _hadoop_path(spark, f"{root.rstrip('/')}/{DATA_DIR}/{batch}/year=*/month=*/day=*")
    found = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted("/".join([batch, *str(path).split("/")[-3:]]) for path in found)


def with_partition_values(rows: DataFrame) -> DataFrame:
    """Canonical rows, with their origin if known, plus zero-padded UTC year, month and day folder values."""
    origin = [ORIGIN] if ORIGIN in rows.columns else []
    return rows.select(*CANONICAL_COLUMNS, *origin, *utc_partition_values("ts_utc"))


def write_days(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write canonical rows partitioned by UTC day as zstd Parquet.

    Rows are sorted by series and time inside each file so that row-group
    statistics let symbol and time filters skip data.
    """
    (
        with_partition_values(rows)
        .sortWithinPartitions(*PARTITION_COLUMNS, "exchange", "symbol_canonical", "ts_utc")
        .write.mode(mode)
        .partitionBy(*PARTITION_COLUMNS)
        .option("compression", "zstd")
        .parquet(path)
    )


def day_counts(rows: DataFrame) -> DataFrame:
    """Rows per UTC calendar date as int year, month, day and bigint rows."""
    d = utc_date("ts_utc")
    return rows.groupBy(
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")
    ).agg(F.count(F.lit(1)).alias("rows"))


def partitioned_append(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Append canonical rows to the store; return rows per day appended.

    ``rows`` should be deterministic (a table read or a checkpointed frame):
    the counts are computed from it, not from the store, so they describe
    this append only.  An empty input writes no files.
    """
    append_days(spark, rows.select(*CANONICAL_COLUMNS), root)
    return day_counts(rows)


def append_days(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Append rows; they become visible all at once."""
    batch = f"{APPENDED}{uuid.uuid4().hex[:16]}"
    write_days(rows, f"{root.rstrip('/')}/{DATA_DIR}/{batch}")
    _commit(spark, root, lambda live: live + _day_folders(spark, root, batch))


def replace_rows(spark: SparkSession, rows: DataFrame, replaced: DataFrame, root: str) -> None:
    """Append rows and take out those they replace, in one version.

    ``replaced`` holds the natural keys of the rows to take out.  Only folders that hold such a row
    are written again, usually that of one earlier load.  If a compaction replaces one of them
    meanwhile, the new folders are searched instead.
    """
    data, batch = f"{root.rstrip('/')}/{DATA_DIR}", f"{APPENDED}{uuid.uuid4().hex[:16]}"
    write_days(rows, f"{data}/{batch}")
    added, keys = _day_folders(spark, root, batch), replaced.select(*NATURAL_KEY).distinct()
    days = {folder.split("/", 1)[1] for folder in added}
    folder = F.regexp_extract("_metadata.file_path", r"(batch=[^/]+/year=[^/]+/month=[^/]+/day=[^/]+)/[^/]+$", 1)
    while True:
        same_days = [f for f in live_folders(spark, root) if f.split("/", 1)[1] in days]
        stored = _open_folders(spark, root, same_days).select(*NATURAL_KEY, folder.alias("folder"))
        old = {r.folder for r in stored.join(keys, NATURAL_KEY, "left_semi").select("folder").distinct().collect()}
        rest = f"{APPENDED}{uuid.uuid4().hex[:16]}"
        kept = _read_folders(spark, root, sorted(old), STORED_SCHEMA).join(keys, NATURAL_KEY, "left_anti")
        write_days(kept, f"{data}/{rest}")
        new = added + _day_folders(spark, root, rest)
        if _commit(spark, root, lambda live: [f for f in live if f not in old] + new if old <= set(live) else live):
            return


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with a fixed schema, including int year, month, day.

    A missing or empty store gives zero rows with the same schema.
    """
    return _read_folders(spark, root, live_folders(spark, root))


def read_origins(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with the payload that each row came from."""
    return _read_folders(spark, root, live_folders(spark, root), STORED_SCHEMA)


def _read_folders(spark: SparkSession, root: str, folders: list[str], schema: StructType = HISTORY_SCHEMA) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return _open_folders(spark, root, folders, schema).select(*schema.names)


def _open_folders(spark: SparkSession, root: str, folders: list[str], schema: StructType = HISTORY_SCHEMA) -> DataFrame:
    data = f"{root.rstrip('/')}/{DATA_DIR}"
    return spark.read.schema(schema).option("basePath", data).parquet(*(f"{data}/{folder}" for folder in folders))


@dataclass(frozen=True)
class Rewrite:
    """Days written anew but not yet live: for each day the folders read and those that replace them."""

    path: str
    days: dict[str, tuple[frozenset[str], list[str]]]


def rewrite_days(
    spark: SparkSession, root: str, target_file_bytes: int = 256 * 1024 * 1024, most_file_rows: int = 2_000_000
) -> Rewrite:
    """Write the days that need it into few large files without exact repeated rows.

    A day that lies wholly in one earlier compaction keeps its files.  Distinct rows over all twelve
    columns (NaN equals NaN, null equals null) are range-partitioned by day, series and time, so each
    task writes one contiguous slice of one day.  The task count follows the stored size, and also the
    stored rows: a task sorts its slice in memory, where rows take the same space however well they
    compress.  Two million rows take about 0.5 GB there.
    """
    by_day: dict[str, list[str]] = {}
    for folder in live_folders(spark, root):
        by_day.setdefault(folder.split("/", 1)[1], []).append(folder)
    by_day = {day: own for day, own in by_day.items() if len(own) > 1 or not own[0].startswith(COMPACTED)}
    data, batch = f"{root.rstrip('/')}/{DATA_DIR}", f"{COMPACTED}{uuid.uuid4().hex[:16]}"
    if not by_day:
        return Rewrite(f"{data}/{batch}", {})
    folders = [folder for own in by_day.values() for folder in own]
    size = sum(stored_bytes(spark, f"{data}/{folder}") for folder in folders)
    rows = _open_folders(spark, root, folders).count()
    stored = _read_folders(spark, root, folders, STORED_SCHEMA).groupBy(*CANONICAL_COLUMNS)
    lasting = F.count(ORIGIN) < F.count(F.lit(1))
    (
        with_partition_values(stored.agg(F.when(~lasting, F.min(ORIGIN)).alias(ORIGIN)))
        .repartitionByRange(
            max(1, math.ceil(size / target_file_bytes), math.ceil(rows / most_file_rows)),
            *PARTITION_COLUMNS, "exchange", "symbol_canonical", "ts_utc",
        )
        .sortWithinPartitions(*PARTITION_COLUMNS, "exchange", "symbol_canonical", "ts_utc")
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("compression", "zstd")
        .parquet(f"{data}/{batch}")
    )
    written = {folder.split("/", 1)[1]: [folder] for folder in _day_folders(spark, root, batch)}
    return Rewrite(f"{data}/{batch}", {day: (frozenset(own), written.get(day, [])) for day, own in by_day.items()})


def publish_version(spark: SparkSession, root: str, rewrite: Rewrite) -> None:
    """Put rewritten days in place of the folders they were made from.

    Folders appended meanwhile stay live beside them.  A day that another compaction has replaced
    first is left as that one wrote it.
    """

    def replaced(live: list[str]) -> list[str]:
        for read, written in rewrite.days.values():
            if read <= set(live):
                live = [folder for folder in live if folder not in read] + written
        return live

    _commit(spark, root, replaced)


def compact_history(
    spark: SparkSession, root: str, target_file_bytes: int = 256 * 1024 * 1024, most_file_rows: int = 2_000_000
) -> str:
    """Rewrite the days that need it and publish them; returns the folder of the new files.

    The store may stay in use.  Copies of a row that were appended during the rewrite stay until the
    next compaction.
    """
    rewrite = rewrite_days(spark, root, target_file_bytes, most_file_rows)
    publish_version(spark, root, rewrite)
    return rewrite.path


@dataclass(frozen=True)
class DayChanges:
    """Days of a store that a derived table has not seen in their present form.

    ``folders`` has the store's folders of each such day, none for a day that is gone, and ``marks``
    the lines that record them.
    """

    folders: dict[str, list[str]]
    marks: dict[str, str]


def unseen_changes(spark: SparkSession, root: str, derived_root: str) -> DayChanges:
    """Compare the folders of each stored day with those that a derived table was made from.

    Only the two version files are read, no data.
    """
    by_day: dict[str, list[str]] = {}
    for folder in sorted(live_folders(spark, root)):
        by_day.setdefault(folder.split("/", 1)[1], []).append(folder)
    marks = {day: f"{MADE_FROM}{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(own)).hex}/{day}" for day, own in by_day.items()}
    seen = {line.split("/", 1)[1]: line for line in _newest_version(spark, derived_root)[1] if line.startswith(MADE_FROM)}
    changed = [day for day in sorted({*marks, *seen}) if marks.get(day) != seen.get(day)]
    return DayChanges({day: by_day.get(day, []) for day in changed}, {day: marks[day] for day in changed if day in marks})


def read_days(spark: SparkSession, root: str, folders: list[str], schema: StructType = STORED_SCHEMA) -> DataFrame:
    """The rows in some day folders of a store or derived table."""
    return _read_folders(spark, root, folders, schema)


def publish_days(spark: SparkSession, derived_root: str, changes: DayChanges, batch: str, written: set[str]) -> None:
    """Record the changes as seen, and put a batch folder in place of the days ``written``, all at once.

    A refresh that stops earlier has changed nothing.  If two run at once, the later one's days stay
    with its own marks, so that the next refresh sees whether they are out of date.
    """
    new = _day_folders(spark, derived_root, batch) if written else []

    def replaced(live: list[str]) -> list[str]:
        def stays(line: str) -> bool:
            day = line.split("/", 1)[1]
            return day not in (changes.folders if line.startswith(MADE_FROM) else written)

        return [line for line in live if stays(line)] + new + list(changes.marks.values())

    _commit(spark, derived_root, replaced)
