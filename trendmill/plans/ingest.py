"""Load jobs: parse dump lines, clean them and merge them into the fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, new_work_dir
from trendmill.functions import dates
from trendmill.operators import audit, loading
from trendmill.sources import dumps, files
from trendmill.sources.changes import ChangedTable
from trendmill.sources.store import FACT_COLUMNS, FactTable, collapse_keys, in_hours
from trendmill.sources.tables import DataFolder, conform, found_files


def read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid dump line as typed fields, before any threshold."""
    return dumps.read_dumps(DataFolder(spark, data_dir).dump_lines)


def read_dumps_with_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid dump lines with byte counts; decimal views are truncated."""
    return dumps.read_dumps_with_bytes(DataFolder(spark, data_dir).dump_lines)


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines that do not parse, unchanged, with their path."""
    return dumps.dump_rejects(DataFolder(spark, data_dir).dump_lines)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of every dump file, repeats within and across files kept."""
    t = DataFolder(spark, data_dir)
    return loading.clean_batches(t.dump_lines, t.file_overrides)


def views_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of dump lines per views band, before the load threshold."""
    t = DataFolder(spark, data_dir)
    return loading.views_histogram(t.dump_lines, t.file_overrides)


def bytes_per_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average bytes served per view of each project code."""
    return loading.bytes_per_view(DataFolder(spark, data_dir).dump_lines)


def parse_once(lines: DataFrame, overrides: DataFrame, threshold: int = DEFAULTS.threshold) -> tuple[DataFrame, DataFrame]:
    """Fact rows (keys may repeat) and rejects of the lines, both read from one stored parse."""
    spark = lines.sparkSession
    split = loading.split_lines(lines, overrides, threshold)
    folder = new_work_dir(spark, "parsed")
    split.write.partitionBy("valid").parquet(folder)
    parsed = spark.read.schema(split.schema).parquet(folder)
    return parsed.where("valid").select(*FACT_COLUMNS), parsed.where("NOT valid").select("path", "line")


def write_rejects(rejects: DataFrame, sources: DataFrame, rejects_dir: str) -> None:
    """Store the lines that do not parse, per file name.

    ``sources`` has the ``path`` of every file read.  Each file's rejects replace its earlier
    ones, also when it has none any more.
    """
    spark = rejects.sparkSession
    name = dates.file_name("path")
    bad = rejects.withColumn("file_name", name)
    stale = []
    if found_files(spark.read.parquet, rejects_dir):
        # only files that had rejects before and have none now come to the driver
        old = spark.read.parquet(rejects_dir).select(F.col("file_name").cast("string")).distinct()
        read = sources.select(name.alias("file_name")).distinct()
        stale = old.join(read, "file_name", "left_semi").join(bad.select("file_name"), "file_name", "left_anti").collect()
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(rejects_dir)
    for row in stale:
        nothing = bad.drop("file_name").limit(0)
        nothing.write.mode("overwrite").parquet(f"{rejects_dir}/file_name={quote(row.file_name, safe=' ()+,;@&$!~')}")


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    overrides: DataFrame,
    table_dir: str,
    rejects_dir: str | None,
    threshold: int = DEFAULTS.threshold,
    sources: DataFrame | None = None,
) -> list[int]:
    """Replace the hours that the files of ``lines`` cover in the table at ``table_dir``; keep rejects.

    Other hours stay.  ``sources`` may list the ``path`` of every file in ``lines``, where finding
    them in the lines would mean to read whole files again.  Returns the days of those hours.
    """
    sources = lines.select("path") if sources is None else sources
    rows, rejects = parse_once(lines, overrides, threshold)
    if rejects_dir is not None:
        write_rejects(rejects, loading.source_lines(sources, overrides), rejects_dir)
    return FactTable(spark, table_dir).replace_hours(rows, loading.file_days(sources, overrides))


def ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None, rejects_dir: str | None = None) -> DataFrame:
    """Load the dump lines of a data folder into a day-partitioned fact table.

    Returns the stored rows of the days loaded.  Loading the same lines again
    replaces their rows instead of adding to them.
    """
    t = DataFolder(spark, data_dir)
    work = new_work_dir(spark, "ingest")
    table_dir = table_dir or f"{work}/pageviews"
    rejects_dir = rejects_dir or f"{work}/rejects"
    days = load_lines(spark, t.dump_lines, t.file_overrides, table_dir, rejects_dir)
    return FactTable(spark, table_dir).read().where(F.col("day").isin(days))


def ingest_files(
    spark: SparkSession,
    paths: list[str],
    table_dir: str,
    rejects_dir: str,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Load gzip dump files by path, reading each once.  A truncated or unreadable file fails the load."""
    lines = dumps.read_dump_files(spark, paths)
    if overrides is None:
        overrides = spark.createDataFrame([], "file_name string, replacement_path string, reason string")
    sources = spark.createDataFrame([(path,) for path in lines.inputFiles()], "path string")
    days = load_lines(spark, lines, overrides, table_dir, rejects_dir, sources=sources)
    return FactTable(spark, table_dir).read().where(F.col("day").isin(days))


def open_table(spark: SparkSession, pageviews: DataFrame, table_dir: str) -> ChangedTable:
    """The fact table at ``table_dir``, which starts as a copy of ``pageviews``."""
    table = ChangedTable(spark, table_dir)
    if not table.exists():
        table.replace(collapse_keys(pageviews))
    return table


def upsert_pageviews(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the newly loaded dump rows into the stored fact table by key.

    The stored table is first copied into a day-partitioned table (unless
    ``table_dir`` already holds one); the merge then rewrites only the days the
    new rows touch.  Returns the whole merged table.
    """
    t = DataFolder(spark, data_dir)
    work = new_work_dir(spark, "upsert")
    table = open_table(spark, t.pageviews, table_dir or f"{work}/pageviews")
    table.merge(loading.ingest_rows(t.dump_lines, t.file_overrides))
    return table.read()


def append_pageviews(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the dump rows of hours that the fact table doesn't have yet, without a merge.

    The table starts as a copy of the data folder's, repeated rows included, unless ``table_dir``
    already holds one.  No stored file is touched.  An hour with any stored row gets none, so a
    second run adds nothing; reloads of such hours are for :func:`upsert_pageviews`.  Returns the whole table.
    """
    t = DataFolder(spark, data_dir)
    table = FactTable(spark, table_dir or f"{new_work_dir(spark, 'append')}/pageviews")
    if not table.exists():
        table.replace(t.pageviews)
    hours = {(r.day, r.hour) for r in loading.file_days(t.dump_lines, t.file_overrides).select("day", "hour").distinct().collect()}
    new = hours - table.stored_hours(sorted({day for day, _ in hours}))
    if new:
        table.append(in_hours(loading.ingest_rows(t.dump_lines, t.file_overrides), new))
    return table.read()


def compact_pageviews(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rewrite the fact table without repeated keys, partitioned by day, in one write."""
    t = DataFolder(spark, data_dir)
    table = FactTable(spark, table_dir or f"{new_work_dir(spark, 'compact')}/pageviews")
    table.replace(collapse_keys(t.pageviews))
    return table.read()


def open_log(loaded: DataFrame, log_dir: str) -> Callable[[], DataFrame]:
    """Read the load log at ``log_dir``, which starts as a copy of ``loaded``; call again for its present state."""
    spark = loaded.sparkSession
    if not found_files(spark.read.schema("file_name string").parquet, log_dir):
        loaded.write.mode("overwrite").parquet(log_dir)
    return lambda: conform(spark.read.parquet(log_dir), "loaded_files")


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    log_dir: str | None = None,
    batch_files: int = DEFAULTS.batch_files,
) -> DataFrame:
    """Resume loading: load the pending dump files in batches, recording each batch.

    The table and load log start as copies of the data folder's when the given
    folders are empty.  Each batch stores its files' rows, then appends the
    file names to the log, so a stopped run resumes with the unrecorded files
    and a run with nothing pending changes nothing.  Hours that are new to the
    table are appended.  Reloaded ones are kept as changes, so no batch rewrites
    a stored day, and all of them are merged into the table at the end.
    Returns the whole table.
    """
    t = DataFolder(spark, data_dir)
    work = new_work_dir(spark, "incremental")
    table = open_table(spark, t.pageviews, table_dir or f"{work}/pageviews")
    log_dir = log_dir or f"{work}/loaded_files"
    rejects_dir = f"{log_dir.rstrip('/')}_rejects"
    log = open_log(t.loaded_files, log_dir)
    pending = files.pending_files(t.dump_files, t.file_overrides, log())
    todo = pending.select("file_name", "day", "hour").orderBy("day", "hour", "file_name").collect()
    if not todo:
        table.compact()  # changes of a run that was stopped
        return table.read()
    # a pending file's lines stand under its replacement's path, or under every path listed for it
    sources = files.override_sources(t.dump_files, t.file_overrides).join(pending.select("file_name"), "file_name", "left_semi")
    lines = t.dump_lines.join(sources.select(F.col("source_path").alias("path")).distinct(), "path", "left_semi")
    loaded, rejects = parse_once(lines, t.file_overrides)
    write_rejects(rejects, loading.source_lines(lines.select("path"), t.file_overrides), rejects_dir)
    # all rows are made together, so a key in several files keeps its largest views whatever the batches
    fresh = FactTable(spark, f"{work}/fresh")
    fresh.replace(collapse_keys(loaded))
    next_batch = generation = (log().agg(F.max("batch_id")).first()[0] or 0) + 1
    stored, complete = table.stored_hours(sorted({r.day for r in todo})), set()
    for start in range(0, len(todo), batch_files):
        batch = todo[start : start + batch_files]
        hours = {(r.day, r.hour) for r in batch} - complete
        if hours - stored:
            table.append(in_hours(fresh.read(), hours - stored))
        if reloaded := hours & stored:
            table.change(in_hours(fresh.read(), reloaded), next_batch, generation)
        complete |= hours  # also with the rows of other files for the same hour
        stamp = datetime.now().replace(microsecond=0)
        entries = spark.createDataFrame(
            [(r.file_name, next_batch, stamp) for r in batch],
            "file_name string, batch_id bigint, loaded_at timestamp_ntz",
        )
        entries.write.mode("append").parquet(log_dir)
        next_batch += 1
    table.compact()
    return table.read()


def stale_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trend results to recompute after reloading the dump files."""
    t = DataFolder(spark, data_dir)
    return audit.stale_results(loading.file_days(t.dump_lines, t.file_overrides), t.loaded_files)


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus newly loaded rows of every reloaded hour."""
    t = DataFolder(spark, data_dir)
    return audit.reload_diff(t.pageviews, loading.ingest_rows(t.dump_lines, t.file_overrides))
