"""The nightly run: load what is pending, then rank again exactly the days that the load changes.

Rankings are stored where the backfill jobs keep them, one folder per target day.  What is due
is noted before the load and ticked off after the results are stored, so a run that stops in
between is finished by the next one, even if that finds no more files to load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, new_work_dir
from trendmill.operators import trends
from trendmill.plans import ingest
from trendmill.plans.backfill import ONE_DAY_PREFIX, WINDOW_PREFIX, stored_rankings
from trendmill.sources import files, results
from trendmill.sources.store import FactTable
from trendmill.sources.tables import DataFolder, found_files

#: ``day`` is one that a load changes, ``last_day`` the table's last day before it.
NOTES = "run string, day int, last_day int, done boolean"


def affected_windows(changed: set[int], before: int | None, newest: int, window: int = DEFAULTS.window_days) -> list[int]:
    """Target days up to ``newest`` + 1 whose window holds a changed day, or that had no full window ``before``."""
    new_from = window if before is None else before + 2
    return [d for d in range(window, newest + 2) if d >= new_from or any(d - window <= c < d for c in changed)]


def _note(spark: SparkSession, path: str, rows: list[tuple[str, int | None, int | None, bool]]) -> None:
    spark.createDataFrame(rows, NOTES).coalesce(1).write.mode("append").parquet(path)


def _due(spark: SparkSession, path: str) -> list:
    """Notes of runs that weren't finished: a row per day of a pending file."""
    if not found_files(spark.read.schema(NOTES).parquet, path):
        return []
    notes = spark.read.schema(NOTES).parquet(path)
    return notes.join(notes.where("done").select("run"), "run", "left_anti").collect()


def _stored(spark: SparkSession, root: str, days: list[int], n: int, prefix: str) -> DataFrame:
    rows = results.read_results(spark, root, n, prefix).where(F.col("target_day").isin(days))
    return results.gather_series(rows, n, prefix).select("target_day", *trends.RESULT_COLUMNS)


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    log_dir: str | None = None,
    results_dir: str | None = None,
    window: int = DEFAULTS.window_days,
    k: int = DEFAULTS.top_k,
) -> DataFrame:
    """Load the pending dump files and replace every stored ranking that this changes or makes possible.

    A day's own ranking (``period`` 0) changes with its files, and so do the rankings of the
    ``window`` days after it (1).  Returns the replaced rankings; all others stay as stored.  With
    nothing pending, nothing changes and no row is returned.
    """
    t, work = DataFolder(spark, data_dir), new_work_dir(spark, "nightly")
    table_dir, log_dir = table_dir or f"{work}/pageviews", log_dir or f"{work}/loaded_files"
    results_dir = results_dir or f"{work}/results"
    notes = f"{results_dir}/refreshes"
    table, log = ingest.open_table(spark, t.pageviews, table_dir), ingest.open_log(t.loaded_files, log_dir)
    pending = files.pending_files(t.dump_files, t.file_overrides, log()).select("day").distinct().collect()
    if pending:
        before, run = _last_day(table), uuid.uuid4().hex
        _note(spark, notes, [(run, r.day, before, False) for r in pending])
        ingest.ingest_incremental(spark, data_dir, table_dir, log_dir)
    due = _due(spark, notes)
    newest = _last_day(table)
    if not due or newest is None:
        return spark.createDataFrame([], "period int, target_day int, rank int, projectcode string, page string, total_views bigint, score double, series array<bigint>")
    changed = {r.day for r in due}
    # of several unfinished runs, the first one knows where the stored rankings end
    before = None if any(r.last_day is None for r in due) else min(r.last_day for r in due)
    short, long = sorted(changed), affected_windows(changed, before, newest, window)
    first, last = (long[0], long[-1]) if long else (window, window - 1)
    results.write_results(trends.rank_days(table.read(), k, days=short), f"{results_dir}/24h", 24, ONE_DAY_PREFIX)
    windows = trends.rank_windows(table.read(), first, last, window, k, skip=sorted(set(range(first, last)) - set(long)))
    results.write_results(windows, f"{results_dir}/{window}d", window, WINDOW_PREFIX)
    _note(spark, notes, [(run, None, None, True) for run in sorted({r.run for r in due})])
    return stored_rankings(
        _stored(spark, f"{results_dir}/24h", short, 24, ONE_DAY_PREFIX), _stored(spark, f"{results_dir}/{window}d", long, window, WINDOW_PREFIX)
    )


def _last_day(table: FactTable) -> int | None:
    return table.read().agg(F.max("day")).first()[0]
