"""Backfill jobs: rankings of every target day in one job, stored as CSV, and
the history reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, new_work_dir
from trendmill.operators import trends, winners
from trendmill.sources import results
from trendmill.sources.tables import read_table

ONE_DAY_PREFIX = "h"
WINDOW_PREFIX = "d"


def _pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pageviews")


def _loaded_days(pageviews: DataFrame) -> list[int]:
    """Days with at least one row: a calendar-bounded list."""
    return sorted(r.day for r in pageviews.select("day").distinct().collect())


def backfill_24h_rankings(
    spark: SparkSession, pageviews: DataFrame, root: str, refresh: bool = False, k: int = DEFAULTS.top_k
) -> DataFrame:
    """Rank every loaded day without a stored result (all days if ``refresh``)
    and store each day's result under ``root``; returns every stored day."""
    done = [] if refresh else results.stored_days(spark, root)
    todo = [d for d in _loaded_days(pageviews) if d not in set(done)]
    if todo:
        ranking = trends.rank_days(pageviews, k, days=todo)
        results.write_results(ranking, root, 24, ONE_DAY_PREFIX)
    return results.gather_series(results.read_results(spark, root, 24, ONE_DAY_PREFIX), 24, ONE_DAY_PREFIX)


def backfill_24h(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, refresh: bool = False, k: int = DEFAULTS.top_k
) -> DataFrame:
    """One-day top ten of every loaded day, in one job; days already stored are skipped."""
    root = out_dir or f"{new_work_dir(spark, 'backfill')}/24h"
    out = backfill_24h_rankings(spark, _pageviews(spark, data_dir), root, refresh, k)
    return out.select("target_day", *trends.RESULT_COLUMNS)


def backfill_30d(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
    window: int = DEFAULTS.window_days,
    k: int = DEFAULTS.top_k,
) -> DataFrame:
    """Window top ten of every target day ``window .. last day + 1``, in one job.

    Target days with a stored result are skipped unless ``refresh``.
    """
    pageviews = _pageviews(spark, data_dir)
    root = out_dir or f"{new_work_dir(spark, 'backfill')}/{window}d"
    last = pageviews.agg(F.max("day")).first()[0]
    targets = range(window, last + 2 if last is not None else window)
    done = set() if refresh else set(results.stored_days(spark, root))
    todo = [d for d in targets if d not in done]
    if todo:  # only the pending days' windows are read
        ranking = trends.rank_windows(pageviews, todo[0], todo[-1], window, k, skip=sorted(set(range(todo[0], todo[-1])) - set(todo)))
        results.write_results(ranking, root, window, WINDOW_PREFIX)
    elif not done:
        return spark.createDataFrame([], "target_day int, rank int, projectcode string, page string, total_views bigint, score double, series array<bigint>")
    stored = results.read_results(spark, root, window, WINDOW_PREFIX)
    return results.gather_series(stored, window, WINDOW_PREFIX).select("target_day", *trends.RESULT_COLUMNS)


def stored_rankings(days: DataFrame, windows: DataFrame) -> DataFrame:
    """One-day (``period`` 0) and trailing-window (1) rankings in one table."""
    both = days.withColumn("period", F.lit(0)).unionByName(windows.withColumn("period", F.lit(1)))
    return both.select("period", "target_day", *trends.RESULT_COLUMNS)


def write_trend_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every day's one-day ranking as CSV (``h00..h23`` columns) and read it back."""
    root = out_dir or f"{new_work_dir(spark, 'results')}/24h"
    backfill_24h_rankings(spark, _pageviews(spark, data_dir), root, refresh=True)
    cols = ["target_day", "rank", "projectcode", "page", "total_views", "score"] + results.bucket_names(ONE_DAY_PREFIX, 24)
    return results.read_results(spark, root, 24, ONE_DAY_PREFIX).select(*cols)


def read_trend_csv(spark: SparkSession, data_dir: str, day: int = 78, out_dir: str | None = None) -> DataFrame:
    """Read back the stored one-day ranking of ``day``, building the store first if empty."""
    root = out_dir or f"{new_work_dir(spark, 'results')}/24h"
    backfill_24h_rankings(spark, _pageviews(spark, data_dir), root)
    cols = ["rank", "projectcode", "page", "total_views", "score"] + results.bucket_names(ONE_DAY_PREFIX, 24)
    stored = results.read_results(spark, root, 24, ONE_DAY_PREFIX)
    return stored.where(F.col("target_day") == day).select(*cols)


def rank_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day-over-day movement of pages in the daily one-day top ten."""
    return trends.rank_changes(backfill_24h(spark, data_dir, out_dir))


def trend_persistence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How long pages stay in the daily one-day top ten."""
    return trends.trend_persistence(backfill_24h(spark, data_dir, out_dir))


def trend_companions(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The pages that rose with each one-day winner hour by hour, to show which event is behind a trend."""
    return winners.companions(_pageviews(spark, data_dir), backfill_24h(spark, data_dir, out_dir), k)


def trend_aftermath(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What became of each one-day winner: its views before and after its day, and how soon they halved."""
    return winners.aftermath(_pageviews(spark, data_dir), backfill_24h(spark, data_dir, out_dir))
