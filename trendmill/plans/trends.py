"""Trend jobs: one-day, trailing-window and bucketed rankings, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, PAGE_KEY, new_work_dir
from trendmill.operators import explore, trends, weighting
from trendmill.operators.pageday import daily_views, dealt_by_page
from trendmill.sources import results
from trendmill.sources.tables import read_table


def _pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pageviews")


def _store(spark: SparkSession, ranking: DataFrame, day: int, n: int, prefix: str, out_dir: str | None, job: str) -> DataFrame:
    """Write the ranking of ``day`` as CSV under ``out_dir`` and return it read back."""
    root = out_dir or new_work_dir(spark, job)
    results.write_results(ranking.withColumn("target_day", F.lit(day)), root, n, prefix)
    back = results.read_results(spark, root, n, prefix).where(F.col("target_day") == day)
    return results.gather_series(back, n, prefix)


def trending_24h(spark: SparkSession, data_dir: str, day: int = 78, k: int = DEFAULTS.top_k, out_dir: str | None = None) -> DataFrame:
    """Top ten pages trending within ``day``, with 24 hourly views; stored as CSV."""
    ranking = trends.trending_24h(_pageviews(spark, data_dir), day, k)
    stored = _store(spark, ranking, day, 24, "h", out_dir, "trending_24h")
    return stored.select(*trends.RESULT_COLUMNS).orderBy("rank")


def trending_30d(spark: SparkSession, data_dir: str, day: int = 80, k: int = DEFAULTS.top_k, out_dir: str | None = None) -> DataFrame:
    """Top ten pages over the 30 days before ``day``, with 30 daily views; stored as CSV."""
    ranking = trends.trending_window(_pageviews(spark, data_dir), day, 30, k)
    stored = _store(spark, ranking, day, 30, "d", out_dir, "trending_30d")
    return stored.select(*trends.RESULT_COLUMNS).orderBy("rank")


def trending_7d(spark: SparkSession, data_dir: str, day: int = 80, k: int = DEFAULTS.top_k) -> DataFrame:
    """Weekly variant of the trailing-window trend: the seven days before ``day``."""
    return trends.trending_window(_pageviews(spark, data_dir), day, 7, k).orderBy("rank")


def trending_bucketed(spark: SparkSession, data_dir: str, day: int = 78, factor: int = 3, k: int = DEFAULTS.top_k) -> DataFrame:
    """One-day ranking over buckets of ``factor`` hours."""
    return trends.trending_bucketed(_pageviews(spark, data_dir), day, factor, k).orderBy("rank")


def trending_per_project(spark: SparkSession, data_dir: str, day: int = 78, k: int = 3) -> DataFrame:
    """The ``k`` top-trending pages of each project on ``day``."""
    return trends.project_leaders(_pageviews(spark, data_dir), day, k)


def cross_project_trends(spark: SparkSession, data_dir: str, day: int = 78) -> DataFrame:
    """Titles rising on ``day`` in at least two projects."""
    return trends.cross_project_risers(_pageviews(spark, data_dir), day)


def compare_24h_30d(spark: SparkSession, data_dir: str, day: int = 78) -> DataFrame:
    """Pages winning both the one-day ranking of ``day`` and the 30-day ranking ending with it."""
    return trends.compare_rankings(_pageviews(spark, data_dir), day)


def trending_hot_hours(spark: SparkSession, data_dir: str, hours: int = 6, k: int = DEFAULTS.top_k) -> DataFrame:
    """Top ten pages of every day by growth over the day's last ``hours`` hours only."""
    late = _pageviews(spark, data_dir).where(F.col("hour") >= 24 - hours)
    ranking = trends.rank_days(late, k)
    return ranking.withColumn("series", F.slice("series", 25 - hours, hours)).select("target_day", *trends.RESULT_COLUMNS)


def watched_trends(
    spark: SparkSession, data_dir: str, projects: list[str] | None = None, window: int = DEFAULTS.window_days, k: int = DEFAULTS.top_k
) -> DataFrame:
    """Rankings among the pages on the watch list: each day (period 0) and each full window (period 1).

    ``projects`` limits the candidates to these project codes.
    """
    pageviews = _pageviews(spark, data_dir)
    last = pageviews.agg(F.max("day")).first()[0]
    followed = explore.watched(pageviews, read_table(spark, data_dir, "watch_pages"))
    if projects is not None:
        followed = followed.where(F.col("projectcode").isin(projects))
    daily = trends.rank_days(followed, k).withColumn("period", F.lit(0))
    windows = trends.rank_windows(followed, window, window if last is None else last + 1, window, k).withColumn("period", F.lit(1))
    return daily.unionByName(windows).select("period", "target_day", *trends.RESULT_COLUMNS)


def trending_weighted(
    spark: SparkSession, data_dir: str, weights: DataFrame | None = None, window: int = DEFAULTS.window_days, k: int = DEFAULTS.top_k
) -> DataFrame:
    """Rank every day (period 0) and every full window (period 1) under several weightings at once.

    ``weights`` has ``weighting, age, coef`` (see :mod:`trendmill.operators.weighting`).  By default
    ``recent`` gives the standard rankings, and ``even`` shows what they would be if old changes counted as much as new ones.
    """
    pageviews = _pageviews(spark, data_dir)
    weights = weights if weights is not None else weighting.standard_weights(spark, window)
    last, rows = pageviews.agg(F.max("day"), F.count("*")).first()
    several = weights.select("weighting").distinct().count()
    daily = daily_views(dealt_by_page(pageviews, window * several, rows)).select(*PAGE_KEY, "day", "views")
    by_day = trends.window_changes(daily, window, window if last is None else last + 1, window)
    days = weighting.rank_weighted(weighting.hour_changes(dealt_by_page(pageviews, 4 * several, rows)), weights, k).withColumn("period", F.lit(0))
    windows = weighting.rank_weighted(by_day, weights, k).withColumn("period", F.lit(1))
    return days.unionByName(windows).select("weighting", "period", "target_day", "rank", *PAGE_KEY, "total_views", "score")
