"""Exploration jobs over the fact table: filters, counts, rollups and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import explore, patterns, sketches
from trendmill.sources.tables import DataFolder


def _pv(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).pageviews


def filter_day_range(spark: SparkSession, data_dir: str, first: int = 70, last: int = 72) -> DataFrame:
    """Stored rows of days ``first .. last``, repeats kept."""
    return explore.filter_day_range(_pv(spark, data_dir), first, last)


def filter_after(spark: SparkSession, data_dir: str, t: str = "2011-03-15 12:00:00") -> DataFrame:
    """Stored rows strictly after ``t``."""
    return explore.filter_after(_pv(spark, data_dir), t)


def filter_period(spark: SparkSession, data_dir: str, a: str = "2011-02-01 00:00:00", b: str = "2011-02-03 00:00:00") -> DataFrame:
    """Stored rows strictly between ``a`` and ``b``."""
    return explore.filter_period(_pv(spark, data_dir), a, b)


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the watched titles."""
    t = DataFolder(spark, data_dir)
    return explore.watched(t.pageviews, t.watch_pages)


def watch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views of every watched page."""
    t = DataFolder(spark, data_dir)
    return explore.watch_series(t.pageviews, t.watch_pages)


def count_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages recorded in each loaded hour."""
    return explore.count_by_time(_pv(spark, data_dir))


def views_by_time_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per hour and title across projects."""
    return explore.views_by_time_page(_pv(spark, data_dir))


def count_by_page(spark: SparkSession, data_dir: str, a: str = "2011-02-01 00:00:00", b: str = "2011-02-03 00:00:00") -> DataFrame:
    """Hourly keys per title inside an open time range."""
    return explore.count_by_page(_pv(spark, data_dir), a, b)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct keys and distinct pages per day."""
    return explore.count_rows(_pv(spark, data_dir))


def distinct_pages(spark: SparkSession, data_dir: str, day: int = 78) -> DataFrame:
    """Distinct pages recorded on ``day``."""
    return explore.distinct_pages(_pv(spark, data_dir), day)


def preview_rows(spark: SparkSession, data_dir: str, day: int = 78, n: int = 10) -> DataFrame:
    """The first ``n`` keys of ``day`` in key order."""
    return explore.preview_rows(_pv(spark, data_dir), day, n)


def month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month and day of each loaded day number."""
    return explore.month_day(_pv(spark, data_dir))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views per page, the input of the window trend."""
    return explore.daily_page_views(_pv(spark, data_dir))


def period_series(spark: SparkSession, data_dir: str, first: int = 40, last: int = 49) -> DataFrame:
    """Daily view series per page between two days, both included."""
    return explore.period_series(_pv(spark, data_dir), first, last)


def daily_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, each day's change against its previous day with a row."""
    return explore.daily_delta(_pv(spark, data_dir))


def hourly_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and day, each hour's change against its previous hour with a row."""
    return explore.hourly_delta(_pv(spark, data_dir))


def project_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct pages per project and day."""
    return explore.project_daily_views(_pv(spark, data_dir))


def top_pages_by_views(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most viewed pages of each day."""
    return explore.top_pages_by_views(_pv(spark, data_dir), k)


def traffic_drivers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The pages behind each project's rise or fall in traffic from one loaded day to the next."""
    return explore.traffic_drivers(_pv(spark, data_dir), k)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each project's views per hour of day."""
    return explore.hourly_profile(_pv(spark, data_dir))


def new_pages(spark: SparkSession, data_dir: str, day: int = 78) -> DataFrame:
    """Pages first recorded on ``day``."""
    return explore.new_pages(_pv(spark, data_dir), day)


def sustained_risers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Runs of at least ``k`` consecutive rising days."""
    return explore.sustained_risers(_pv(spark, data_dir), k)


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once."""
    return explore.key_duplicates(_pv(spark, data_dir))


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pages per project and day (exact when small)."""
    return sketches.approx_distinct_pages(_pv(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly views per project."""
    return sketches.approx_view_quantiles(_pv(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages taking a large share of a day's views."""
    return sketches.heavy_hitters(_pv(spark, data_dir))


def anomaly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each page-hour is against the page's usual hour-of-day views."""
    return patterns.anomaly_hours(_pv(spark, data_dir))


def views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day view forecast of each page."""
    return patterns.views_forecast(_pv(spark, data_dir))


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of pages by the shape of their daily series."""
    return patterns.series_clusters(_pv(spark, data_dir))
