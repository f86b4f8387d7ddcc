"""Jobs over the dump archive's listing and the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmill.functions import dates
from trendmill.operators import audit
from trendmill.sources import files
from trendmill.sources.tables import DataFolder


def dump_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty dump files with the day and hour their name states."""
    return files.dump_manifest(DataFolder(spark, data_dir).dump_files)


def file_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and hour of each dump file name, ignoring year, minutes and seconds."""
    listing = DataFolder(spark, data_dir).dump_files
    name = dates.file_name("path")
    day, hour = dates.file_day_hour(name)
    return listing.where(name.rlike(dates.DUMP_HOUR_PATTERN)).select("path", day.alias("day"), hour.alias("hour"))


def file_hour_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp of the hour each dump file name states."""
    listing = DataFolder(spark, data_dir).dump_files
    name = dates.file_name("path")
    return listing.where(name.rlike(dates.DUMP_HOUR_PATTERN)).select(
        "path", dates.file_hour_timestamp(name).alias("ts")
    )


def file_exact_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full timestamp, seconds included, of each dump file name."""
    listing = DataFolder(spark, data_dir).dump_files
    name = dates.file_name("path")
    return listing.where(name.rlike(dates.DUMP_SECONDS_PATTERN)).select(
        "path", dates.file_exact_timestamp(name).alias("ts")
    )


def override_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each dump file is read from, replacement copies swapped in."""
    t = DataFolder(spark, data_dir)
    return files.override_sources(t.dump_files, t.file_overrides)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump files still to load, with the path to read each from."""
    t = DataFolder(spark, data_dir)
    return files.pending_files(t.dump_files, t.file_overrides, t.loaded_files)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: listed, overridden, times logged, pending."""
    t = DataFolder(spark, data_dir)
    return audit.load_audit(t.dump_files, t.file_overrides, t.loaded_files)


def load_coverage(spark: SparkSession, data_dir: str, days: int = audit.DAYS) -> DataFrame:
    """Every hour of the calendar: pages stored and whether its file is logged."""
    t = DataFolder(spark, data_dir)
    return audit.load_coverage(spark, t.pageviews, t.loaded_files, days)
