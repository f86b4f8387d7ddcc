"""The dump archive's file listing: manifest, replacement copies, load log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions import dates


def list_dump_files(spark: SparkSession, root: str, pattern: str = "pagecounts-*") -> DataFrame:
    """List files under ``root`` as ``path, size, modified`` without reading them; times are in UTC."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return listing.select(
        "path", F.col("length").alias("size"), F.to_utc_timestamp("modificationTime", F.current_timezone()).cast("timestamp_ntz").alias("modified")
    )


def dump_manifest(files: DataFrame) -> DataFrame:
    """Non-empty files named ``pagecounts-YYYYMMDD-HHMMSS.gz`` with their day and hour.

    ``day`` is NULL when the named date does not exist.
    """
    name = dates.file_name("path")
    day, hour = dates.dump_day_hour(name)
    return (
        files.where(dates.is_dump_name(name) & (F.col("size") > 0))
        .select("path", name.alias("file_name"), "size", day.alias("day"), hour.alias("hour"))
    )


def override_sources(files: DataFrame, overrides: DataFrame) -> DataFrame:
    """Where each dump file is read from.

    Files are the manifest's rows with a real date plus every overridden name,
    listed or not.  ``source_path`` is the replacement path when overridden,
    else the listed path.  A full outer join keeps both kinds.
    """
    listed = (
        dump_manifest(files)
        .where(F.col("day").isNotNull())
        .select("file_name", F.col("path").alias("listed_path"))
    )
    repl = overrides.select("file_name", "replacement_path")
    joined = listed.join(repl, "file_name", "full")
    day, hour = dates.dump_day_hour("file_name")
    return (
        joined.select(
            "file_name",
            F.coalesce("replacement_path", "listed_path").alias("source_path"),
            day.alias("day"),
            hour.alias("hour"),
        )
        .distinct()
    )


def logged_names(loaded: DataFrame) -> DataFrame:
    """Distinct file names recorded in a load log."""
    return loaded.select("file_name").distinct()


def pending_files(files: DataFrame, overrides: DataFrame, loaded: DataFrame) -> DataFrame:
    """Dump files still to load: real-date dump names, listed non-empty or
    overridden, and absent from the load log; with the path to read each from."""
    sources = override_sources(files, overrides).where(
        dates.is_dump_name("file_name") & F.col("day").isNotNull()
    )
    pending = sources.join(logged_names(loaded), "file_name", "left_anti")
    # One source per name: a name listed under several non-empty paths reads the first.
    return pending.groupBy("file_name").agg(
        F.min("source_path").alias("source_path"), F.first("day").alias("day"), F.first("hour").alias("hour")
    )
