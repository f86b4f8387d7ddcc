"""Load audits: what the archive lists, what the log says is loaded, what the
fact table holds, and what must be recomputed after a reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, HOUR_KEY
from trendmill.functions import dates
from trendmill.operators.pageday import distinct_keys
from trendmill.sources import files

DAYS = 90
HOURS = 24


def _named(df: DataFrame, col: str) -> DataFrame:
    return df.select(dates.file_name(col).alias("file_name"))


def load_audit(file_list: DataFrame, overrides: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per dump file name: listed non-empty, overridden, times logged, still pending."""
    listed_all = file_list.select(dates.file_name("path").alias("file_name"), "size")
    names = (
        listed_all.select("file_name")
        .unionByName(overrides.select("file_name"))
        .unionByName(loaded.select("file_name"))
        .where(dates.is_dump_name("file_name"))
        .distinct()
    )
    listed = listed_all.where(F.col("size") > 0).select("file_name").distinct().withColumn("listed", F.lit(True))
    over = overrides.select("file_name").distinct().withColumn("overridden", F.lit(True))
    logged = loaded.groupBy("file_name").agg(F.count("*").alias("times_logged"))
    pending = files.pending_files(file_list, overrides, loaded).select("file_name").withColumn("pending", F.lit(True))
    out = names.join(listed, "file_name", "left").join(over, "file_name", "left")
    out = out.join(logged, "file_name", "left").join(pending, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("overridden", F.lit(False)).alias("overridden"),
        F.coalesce("times_logged", F.lit(0).cast("bigint")).alias("times_logged"),
        F.coalesce("pending", F.lit(False)).alias("pending"),
    )


def load_coverage(spark: SparkSession, pageviews: DataFrame, loaded: DataFrame, days: int = DAYS) -> DataFrame:
    """Every hour of ``days`` days: distinct pages stored and whether its file is logged.

    Both sides are aggregated to at most one row per hour before joining the
    hour grid, so the join inputs are bounded by the calendar.
    """
    grid = spark.range(days * HOURS).select(
        (F.col("id") / HOURS).cast("int").alias("day"), (F.col("id") % HOURS).cast("int").alias("hour")
    )
    keys = distinct_keys(pageviews).groupBy("day", "hour").agg(F.count("*").alias("keys"))
    name = F.col("file_name")
    day, hour = dates.dump_day_hour(name)
    logged = (
        loaded.where(dates.is_dump_name(name))
        .select(day.alias("day"), hour.alias("hour"))
        .where(F.col("day").isNotNull())
        .distinct()
        .withColumn("logged", F.lit(True))
    )
    out = grid.join(keys, ["day", "hour"], "left").join(logged, ["day", "hour"], "left")
    return out.select(
        "day",
        "hour",
        F.coalesce("keys", F.lit(0).cast("bigint")).alias("keys"),
        F.coalesce("logged", F.lit(False)).alias("logged"),
    )


def stale_results(new_rows_files: DataFrame, loaded: DataFrame, window: int = DEFAULTS.window_days) -> DataFrame:
    """Stored trend results to recompute after reloading files.

    ``new_rows_files`` has ``file_name, day`` for the files a load reads; those
    already in the load log are reloads.  A reloaded day ``d`` invalidates the
    one-day result of ``d`` and the window results of ``d+1 .. d+window``.
    """
    reloaded = new_rows_files.join(files.logged_names(loaded), "file_name", "left_semi").select("day").distinct()
    one_day = reloaded.select(F.lit("24h").alias("mode"), F.col("day").alias("target_day"))
    windowed = reloaded.select(
        F.lit("30d").alias("mode"),
        F.explode(F.sequence(F.col("day") + 1, F.col("day") + window)).alias("target_day"),
    )
    return one_day.unionByName(windowed).distinct()


def reload_diff(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per reloaded hour: keys only stored, only new, changed and unchanged.

    Stored rows are read only for the days the new rows touch (a semi join on
    the calendar-bounded list of days), then matched by key.
    """
    new_keys = new.select(*HOUR_KEY, F.col("views").alias("new_views"))
    touched = new.select("day").distinct()
    old = distinct_keys(stored.join(F.broadcast(touched), "day", "left_semi")).select(
        *HOUR_KEY, F.col("views").alias("old_views")
    )
    both = old.join(new_keys, list(HOUR_KEY), "full")
    per_hour = both.groupBy("day", "hour").agg(
        F.count(F.when(F.col("new_views").isNull(), 1)).alias("only_stored"),
        F.count(F.when(F.col("old_views").isNull(), 1)).alias("only_new"),
        F.count(F.when(F.col("old_views") != F.col("new_views"), 1)).alias("changed"),
        F.count(F.when(F.col("old_views") == F.col("new_views"), 1)).alias("same"),
    )
    return per_hour.where(
        ((F.col("only_new") + F.col("changed") + F.col("same")) > 0)
        & ((F.col("only_stored") + F.col("changed") + F.col("same")) > 0)
    )
