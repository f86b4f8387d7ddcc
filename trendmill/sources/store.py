"""The stored hourly fact table: Parquet partitioned by ``day``.

The intended key is ``(projectcode, page, day, hour)``.  Loads merge by key,
so reloading an hour replaces its values instead of adding copies, and only
the days that new rows touch are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import HOUR_KEY
from trendmill.sources.tables import found_files

FACT_COLUMNS = ["projectcode", "page", "views", "day", "hour"]


def collapse_keys(rows: DataFrame) -> DataFrame:
    """One row per key, keeping the largest views of repeated keys."""
    return rows.groupBy(*HOUR_KEY).agg(F.max("views").alias("views")).select(*FACT_COLUMNS)


def merge_rows(stored: DataFrame, new: DataFrame, prefer_new: bool = True) -> DataFrame:
    """Merge new rows into stored rows by key.

    With ``prefer_new`` a key present in ``new`` takes the new views, higher or
    lower; other stored keys keep their (largest) views.  Without it every key
    keeps its largest views from either side.  One aggregation ranks every row
    by (is new, views), which removes repeats on both sides in the same pass.
    """
    rank = 1 if prefer_new else 0
    tagged = stored.select(*FACT_COLUMNS, F.lit(0).alias("_new")).unionByName(
        new.select(*FACT_COLUMNS, F.lit(rank).alias("_new"))
    )
    return (
        tagged.groupBy(*HOUR_KEY)
        .agg(F.max_by("views", F.struct("_new", "views")).alias("views"))
        .select(*FACT_COLUMNS)
    )


def in_hours(rows: DataFrame, hours: set[tuple[int, int]]) -> DataFrame:
    """The rows of the given days and hours, a list that the calendar bounds."""
    days, number = sorted({day for day, _ in hours}), F.col("day") * 24 + F.col("hour")
    return rows.where(F.col("day").isin(days) & number.isin(sorted(24 * day + hour for day, hour in hours)))


FACT_SCHEMA = "projectcode string, page string, views bigint, hour int, day int"


class FactTable:
    """A day-partitioned Parquet fact table at ``path``.

    Writes use a rebalance on ``day``: adaptive execution splits a hot day
    over several tasks and packs small days together, so files stay large
    without sending one whole day through a single task.  One writer at a
    time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = f"{self.path}_staging"
        self._exists = False

    def exists(self) -> bool:
        if not self._exists:
            self._exists = bool(found_files(self.spark.read.schema(FACT_SCHEMA).parquet, self.path))
        return self._exists

    def read(self) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(self.path).select(*FACT_COLUMNS)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` as the whole table in one overwrite, partitioned by day."""
        (
            rows.select(*FACT_COLUMNS)
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .partitionBy("day")
            .parquet(self.path)
        )
        self._exists = True

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` in new files; no stored row is read or rewritten."""
        rows.select(*FACT_COLUMNS).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path)
        self._exists = True

    def stored_hours(self, days: list[int]) -> set[tuple[int, int]]:
        """Day and hour of every hour with a row among ``days``: at most 24 a day."""
        if not self.exists():
            return set()
        rows = self.read().where(F.col("day").isin(days)).select("day", "hour").distinct()
        return {(r.day, r.hour) for r in rows.collect()}

    def merge(self, new: DataFrame, days: list[int] | None = None, prefer_new: bool = True) -> list[int]:
        """Merge ``new`` rows by key, rewriting only the days they touch.

        ``days`` may name the touched days when the caller knows them (from
        file names); otherwise they are read from ``new``.  The list is bounded
        by the calendar and prunes the old partitions.  The merged days are
        first written to a staging table, which cuts their lineage from the
        files they replace, then copied over with dynamic partition overwrite
        so other days stay untouched.  ``prefer_new`` is passed to
        :func:`merge_rows`.  Returns the days.
        """
        new = new.select(*FACT_COLUMNS)
        if days is None:
            days = sorted(r.day for r in new.select("day").distinct().collect())
        if not days:
            return []
        if not self.exists():
            self.replace(collapse_keys(new))
            return days
        old = self.read().where(F.col("day").isin(days))
        self._rewrite(merge_rows(old, new, prefer_new))
        return days

    def replace_hours(self, new: DataFrame, hours: DataFrame) -> list[int]:
        """Replace the stored rows of the given hours (``day``, ``hour``) by ``new``; other hours stay.

        Returns the days of those hours.
        """
        new, hours = collapse_keys(new), hours.select("day", "hour").distinct()
        days = sorted(r.day for r in hours.select("day").distinct().collect())
        if not self.exists():
            self.replace(new)
            return days
        kept = self.read().where(F.col("day").isin(days)).join(hours, ["day", "hour"], "left_anti")
        self._rewrite(kept.select(*FACT_COLUMNS).unionByName(new))
        filled = {r.day for r in self._staged().select("day").distinct().collect()}
        for day in sorted(set(days) - filled):  # an overwrite leaves a day alone that has no new row
            nothing = self._staged().limit(0).drop("day")
            nothing.write.mode("overwrite").parquet(f"{self.path}/day={day}")
        return days

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(FACT_SCHEMA).parquet(self.staging).select(*FACT_COLUMNS)

    def _rewrite(self, rows: DataFrame) -> None:
        """Replace the days that ``rows`` hold, by way of the staging table."""
        rows.write.mode("overwrite").parquet(self.staging)
        (
            self._staged().hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )
