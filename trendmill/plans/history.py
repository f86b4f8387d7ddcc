"""Jobs over whole histories: the packed archive of pages, the stories behind the trends, and what they teach about today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import new_work_dir
from trendmill.operators import early, history, stories, winners
from trendmill.plans.backfill import backfill_24h
from trendmill.sources.tables import read_table


def page_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Pack the fact table into one row per page and month, store that, and return it as stored."""
    archive_dir = archive_dir or f"{new_work_dir(spark, 'page_archive')}/months"
    history.write_months(history.pack_months(read_table(spark, data_dir, "pageviews")), archive_dir)
    return read_archive(spark, archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    kinds = "projectcode string, page string, hours int, total_views bigint, packed string, month string"
    return spark.read.schema(kinds).parquet(archive_dir).select(*history.PACKED_COLUMNS)


def page_history(spark: SparkSession, archive_dir: str, projectcode: str, page: str, first_month: str = "", last_month: str = "9999") -> DataFrame:
    """One page's hourly rows from the archive, optionally of some months (``YYYY-MM``) only.

    Months are folders and pages stand in order, so the scan skips nearly all of the archive.
    """
    own = (F.col("projectcode") == projectcode) & (F.col("page") == page) & F.col("month").between(first_month, last_month)
    return history.unpack_months(read_archive(spark, archive_dir).where(own))


def trend_stories(spark: SparkSession, data_dir: str, out_dir: str | None = None, similarity: float = 0.9) -> DataFrame:
    """Trending pages of the whole history grouped into news stories, one row per page and day."""
    best = backfill_24h(spark, data_dir, out_dir)
    return stories.stories(best, winners.companions(read_table(spark, data_dir, "pageviews"), best), similarity)


def early_winners(spark: SparkSession, data_dir: str, before_hour: int = 18, out_dir: str | None = None) -> DataFrame:
    """For every day, the pages likeliest to end in its top ten, judged by the hours before ``before_hour``."""
    return early.early_winners(read_table(spark, data_dir, "pageviews"), backfill_24h(spark, data_dir, out_dir), before_hour)
