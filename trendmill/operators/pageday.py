"""Page-day building blocks over the hourly fact table.

The fact table may repeat a key ``(projectcode, page, day, hour)``: exact
copies from a batch appended twice, or corrected reloads.  A repeated key
counts once with its largest views.

:func:`hour_matrix` folds that rule into one aggregation per page and day with
one ``max`` per hour.  The partial aggregation removes repeats before the
shuffle, every group is bounded by 24 slots, and the result carries the page's
whole day, so scores and series need no window sort and no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import HOUR_KEY, PAGE_KEY
from trendmill.functions.scoring import series_total
from trendmill.sources.store import collapse_keys

HOURS = 24
#: Rows that a task holds at once, counted with those it makes of them.
TASK_ROWS = 1 << 20
#: Small tables are dealt to this many tasks, so that they too use several cores.
LEAST_TASKS = 8


def dealt_by_page(pageviews: DataFrame, made: int = 4, rows: int | None = None) -> DataFrame:
    """The rows dealt out by page, to as many tasks as keep each at about ``TASK_ROWS`` rows.

    Later steps per page need no other shuffle, and what a task sorts or sums at once stays the same
    however large the table is.  ``made`` is how many rows the later steps make of each; one page-day
    with its 24 slots counts like four.  ``rows`` spares counting where the number is known.
    """
    rows = pageviews.count() if rows is None else rows
    return pageviews.repartition(max(LEAST_TASKS, rows * made // TASK_ROWS + 1), *PAGE_KEY)


def distinct_keys(pageviews: DataFrame) -> DataFrame:
    """The fact table with one row per key (largest views)."""
    return collapse_keys(pageviews)


def hour_matrix(pageviews: DataFrame) -> DataFrame:
    """``projectcode, page, day, hours``: hourly views of each page-day.

    ``hours`` has 24 slots, NULL where the page has no row in that hour.
    """
    slots = [F.max(F.when(F.col("hour") == h, F.col("views"))).alias(f"_h{h}") for h in range(HOURS)]
    return pageviews.groupBy(*PAGE_KEY, "day").agg(*slots).select(
        *PAGE_KEY, "day", F.array(*[f"_h{h}" for h in range(HOURS)]).alias("hours")
    )


def daily_views(pageviews: DataFrame) -> DataFrame:
    """``projectcode, page, day, views, hours``: daily sums and hours with a row."""
    m = hour_matrix(pageviews)
    return m.select(
        *PAGE_KEY,
        "day",
        series_total("hours").alias("views"),
        F.size(F.filter("hours", lambda v: v.isNotNull())).alias("hours"),
    )


def bucket_series(hours_col: str, factor: int) -> tuple[F.Column, int]:
    """Sum hourly slots into buckets of ``factor`` hours; NULL for an empty bucket.

    Returns the bucket array and its length ``ceil(24 / factor)``; the last
    bucket may be short.
    """
    n = -(-HOURS // factor)

    def bucket(b):
        part = F.slice(F.col(hours_col), b * factor + 1, factor)
        seen = F.exists(part, lambda v: v.isNotNull())
        total = F.aggregate(part, F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint")))
        return F.when(seen, total)

    return F.array(*[bucket(b) for b in range(n)]), n


