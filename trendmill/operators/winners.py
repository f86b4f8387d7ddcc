"""What stands around a day's winners: the pages that rose with them, and what became of them.

``winners`` is a table of one-day rankings (``target_day, rank, projectcode, page, series``).
It has at most a ranking's length of rows per loaded day, so it is bounded by the calendar
and can be broadcast, however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, PAGE_KEY
from trendmill.operators.pageday import HOURS, daily_views, dealt_by_page
from trendmill.operators.trends import day_scores, top_k_per


def unit_shape(series: str) -> Column:
    """A day's hourly views, less their mean and scaled to length one; NULL for a flat series.

    The product of two such shapes is the series' Pearson correlation.  Mean and length are taken where
    their sums end, so each is worked out once per series and not again for every hour.
    """
    centred = F.aggregate(
        series, F.lit(0.0), lambda total, v: total + v, lambda total: F.transform(series, lambda v: v - total / HOURS)
    )
    return F.aggregate(
        centred,
        F.lit(0.0),
        lambda total, c: total + c * c,
        lambda total: F.when(total > 0, F.transform(centred, lambda c: c / F.sqrt(total))),
    )


def companions(pageviews: DataFrame, winners: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rising pages whose hourly views follow each winner's most closely.

    A candidate has a positive score on the winner's day and a positive correlation with it, rounded
    to six decimals; ties go to the page with more views, then by name.  Each candidate meets the few
    winners of its own day only, and no more than ``k`` pairs per winner and partition are shuffled.
    """
    led = winners.select(
        "target_day",
        F.col("rank").alias("winner_rank"),
        F.col("projectcode").alias("winner_project"),
        F.col("page").alias("winner_page"),
        unit_shape("series").alias("winner_shape"),
    )
    rising = day_scores(dealt_by_page(pageviews, DEFAULTS.top_k)).where(F.col("score") > 0)
    rising = rising.select(F.col("day").alias("target_day"), *PAGE_KEY, "total_views", unit_shape("series").alias("shape"))
    other = (F.col("projectcode") != F.col("winner_project")) | (F.col("page") != F.col("winner_page"))
    products = F.zip_with("shape", "winner_shape", lambda own, winners: own * winners)
    product = F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
    pairs = (
        rising.join(F.broadcast(led), "target_day")
        .where(other)
        .withColumn("similarity", F.round(product, 6))
        .where(F.col("similarity") > 0)
        .drop("shape", "winner_shape")
    )
    order = [F.desc("similarity"), F.desc("total_views"), F.asc("projectcode"), F.asc("page")]
    best = top_k_per(pairs, ["target_day", "winner_rank"], k, order)
    return best.select(
        "target_day",
        F.col("winner_rank").alias("rank"),
        F.col("rank").alias("companion_rank"),
        F.col("winner_project").alias("projectcode"),
        F.col("winner_page").alias("page"),
        F.col("projectcode").alias("companion_projectcode"),
        F.col("page").alias("companion_page"),
        "similarity",
    )


def loaded_calendar(pageviews: DataFrame) -> DataFrame:
    """``day, next_day, after_loaded``: each loaded day, the next one, and whether the day before is loaded too."""
    order = Window.orderBy("day")  # one row per day
    days = pageviews.select("day").distinct()
    return days.select(
        "day",
        F.lead("day").over(order).alias("next_day"),
        F.coalesce(F.lag("day").over(order) == F.col("day") - 1, F.lit(False)).alias("after_loaded"),
    )


def aftermath(pageviews: DataFrame, winners: DataFrame, days_after: int = 7) -> DataFrame:
    """How each winner's daily views went on after its day.

    On a loaded day without rows a page has 0 views; days that aren't loaded say nothing.
    ``previous_views`` are those of the day before, NULL if it isn't loaded; ``week_after`` sums the
    loaded days among the next ``days_after``, NULL if there is none; ``half_life`` counts the days
    until the first loaded one with less than half of ``day_views``, NULL if there is none.

    Only the winners' own pages are summed.  Days without rows are never written out: each
    row of a page knows the first loaded day from there on that has none.
    """
    pages = winners.select(*PAGE_KEY).distinct()
    rows = daily_views(pageviews.join(F.broadcast(pages), list(PAGE_KEY), "left_semi")).select(*PAGE_KEY, "day", "views")
    by_page = Window.partitionBy(*PAGE_KEY).orderBy("day")
    gap = F.when(~F.lead("day").over(by_page).eqNullSafe(F.col("next_day")), F.col("next_day"))
    onwards = by_page.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = (
        rows.join(F.broadcast(loaded_calendar(pageviews)), "day")
        .withColumn("gap", gap)
        .withColumn("empty_day", F.min("gap").over(onwards))
    )
    start = known.select(
        *PAGE_KEY, F.col("day").alias("target_day"), F.col("views").alias("day_views"), "next_day", "after_loaded", "empty_day"
    )
    won = start.join(F.broadcast(winners.select("target_day", "rank", *PAGE_KEY)), ["target_day", *PAGE_KEY])
    ahead, views = F.col("day") - F.col("target_day"), F.col("views")
    halved = (ahead > 0) & (views < F.col("day_views") - views)
    own = ["target_day", "rank", *PAGE_KEY, "day_views", "next_day", "after_loaded", "empty_day"]
    seen = won.join(rows, list(PAGE_KEY)).groupBy(*own).agg(
        F.max(F.when(ahead == -1, views)).alias("before"),
        F.sum(F.when(ahead.between(1, days_after), views)).alias("after"),
        F.min(F.when(halved, F.col("day"))).alias("halved"),
    )
    none = F.lit(0).cast("bigint")
    fell = F.least("halved", F.when(F.col("day_views") > 0, F.col("empty_day")))
    return seen.select(
        "target_day",
        "rank",
        *PAGE_KEY,
        F.when(F.col("after_loaded"), F.coalesce("before", none)).alias("previous_views"),
        "day_views",
        F.when(F.col("next_day") <= F.col("target_day") + days_after, F.coalesce("after", none)).alias("week_after"),
        (fell - F.col("target_day")).cast("int").alias("half_life"),
    )
