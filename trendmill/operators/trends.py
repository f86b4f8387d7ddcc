"""Trend rankings: the one-day score over hours and the trailing-window score
over daily sums, for one target day or every target day in one job.

All rankings order by score descending with NULL scores last, then by
``projectcode`` and ``page`` (binary, i.e. code-point order), and number the
winners from 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, PAGE_KEY
from trendmill.functions.scoring import dense_series, trend_score, with_trend_score
from trendmill.operators.pageday import HOURS, bucket_series, daily_views, dealt_by_page, hour_matrix

def rank_order() -> list[Column]:
    """Score descending with NULL scores last, then projectcode and page."""
    return [F.desc_nulls_last("score"), F.asc("projectcode"), F.asc("page")]

RESULT_COLUMNS = ["rank", "projectcode", "page", "total_views", "score", "series"]


def top_k(scored: DataFrame, k: int = DEFAULTS.top_k, order: list[Column] | None = None) -> DataFrame:
    """The ``k`` best rows of one ranking, numbered from 1.

    Sort-and-limit plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition move; the numbering then runs over ``k`` rows.
    """
    order = order or rank_order()
    best = scored.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per(scored: DataFrame, by: list[str], k: int = DEFAULTS.top_k, order: list[Column] | None = None) -> DataFrame:
    """The ``k`` best rows within each group of ``by``, numbered from 1.

    A rank filter over a window plans as a group limit applied before the
    shuffle, so even a group holding a third of all rows sends only ``k`` rows
    per partition to its final task.
    """
    order = order or rank_order()
    w = Window.partitionBy(*by).orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def day_scores(pageviews: DataFrame, keep_sparse: bool = False) -> DataFrame:
    """One-day score of every page-day: ``projectcode, page, day, total_views, score, series``.

    Deltas never cross midnight: each day is scored on its own hours.  ``keep_sparse`` leaves
    NULL in the hours without a row, for jobs that show the series of a few pages only.
    """
    m = hour_matrix(pageviews).withColumnRenamed("hours", "series")
    return with_trend_score(m, "series", HOURS, keep_sparse).select(*PAGE_KEY, "day", "total_views", "score", "series")


def trending_24h(pageviews: DataFrame, day: int, k: int = DEFAULTS.top_k) -> DataFrame:
    """Top ``k`` pages of one calendar day with their 24 hourly views."""
    scored = day_scores(pageviews.where(F.col("day") == day))
    return top_k(scored, k).select(*RESULT_COLUMNS)


def rank_days(pageviews: DataFrame, k: int = DEFAULTS.top_k, days: list[int] | None = None, rows: int | None = None) -> DataFrame:
    """Top ``k`` of every day (or of ``days``), tagged ``target_day``, in one job.

    ``rows`` is about how many rows these days have; without it they are counted.
    """
    if days is not None:
        pageviews = pageviews.where(F.col("day").isin(days))
    scored = day_scores(dealt_by_page(pageviews, rows=rows), keep_sparse=True).withColumnRenamed("day", "target_day")
    best = top_k_per(scored, ["target_day"], k).withColumn("series", dense_series("series"))
    return best.select("target_day", *RESULT_COLUMNS)


def trending_bucketed(pageviews: DataFrame, day: int, factor: int = 3, k: int = DEFAULTS.top_k) -> DataFrame:
    """One-day ranking after summing each page's hours into buckets of ``factor`` hours."""
    if not 1 <= factor <= HOURS:
        raise ValueError("factor must lie in 1..24")
    m = hour_matrix(pageviews.where(F.col("day") == day))
    buckets, n = bucket_series("hours", factor)
    scored = with_trend_score(m.select(*PAGE_KEY, buckets.alias("series")), "series", n)
    return top_k(scored, k).select(*RESULT_COLUMNS)


def window_scores(pageviews: DataFrame, target_day: int, window: int = DEFAULTS.window_days) -> DataFrame:
    """Trailing-window score of every page for one target day.

    Only days ``target - window .. target - 1`` are read (the filter reaches
    the scan); each page's daily sums become a ``window``-slot series.
    """
    lo = target_day - window
    rows = pageviews.where(F.col("day").between(lo, target_day - 1))
    daily = daily_views(rows)
    slots = [F.sum(F.when(F.col("day") == lo + j, F.col("views"))).alias(f"_d{j}") for j in range(window)]
    per_page = daily.groupBy(*PAGE_KEY).agg(*slots).select(
        *PAGE_KEY, F.array(*[f"_d{j}" for j in range(window)]).alias("series")
    )
    return with_trend_score(per_page, "series", window)


def trending_window(pageviews: DataFrame, target_day: int, window: int = DEFAULTS.window_days, k: int = DEFAULTS.top_k) -> DataFrame:
    """Top ``k`` pages over the ``window`` days before ``target_day`` (excluded)."""
    return top_k(window_scores(pageviews, target_day, window), k).select(*RESULT_COLUMNS)


def window_changes(
    daily: DataFrame, first_target: int, last_target: int, window: int = DEFAULTS.window_days, skip: list[int] | None = None
) -> DataFrame:
    """Every daily row once for each target day whose window holds it.

    Returns ``projectcode, page, target_day, age, views, change``: ``age`` is target day minus day, and
    ``change`` is taken against the page's previous row where that lies in the same window, so changes
    never span a window start.  One ``lag`` per page serves all target days, and the rows stay partitioned by page.
    """
    by_page = Window.partitionBy(*PAGE_KEY).orderBy("day")
    lagged = daily.withColumns({"_prev_day": F.lag("day").over(by_page), "_prev_views": F.lag("views").over(by_page)})
    start = F.greatest(F.col("day") + 1, F.lit(first_target))
    stop = F.least(F.col("day") + window, F.lit(last_target))
    fanned = lagged.where(start <= stop).withColumn("target_day", F.explode(F.sequence(start, stop)))
    if skip:
        fanned = fanned.where(~F.col("target_day").isin(skip))
    in_window = F.col("_prev_day") >= F.col("target_day") - window
    return fanned.select(
        *PAGE_KEY,
        "target_day",
        (F.col("target_day") - F.col("day")).alias("age"),
        "views",
        F.when(in_window, F.col("views") - F.col("_prev_views")).alias("change"),
    )


def rank_windows(
    pageviews: DataFrame,
    first_target: int,
    last_target: int,
    window: int = DEFAULTS.window_days,
    k: int = DEFAULTS.top_k,
    skip: list[int] | None = None,
) -> DataFrame:
    """Trailing-window top ``k`` for every target day in ``first_target .. last_target``.

    Daily sums are computed once, and :func:`window_changes` shares them among the target
    days.  Series are built for the winners only: at most ``k`` rows per target day, a
    calendar-bounded list that is broadcast, so the second scan shuffles the winners' rows
    and no others.  ``skip`` lists target days to leave out (for example those with a stored result).
    """
    rows = pageviews.where(F.col("day").between(first_target - window, last_target - 1))
    daily = daily_views(dealt_by_page(rows, window)).select(*PAGE_KEY, "day", "views")
    changes = window_changes(daily, first_target, last_target, window, skip)
    sums = changes.groupBy(*PAGE_KEY, "target_day").agg(
        F.sum("views").alias("total_views"), F.sum(F.col("change").cast("double") / F.col("age")).alias("_growth")
    )
    scored = sums.withColumn("score", trend_score("_growth", "total_views")).drop("_growth")
    winners = top_k_per(scored, ["target_day"], k)
    own = ["target_day", "rank", *PAGE_KEY, "total_views", "score"]
    offset = F.col("day") - (F.col("target_day") - window)
    inside = rows.join(F.broadcast(winners), list(PAGE_KEY)).where((offset >= 0) & (offset < window))
    hourly = inside.groupBy(*own, offset.alias("_slot"), "hour").agg(F.max("views").alias("views"))
    slots = [F.sum(F.when(F.col("_slot") == j, F.col("views"))).alias(f"_d{j}") for j in range(window)]
    series = dense_series(F.array(*[f"_d{j}" for j in range(window)]))
    return hourly.groupBy(*own).agg(*slots).select("target_day", *RESULT_COLUMNS[:-1], series.alias("series"))


def project_leaders(pageviews: DataFrame, day: int, k: int = 3) -> DataFrame:
    """The ``k`` top-trending pages of each project on one day."""
    scored = day_scores(pageviews.where(F.col("day") == day))
    order = [F.desc_nulls_last("score"), F.asc("page")]
    ranked = top_k_per(scored, ["projectcode"], k, order)
    return ranked.select("projectcode", "rank", "page", "total_views", "score")


def cross_project_risers(pageviews: DataFrame, day: int) -> DataFrame:
    """Titles with a positive one-day score in at least two projects on one day."""
    scored = day_scores(pageviews.where(F.col("day") == day)).where(F.col("score") > 0)
    return (
        scored.groupBy("page")
        .agg(
            F.count("*").cast("int").alias("projects"),
            F.array_sort(F.collect_list("projectcode")).alias("projectcodes"),
            F.sum("total_views").alias("total_views"),
        )
        .where(F.col("projects") >= 2)
    )


def compare_rankings(pageviews: DataFrame, day: int, window: int = DEFAULTS.window_days, k: int = DEFAULTS.top_k) -> DataFrame:
    """Pages in both the one-day top ``k`` of ``day`` and the window top ``k`` ending with it."""
    short = trending_24h(pageviews, day, k).select(*PAGE_KEY, F.col("rank").alias("rank_24h"))
    long = trending_window(pageviews, day + 1, window, k).select(*PAGE_KEY, F.col("rank").alias("rank_30d"))
    return short.join(long, list(PAGE_KEY)).select(*PAGE_KEY, "rank_24h", "rank_30d")


def rank_changes(rankings: DataFrame) -> DataFrame:
    """Each winner's rank on the previous target day and its movement."""
    prev = rankings.select(
        *PAGE_KEY, (F.col("target_day") + 1).alias("target_day"), F.col("rank").alias("previous_rank")
    )
    joined = rankings.join(prev, [*PAGE_KEY, "target_day"], "left")
    return joined.select(
        "target_day",
        "rank",
        *PAGE_KEY,
        F.col("previous_rank").cast("int").alias("previous_rank"),
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("change"),
    )


def trend_persistence(rankings: DataFrame) -> DataFrame:
    """How many target days each page spends in the rankings, first and last, best rank."""
    return rankings.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("days"),
        F.min("target_day").alias("first_day"),
        F.max("target_day").alias("last_day"),
        F.min("rank").alias("best_rank"),
    )
