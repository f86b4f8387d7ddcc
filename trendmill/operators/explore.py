"""Exploration of the fact table: filters, counts and rollups.

Filters on time are also expressed on ``day`` so they reach the scan and prune
partitions before the exact timestamp test runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import PAGE_KEY
from trendmill.functions import dates
from trendmill.operators.pageday import HOURS, daily_views, dealt_by_page, distinct_keys, hour_matrix
from trendmill.operators.trends import top_k_per
from trendmill.sources.store import FACT_COLUMNS


def with_timestamp(pageviews: DataFrame) -> DataFrame:
    """``projectcode, page, views, ts``: the hour as a timestamp without zone."""
    return pageviews.select("projectcode", "page", "views", dates.hour_timestamp("day", "hour").alias("ts"))


def filter_day_range(pageviews: DataFrame, first: int, last: int) -> DataFrame:
    """Stored rows with ``first <= day <= last``, repeats kept."""
    return pageviews.where(F.col("day").between(first, last)).select(*FACT_COLUMNS)


def filter_after(pageviews: DataFrame, t: str) -> DataFrame:
    """Stored rows strictly after timestamp ``t``, repeats kept."""
    near = pageviews.where(F.col("day") >= dates.timestamp_day(t))
    return with_timestamp(near).where(F.col("ts") > F.to_timestamp_ntz(F.lit(t)))


def filter_period(pageviews: DataFrame, a: str, b: str) -> DataFrame:
    """Stored rows with ``a < ts < b`` (both ends open), repeats kept."""
    near = pageviews.where(F.col("day").between(dates.timestamp_day(a), dates.timestamp_day(b)))
    ts = F.col("ts")
    return with_timestamp(near).where((ts > F.to_timestamp_ntz(F.lit(a))) & (ts < F.to_timestamp_ntz(F.lit(b))))


def watched(pageviews: DataFrame, watch: DataFrame) -> DataFrame:
    """Stored rows whose title is on the watch list, tied to the row's project or to any.

    A semi join emits each stored row once however many watch rows match.
    """
    w = watch.select(F.col("page").alias("_wpage"), F.col("projectcode").alias("_wproject"))
    cond = (F.col("page") == F.col("_wpage")) & (
        F.col("_wproject").isNull() | (F.col("_wproject") == F.col("projectcode"))
    )
    return pageviews.join(w, cond, "left_semi")


def count_by_time(pageviews: DataFrame) -> DataFrame:
    """Distinct pages recorded in each loaded hour."""
    keys = distinct_keys(pageviews)
    return keys.groupBy("day", "hour").agg(F.count("*").alias("pages")).select(
        dates.hour_timestamp("day", "hour").alias("ts"), "pages"
    )


def views_by_time_page(pageviews: DataFrame) -> DataFrame:
    """Views per hour and title, summed across projects."""
    keys = distinct_keys(pageviews)
    return keys.groupBy("day", "hour", "page").agg(F.sum("views").alias("views")).select(
        dates.hour_timestamp("day", "hour").alias("ts"), "page", "views"
    )


def count_by_page(pageviews: DataFrame, a: str, b: str) -> DataFrame:
    """Hourly keys per title with ``a < ts < b``, across projects."""
    near = pageviews.where(F.col("day").between(dates.timestamp_day(a), dates.timestamp_day(b)))
    keys = distinct_keys(near)
    ts = dates.hour_timestamp("day", "hour")
    inside = keys.where((ts > F.to_timestamp_ntz(F.lit(a))) & (ts < F.to_timestamp_ntz(F.lit(b))))
    return inside.groupBy("page").agg(F.count("*").alias("hours"))


def count_rows(pageviews: DataFrame) -> DataFrame:
    """Per day: stored rows, distinct ``(projectcode, page, hour)`` and distinct pages.

    Rolled up page-day first (copies and distinct hours, at most 24 per
    group), then per day, so no exact distinct count spans a whole day.
    """
    per_page = pageviews.groupBy(*PAGE_KEY, "day").agg(
        F.count("*").alias("copies"), F.size(F.collect_set("hour")).alias("hours")
    )
    return per_page.groupBy("day").agg(
        F.sum("copies").alias("stored_rows"),
        F.sum("hours").cast("bigint").alias("keys"),
        F.count("*").alias("pages"),
    )


def distinct_pages(pageviews: DataFrame, day: int) -> DataFrame:
    """Distinct ``(projectcode, page)`` with a row on ``day``."""
    return pageviews.where(F.col("day") == day).select(*PAGE_KEY).distinct()


def preview_rows(pageviews: DataFrame, day: int, n: int = 10) -> DataFrame:
    """The first ``n`` keys of ``day`` by projectcode, page and hour."""
    keys = distinct_keys(pageviews.where(F.col("day") == day))
    return keys.orderBy("projectcode", "page", "hour").limit(n)


def month_day(pageviews: DataFrame) -> DataFrame:
    """Calendar date, month and day of month of each loaded day number."""
    days = pageviews.select("day").distinct()
    date = dates.day_to_date("day")
    return days.select("day", date.alias("date"), F.month(date).alias("month"), F.dayofmonth(date).alias("day_of_month"))


def daily_page_views(pageviews: DataFrame) -> DataFrame:
    """Daily views and hours with a row, per page and day."""
    return daily_views(pageviews).withColumn("hours", F.col("hours").cast("int"))


def period_series(pageviews: DataFrame, first: int, last: int) -> DataFrame:
    """Daily views per page for days ``first .. last``; days without rows are absent."""
    rows = pageviews.where(F.col("day").between(first, last))
    return daily_views(rows).select(*PAGE_KEY, "day", "views")


def daily_delta(pageviews: DataFrame) -> DataFrame:
    """Each page's daily views minus those of its previous day with a row."""
    daily = daily_views(pageviews)
    w = Window.partitionBy(*PAGE_KEY).orderBy("day")
    return daily.select(*PAGE_KEY, "day", "views", (F.col("views") - F.lag("views").over(w)).alias("diff"))


def traffic_drivers(pageviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pages of each project whose views changed most since the last loaded day before.

    Every page-day counts for its own day and, as previous views, for the next loaded one, so pages
    that appear or vanish need no outer join.  ``project_change`` is over all pages of the project.
    """
    daily = daily_views(dealt_by_page(pageviews)).select(*PAGE_KEY, "day", "views")
    days = pageviews.select("day").distinct()  # one row per loaded day
    order = Window.orderBy("day")
    days = days.select("day", F.lag("day").over(order).alias("previous_day"), F.lead("day").over(order).alias("next_day"))
    none = F.lit(0).cast("bigint")
    now = F.struct("day", "previous_day", "views", none.alias("previous_views"))
    later = F.struct(F.col("next_day").alias("day"), F.col("day").alias("previous_day"), none.alias("views"), F.col("views").alias("previous_views"))
    counted = daily.join(F.broadcast(days), "day").select(*PAGE_KEY, F.inline(F.array(now, later)))
    counted = counted.where(F.col("day").isNotNull() & F.col("previous_day").isNotNull())
    pages = counted.groupBy(*PAGE_KEY, "day", "previous_day").agg(F.sum("previous_views").alias("previous_views"), F.sum("views").alias("views"))
    pages = pages.withColumn("change", F.col("views") - F.col("previous_views"))
    projects = pages.groupBy("projectcode", "day").agg(F.sum("change").alias("project_change"))
    drivers = top_k_per(pages.where("change != 0"), ["day", "projectcode"], k, [F.desc(F.abs("change")), F.asc("page")])
    return drivers.join(projects, ["projectcode", "day"]).select(
        "day", "projectcode", "rank", "page", "previous_day", "previous_views", "views", "change", "project_change"
    )


def hourly_delta(pageviews: DataFrame) -> DataFrame:
    """Each key's change against the page's previous hour with a row on the same day,
    its recency weight ``1 / (24 - hour)`` and weighted delta.

    Works from the page-day matrix, so the day's hours arrive together and no
    window sort is needed.
    """
    m = hour_matrix(pageviews)
    pts = F.filter(
        F.transform("hours", lambda v, i: F.struct(i.alias("hour"), v.alias("views"))),
        lambda p: p["views"].isNotNull(),
    )
    with_prev = F.transform(
        pts,
        lambda p, i: F.struct(
            p["hour"].alias("hour"),
            p["views"].alias("views"),
            F.when(i > 0, p["views"] - F.get(pts, i - 1)["views"]).alias("diff"),
        ),
    )
    rows = m.select(*PAGE_KEY, "day", F.explode(with_prev).alias("r")).select(*PAGE_KEY, "day", "r.*")
    coef = F.lit(1.0) / (F.lit(HOURS) - F.col("hour")).cast("double")
    return rows.select(
        *PAGE_KEY, "day", "hour", "views", "diff", coef.alias("coef"), (F.col("diff") * coef).alias("sub_score")
    )


def project_daily_views(pageviews: DataFrame) -> DataFrame:
    """Total views and distinct pages per project and day."""
    return daily_views(pageviews).groupBy("projectcode", "day").agg(
        F.sum("views").alias("views"), F.count("*").alias("pages")
    )


def top_pages_by_views(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed pages of each day, by volume."""
    daily = daily_views(pageviews)
    w = Window.partitionBy("day").orderBy(F.desc("views"), "projectcode", "page")
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", *PAGE_KEY, "views")


def hourly_profile(pageviews: DataFrame) -> DataFrame:
    """Share of each project's views in each hour of the day, over all days."""
    keys = distinct_keys(pageviews)
    per_hour = keys.groupBy("projectcode", "hour").agg(F.sum("views").alias("views"))
    total = F.sum("views").over(Window.partitionBy("projectcode"))
    return per_hour.select("projectcode", "hour", "views", F.try_divide(F.col("views"), total).alias("share"))


def new_pages(pageviews: DataFrame, day: int) -> DataFrame:
    """Pages with rows on ``day`` and none before, with their views that day.

    One aggregation per page over days up to ``day``: its first day and, for
    ``day`` itself, the largest views of each hour.
    """
    rows = pageviews.where(F.col("day") <= day)
    on_day = F.col("day") == day
    slots = [F.max(F.when(on_day & (F.col("hour") == h), F.col("views"))).alias(f"_h{h}") for h in range(HOURS)]
    per_page = rows.groupBy(*PAGE_KEY).agg(F.min("day").alias("_first"), *slots)
    views = F.aggregate(
        F.array(*[f"_h{h}" for h in range(HOURS)]),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint")),
    )
    return per_page.where(F.col("_first") == day).select(*PAGE_KEY, views.alias("views"))


def sustained_risers(pageviews: DataFrame, k: int = 5) -> DataFrame:
    """Runs of at least ``k`` consecutive days on which a page's daily views rose."""
    daily = daily_views(pageviews).select(*PAGE_KEY, "day", "views")
    w = Window.partitionBy(*PAGE_KEY).orderBy("day")
    rising = (F.lag("day").over(w) == F.col("day") - 1) & (F.col("views") > F.lag("views").over(w))
    flagged = daily.withColumn("_start", F.when(rising, 0).otherwise(1))
    runs = flagged.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy(*PAGE_KEY, "_run").agg(
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
        F.count("*").cast("int").alias("days"),
        (F.max_by("views", "day") - F.min_by("views", "day")).alias("gain"),
    )
    return grouped.where(F.col("days") >= k).select(*PAGE_KEY, "start_day", "end_day", "days", "gain")


def watch_series(pageviews: DataFrame, watch: DataFrame) -> DataFrame:
    """Daily views of every watched page over all loaded days."""
    return daily_views(watched(pageviews, watch)).select(*PAGE_KEY, "day", "views")


def key_duplicates(pageviews: DataFrame) -> DataFrame:
    """Keys stored more than once, with copies and the spread of their views."""
    return (
        pageviews.groupBy("projectcode", "page", "day", "hour")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("views").alias("distinct_views"),
            F.min("views").alias("min_views"),
            F.max("views").alias("max_views"),
        )
        .where(F.col("copies") > 1)
    )
