"""Report tables: readable labels, summaries and answers to report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import PAGE_KEY
from trendmill.functions import dates, titles
from trendmill.operators.trends import top_k_per


def decode_titles(pageviews: DataFrame) -> DataFrame:
    """Readable title of every distinct raw title."""
    pages = pageviews.select("page").distinct()
    return pages.select("page", titles.decode_title("page").alias("title"))


def title_collisions(pageviews: DataFrame) -> DataFrame:
    """Distinct raw titles of one project that decode to the same readable title."""
    pages = pageviews.select("projectcode", "page").distinct()
    decoded = pages.withColumn("title", titles.decode_title("page"))
    grouped = decoded.groupBy("projectcode", "title").agg(
        F.array_sort(F.collect_list("page")).alias("pages"), F.count("*").cast("int").alias("n")
    )
    return grouped.where(F.col("n") >= 2)


def with_labels(ranking: DataFrame) -> DataFrame:
    """Add ``title`` (decoded) and ``label`` = ``title (projectcode)``."""
    out = ranking.withColumn("title", titles.decode_title("page"))
    return out.withColumn("label", titles.display_label("title", "projectcode"))


def first_sentences(summaries: DataFrame) -> DataFrame:
    """Every summary cut to its first two sentences."""
    return summaries.select("lang", "title", titles.first_sentences("text").alias("summary"))


def summary_lookup(
    summaries: DataFrame, wanted_titles: DataFrame, lang: str = "en"
) -> DataFrame:
    """``title, summary`` for the wanted titles that have a summary in ``lang``.

    Several rows for one title resolve to the least text in code-point order.
    The summaries are first cut down to the wanted titles by a semi join.
    """
    cand = summaries.where((F.col("lang") == lang) & F.col("text").isNotNull())
    titles_wanted = wanted_titles.select("title").distinct()
    cand = cand.join(titles_wanted, "title", "left_semi")
    best = cand.groupBy("title").agg(F.min("text").alias("text"))
    return best.select("title", titles.first_sentences("text").alias("summary"))


def with_summaries(labelled: DataFrame, summaries: DataFrame, lang: str = "en") -> DataFrame:
    """Add each row's summary, or the placeholder when its title has none."""
    found = summary_lookup(summaries, labelled, lang)
    out = labelled.join(found, "title", "left")
    return out.withColumn("summary", F.coalesce("summary", F.lit(titles.NO_SUMMARY)))


def period_series(daily: DataFrame, periods: DataFrame, k: int = 10) -> DataFrame:
    """Daily views of each period's ``k`` most viewed pages, and of all its other pages together.

    ``daily`` has one row per page and day and is read twice, so pass a stored table.  ``periods``
    (``from_day``, ``to_day``, both included) may overlap; it is a form's short list and is
    broadcast, with one row per loaded day of each period.  The others' row has rank ``k + 1`` and no page.
    """
    ends = ["from_day", "to_day"]
    loaded = daily.select("day").distinct()
    days = F.broadcast(loaded).join(periods.select(*ends), F.col("day").between(F.col("from_day"), F.col("to_day")))
    views = daily.select(*PAGE_KEY, "day", "views").join(F.broadcast(days), "day")
    totals = views.groupBy(*ends, *PAGE_KEY).agg(F.sum("views").alias("total"))
    leaders = top_k_per(totals, ends, k, [F.desc("total"), F.asc("projectcode"), F.asc("page")]).drop("total")
    placed = views.join(F.broadcast(leaders), [*ends, *PAGE_KEY], "left")  # at most ``k`` rows per period
    own = [F.when(F.col("rank").isNotNull(), F.col(c)).alias(c) for c in PAGE_KEY]
    group = [*ends, "rank", *PAGE_KEY]
    by_day = placed.select(*ends, F.coalesce("rank", F.lit(k + 1)).alias("rank"), *own, "day", "views")
    by_day = by_day.groupBy(*group, "day").agg(F.sum("views").alias("views"))
    found = by_day.groupBy(*group).agg(
        F.sum("views").alias("total_views"), F.map_from_entries(F.collect_list(F.struct("day", "views"))).alias("_views")
    )
    series = F.transform(F.sequence("from_day", "to_day"), lambda d: F.coalesce(F.try_element_at("_views", d), F.lit(0).cast("bigint")))
    return found.select(*group, "total_views", series.alias("series"))


def request_windows(requests: DataFrame) -> DataFrame:
    """Each request's target day number and first day of its window."""
    day = dates.request_day("day")
    out = requests.select("request_id", day.alias("day_index"), "period")
    return out.select("request_id", "day_index", dates.window_start(F.col("day_index"), F.col("period")).alias("window_start"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """``request_id, target_day, period, reason``: reason NULL when answerable by date and period."""
    day = dates.request_day("day")
    reason = F.when(day.isNull(), "date").when(~F.col("period").isin(0, 1) | F.col("period").isNull(), "period")
    return requests.select("request_id", day.alias("target_day"), "period", reason.alias("reason"))
