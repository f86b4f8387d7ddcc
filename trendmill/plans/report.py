"""Report jobs: readable labels, summaries and answers to report requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, PAGE_KEY, new_work_dir
from trendmill.operators import report, trends
from trendmill.operators.pageday import daily_views
from trendmill.plans.backfill import backfill_24h, backfill_30d, stored_rankings
from trendmill.sources.archive import ReportArchive
from trendmill.sources.tables import DataFolder


def decode_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable title of every distinct raw title of the fact table."""
    return report.decode_titles(DataFolder(spark, data_dir).pageviews)


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles of one project that decode to the same readable title."""
    return report.title_collisions(DataFolder(spark, data_dir).pageviews)


def first_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored summary cut to its first two sentences."""
    return report.first_sentences(DataFolder(spark, data_dir).summaries)


def display_labels(spark: SparkSession, data_dir: str, day: int = 78) -> DataFrame:
    """Readable labels of the one-day top ten of ``day``."""
    ranking = trends.trending_24h(DataFolder(spark, data_dir).pageviews, day)
    return report.with_labels(ranking).select("rank", "projectcode", "page", "label").orderBy("rank")


def request_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report request's target day and first day of its window."""
    return report.request_windows(DataFolder(spark, data_dir).report_requests)


def _answerable(
    spark: SparkSession, data_dir: str, window: int = DEFAULTS.window_days
) -> tuple[DataFrame, dict[int, list[int]], int]:
    """Requests with the reason why one gets no answer, the days asked for by period that have data, and the last loaded day.

    A day has data for period 0 if it is loaded, for period 1 if any day of its
    window is; both lists are bounded by the loaded days.
    """
    t = DataFolder(spark, data_dir)
    loaded = [r.day for r in t.pageviews.select("day").distinct().collect()]
    with_data = {(0, d) for d in loaded} | {(1, d + k) for d in loaded for k in range(1, window + 1)}
    days = spark.createDataFrame(sorted(with_data), "period int, target_day int").withColumn("_data", F.lit(True))
    checked = report.valid_requests(t.report_requests).join(days, ["period", "target_day"], "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_data").isNull(), F.lit("no data")))
    requests = checked.select("request_id", "period", "target_day", reason.alias("reason"))
    asked = requests.where(F.col("reason").isNull()).select("period", "target_day").distinct().collect()
    return requests, {p: sorted(r.target_day for r in asked if r.period == p) for p in (0, 1)}, max(loaded, default=-1)


def publish_rankings(rankings: DataFrame, summaries: DataFrame, archive: ReportArchive) -> None:
    """Turn rankings (with ``period`` and ``target_day``) into reports and store them.

    The rankings are read twice, for the summaries' titles and for the reports, so pass stored ones.
    """
    archive.publish(report.with_summaries(report.with_labels(rankings), summaries))


def report_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None, results_dir: str | None = None, refresh: bool = False
) -> DataFrame:
    """Publish the report of every target day, for one day (period 0) and the trailing window (period 1).

    Rankings come from the stored results under ``results_dir``, which are completed first.  Reports
    already in the archive stay as they are unless ``refresh``.  Returns the whole archive.
    """
    work = new_work_dir(spark, "archive")
    archive = ReportArchive(spark, archive_dir or f"{work}/reports")
    results_dir = results_dir or f"{work}/results"
    rankings = stored_rankings(
        backfill_24h(spark, data_dir, f"{results_dir}/24h", refresh), backfill_30d(spark, data_dir, f"{results_dir}/30d", refresh)
    )
    known = [] if refresh else sorted(archive.published())
    if known:
        done = spark.createDataFrame(known, "period int, target_day int")
        rankings = rankings.join(F.broadcast(done), ["period", "target_day"], "left_anti")  # two rows per loaded day
    publish_rankings(rankings, DataFolder(spark, data_dir).summaries, archive)
    return archive.read()


def trend_report(spark: SparkSession, data_dir: str, k: int = DEFAULTS.top_k, archive_dir: str | None = None) -> DataFrame:
    """Ranked winners for each valid report request, with label, summary and series.

    Answers come from the archive of finished reports.  Only days asked for that it doesn't hold yet
    are ranked, and their reports are published there.  Windows that aren't fully loaded change with
    later loads: they are answered too, but never published.
    """
    requests, asked, last = _answerable(spark, data_dir)
    work = new_work_dir(spark, "report")
    archive = ReportArchive(spark, archive_dir or f"{work}/reports")
    window, known = DEFAULTS.window_days, archive.published()
    full = {0: asked[0], 1: [d for d in asked[1] if window <= d <= last + 1]}
    part = {1: [d for d in asked[1] if d not in set(full[1])]}
    _rank_and_publish(spark, data_dir, {p: [d for d in days if (p, d) not in known] for p, days in full.items()}, archive, k)
    answers = archive.read(full)
    if part[1]:
        partial = ReportArchive(spark, f"{work}/partial")
        _rank_and_publish(spark, data_dir, part, partial, k)
        answers = answers.unionByName(partial.read())
    # at most ``k`` rows per loaded day and period, however many requests ask for one date
    found = requests.where(F.col("reason").isNull()).join(F.broadcast(answers), ["period", "target_day"])
    return found.select("request_id", "rank", "label", "summary", "total_views", "series")


def _rank_and_publish(spark: SparkSession, data_dir: str, wanted: dict[int, list[int]], archive: ReportArchive, k: int) -> None:
    """Rank the listed target days of each period and store their reports."""
    t = DataFolder(spark, data_dir)
    found = []
    if wanted.get(0):
        found.append(trends.rank_days(t.pageviews, k, days=wanted[0]).withColumn("period", F.lit(0)))
    if long := wanted.get(1):
        skip = sorted(set(range(long[0], long[-1] + 1)) - set(long))
        windows = trends.rank_windows(t.pageviews, long[0], long[-1], DEFAULTS.window_days, k, skip=skip)
        found.append(windows.withColumn("period", F.lit(1)))
    if not found:
        return
    rankings = f"{new_work_dir(spark, 'report')}/rankings"
    reduce(DataFrame.unionByName, found).write.parquet(rankings)
    publish_rankings(spark.read.parquet(rankings), t.summaries, archive)


def weekly_report(spark: SparkSession, data_dir: str, k: int = DEFAULTS.top_k, window: int = 7) -> DataFrame:
    """Ranked winners of the ``window`` days before each request's date, with label, summary and series.

    A request's period plays no part.  Dates that don't exist and windows without any row get no answer.
    """
    t = DataFolder(spark, data_dir)
    requests = report.request_windows(t.report_requests).select("request_id", F.col("day_index").alias("target_day"))
    loaded = [r.day for r in t.pageviews.select("day").distinct().collect()]
    with_data = sorted({(d + n,) for d in loaded for n in range(1, window + 1)})
    days = spark.createDataFrame(with_data, "target_day int")
    asked = sorted(r.target_day for r in requests.join(F.broadcast(days), "target_day", "left_semi").select("target_day").distinct().collect())
    first, last = (asked[0], asked[-1]) if asked else (0, 0)
    skip = sorted(set(range(first, last + 1)) - set(asked))
    work = f"{new_work_dir(spark, 'weekly')}/rankings"
    trends.rank_windows(t.pageviews, first, last, window, k, skip=skip).write.parquet(work)
    answers = report.with_summaries(report.with_labels(spark.read.parquet(work)), t.summaries)
    # at most ``k`` rows per loaded day and window, however many requests ask for one date
    found = requests.join(F.broadcast(answers), "target_day")
    return found.select("request_id", "rank", "label", "summary", "total_views", "series")


def period_report(spark: SparkSession, data_dir: str, periods: DataFrame | None = None, k: int = DEFAULTS.top_k) -> DataFrame:
    """Daily views of the leading pages of each period, and of all others combined, for stacked charts.

    ``periods`` has ``from_day`` and ``to_day``; by default the first three months and the quarter.
    A period's rows add up to all views of each of its days.
    """
    if periods is None:
        periods = spark.createDataFrame([(0, 30), (31, 58), (59, 89), (0, 89)], "from_day int, to_day int")
    stored = f"{new_work_dir(spark, 'periods')}/daily"
    daily_views(DataFolder(spark, data_dir).pageviews).select(*PAGE_KEY, "day", "views").write.parquet(stored)
    found = report.with_labels(report.period_series(spark.read.parquet(stored), periods, k))
    label = F.when(F.col("rank") > k, "All others combined!").otherwise(F.col("label"))
    return found.select("from_day", "to_day", "rank", *PAGE_KEY, label.alias("label"), "total_views", "series")


def report_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that get no answer, with the reason: 'date', 'period' or 'no data'."""
    requests, _, _ = _answerable(spark, data_dir)
    return requests.where(F.col("reason").isNotNull()).select("request_id", "reason")


def summary_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per target day, how many one-day winners have an English summary; reuses results in ``out_dir``."""
    winners = report.with_labels(backfill_24h(spark, data_dir, out_dir))
    found = report.summary_lookup(DataFolder(spark, data_dir).summaries, winners).select(
        "title", F.lit(1).alias("_hit")
    )
    joined = winners.join(found, "title", "left")
    return joined.groupBy("target_day").agg(
        F.count("*").alias("winners"), F.count("_hit").alias("with_summary")
    )
