"""Reports are published once, answer requests without ranking again, and follow the winners' later days."""

from __future__ import annotations

import pytest

from trendmill.operators import trends as ranking
from trendmill.operators import weighting, winners
from trendmill.plans import backfill, report, trends
from trendmill.sources.archive import ReportArchive

FACT = "projectcode string, page string, views bigint, day int, hour int"


@pytest.fixture()
def folder(spark, tmp_dir):
    """Days 0 to 33 without day 32; a page that rises daily, one seen on two days, one seen once."""
    rows = [("en", "Rising_%C3%A9", 10 + d, d, h) for d in range(34) if d != 32 for h in (1, 5)]
    rows += [("de", "Short", 40, 29, 3), ("de", "Short", 90, 29, 4), ("de", "Short", 8, 33, 4), ("fr", "Once", 500, 10, 0)]
    spark.createDataFrame(rows, FACT).write.parquet(f"{tmp_dir}/pageviews.parquet")
    texts = [("en", "Rising é", "One. Two! Three."), ("en", "Rising é", "Same title, later text."), ("en", "Short", None)]
    spark.createDataFrame(texts, "lang string, title string, text string").write.parquet(f"{tmp_dir}/summaries.parquet")
    asked = [(1, "30/1/2011", 0), (2, "3/2/2011", 1), (3, "5/2/2011", 1), (4, "30/1/2011", 0)]
    requests = spark.createDataFrame(asked, "request_id bigint, day string, period int")
    requests.selectExpr("*", "timestamp_ntz'2011-04-01 00:00:00' AS requested_at").write.parquet(f"{tmp_dir}/report_requests.parquet")
    return tmp_dir


def test_the_archive_holds_every_ranking_and_answers_requests_alone(spark, folder, monkeypatch):
    archive, results = f"{folder}/archive", f"{folder}/results"
    reports = report.report_archive(spark, folder, archive, results).collect()
    expected = {(0, r.target_day, r.rank): r for r in backfill.backfill_24h(spark, folder).collect()}
    expected |= {(1, r.target_day, r.rank): r for r in backfill.backfill_30d(spark, folder).collect()}
    assert {(r.period, r.target_day, r.rank) for r in reports} == set(expected) and len(reports) == len(expected)
    for r in reports:
        ranked = expected[r.period, r.target_day, r.rank]
        assert (r.total_views, r.series) == (ranked.total_views, ranked.series)
        assert (r.label, r.summary) == {
            "Rising_%C3%A9": ("Rising é (en)", "One. Two!"), "Short": ("Short (de)", "no sum up"), "Once": ("Once (fr)", "no sum up"),
        }[ranked.page]

    def fail(*args, **kwargs):
        raise AssertionError("a stored day was ranked again")

    fresh = sorted(map(tuple, report.trend_report(spark, folder).collect()))
    requests = spark.read.parquet(f"{folder}/report_requests.parquet").where("request_id != 3")  # its window isn't fully loaded
    requests.write.parquet(f"{folder}/again/report_requests.parquet")
    for name in ("pageviews", "summaries"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{folder}/again/{name}.parquet")
    with monkeypatch.context() as m:
        m.setattr(ranking, "rank_days", fail)
        m.setattr(ranking, "rank_windows", fail)
        stored = sorted(map(tuple, report.trend_report(spark, f"{folder}/again", archive_dir=archive).collect()))
    assert stored == [r for r in fresh if r[0] != 3]
    assert {r[0] for r in fresh} == {1, 2, 3, 4}


def test_a_report_publishes_full_windows_only(spark, folder):
    archive = f"{folder}/archive"
    report.trend_report(spark, folder, archive_dir=archive).collect()
    assert ReportArchive(spark, archive).published() == {(0, 29), (1, 33)}


def test_publishing_replaces_only_the_days_it_holds(spark, tmp_dir):
    archive = ReportArchive(spark, f"{tmp_dir}/archive")
    assert archive.published() == set() and archive.read().collect() == []
    columns = "period int, target_day int, rank int, label string, summary string, total_views bigint, series array<bigint>"
    archive.publish(spark.createDataFrame([(0, 1, 1, "A", "a", 1, [1]), (1, 1, 1, "B", "b", 2, [2]), (0, 2, 1, "C", "c", 3, [3])], columns))
    archive.publish(spark.createDataFrame([(0, 1, 1, "D", "d", 4, [4])], columns))
    assert {(r.period, r.target_day, r.label) for r in archive.read().collect()} == {(0, 1, "D"), (1, 1, "B"), (0, 2, "C")}
    assert [r.label for r in archive.read({0: [2], 1: []}).collect()] == ["C"]


def test_aftermath_tells_unloaded_days_from_days_without_rows(spark, folder):
    rows = {(r.target_day, r.page): r for r in backfill.trend_aftermath(spark, folder).collect()}
    short = rows[29, "Short"]
    assert (short.previous_views, short.day_views, short.week_after, short.half_life) == (0, 130, 8, 1)
    rising = rows[31, "Rising_%C3%A9"]  # day 32 isn't loaded
    assert (rising.previous_views, rising.day_views, rising.week_after, rising.half_life) == (80, 82, 86, None)
    last = rows[33, "Short"]
    assert (last.previous_views, last.day_views, last.week_after, last.half_life) == (None, 8, None, None)


def test_companions_follow_the_winners_hours(spark, tmp_dir):
    shapes = {"Lead": [10, 20, 80], "Twin": [20, 40, 160], "Late": [7, 7, 30], "Falling": [90, 20, 10], "Flat": [9, 9, 9]}
    rows = [("en", page, v, 3, h) for page, views in shapes.items() for h, v in enumerate(views, 20)]
    spark.createDataFrame([*rows, ("en", "Other_day", 50, 4, 1)], FACT).write.parquet(f"{tmp_dir}/pageviews.parquet")
    got = backfill.trend_companions(spark, tmp_dir).collect()
    of_lead = [r.companion_page for r in sorted(got, key=lambda r: r.companion_rank) if r.page == "Lead"]
    assert of_lead == ["Twin", "Late"]  # falling and flat pages don't rise
    assert next(r.similarity for r in got if (r.page, r.companion_page) == ("Lead", "Twin")) == 1.0
    assert {r.target_day for r in got} == {3}


def test_a_shape_takes_the_mean_once_and_not_for_every_hour(spark):
    steep, flat, none = [0] * 22 + [10, 80], [7] * 24, [None] * 24
    rows = spark.createDataFrame([(steep,), (flat,), (none,), (None,)], "series array<bigint>")
    shaped = rows.select(winners.unit_shape("series").alias("shape"))
    mean = sum(steep) / 24
    length = sum((v - mean) ** 2 for v in steep) ** 0.5
    assert [r.shape for r in shaped.collect()] == [pytest.approx([(v - mean) / length for v in steep]), None, None, None]
    plan = shaped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(series") == 2  # for the length, and for the scaled series


def test_a_filter_on_the_score_reads_the_hours_once_for_growth_and_once_for_views(spark):
    rows = [("en", "A", 10, 2, 3), ("en", "A", 30, 2, 9), ("en", "A", 20, 2, 9), ("en", "A", None, 2, 11), ("en", "B", 9, 2, 1), (None, None, 5, 2, 1)]
    scored = ranking.day_scores(spark.createDataFrame(rows, FACT))
    got = {r.page: (r.total_views, r.score) for r in scored.collect()}
    assert got == {"A": (40, pytest.approx(20 / 15 / 40**0.5)), "B": (9, None), None: (5, None)}
    rising = scored.where("score > 0").select("page")
    assert [r.page for r in rising.collect()] == ["A"]
    assert rising._jdf.queryExecution().optimizedPlan().toString().count("filter(transform(") <= 2


def test_weightings_are_summed_side_by_side(spark):
    rows = [("en", "A", 5, 1, 70, 40), ("en", "A", 5, 2, 30, None), ("en", "B", 5, 3, 9, None), (None, None, 5, 1, 4, None)]
    changes = spark.createDataFrame(rows, "projectcode string, page string, target_day int, age int, views bigint, change bigint")
    entries = [("x", 1, 2.0), ("x", 1, 1.0), ("x", 2, None), (None, 2, 1.0), ("unused", 9, 1.0)]
    weights = spark.createDataFrame(entries, "weighting string, age int, coef double")
    ranked = weighting.rank_weighted(changes, weights)
    got = {(r.weighting, r.page): (r["rank"], r.total_views, r.score) for r in ranked.collect()}
    assert got == {("x", "A"): (1, 140, pytest.approx(120 / 140**0.5)), ("x", None): (2, 8, None), (None, "A"): (1, 30, None)}
    assert "Aggregate [weighting" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert weighting.rank_weighted(changes, weights.limit(0)).collect() == []


def test_custom_weights_drop_ages_without_coefficient(spark, tmp_dir):
    rows = [("en", "A", 10, 2, 20), ("en", "A", 30, 2, 22), ("en", "A", 70, 2, 23), ("en", "B", 9, 2, 1)]
    spark.createDataFrame(rows, FACT).write.parquet(f"{tmp_dir}/pageviews.parquet")
    weights = spark.createDataFrame([("last", 1, 2.0), ("old", 4, 1.0), ("old", 2, None)], "weighting string, age int, coef double")
    got = {(r.weighting, r.page): (r.total_views, r.score) for r in trends.trending_weighted(spark, tmp_dir, weights).collect()}
    assert got == {("last", "A"): (70, pytest.approx(80 / 70**0.5)), ("old", "A"): (10, None)}


def test_recent_weights_give_the_standard_rankings(spark, folder):
    weighted = trends.trending_weighted(spark, folder).where("weighting = 'recent'").collect()
    standard = backfill.stored_rankings(backfill.backfill_24h(spark, folder), backfill.backfill_30d(spark, folder)).collect()
    key = lambda r: (r.period, r.target_day, r["rank"], r.projectcode, r.page, r.total_views)
    scores = {key(r): r.score for r in standard}
    assert {key(r) for r in weighted} == set(scores)
    assert all(scores[key(r)] == (r.score if r.score is None else pytest.approx(r.score)) for r in weighted)


def test_weekly_reports_hold_the_ranking_of_the_week_before(spark, folder):
    got = report.weekly_report(spark, folder).collect()
    assert {r.request_id for r in got} == {1, 2, 3, 4}
    for request, day in ((1, 29), (2, 33), (3, 35), (4, 29)):
        own = sorted((r["rank"], r.total_views, r.series) for r in got if r.request_id == request)
        assert own == [(r["rank"], r.total_views, r.series) for r in trends.trending_7d(spark, folder, day).collect()]
    assert {(r.label, r.summary) for r in got} == {("Rising é (en)", "One. Two!"), ("Short (de)", "no sum up")}


def test_no_weekly_report_without_a_date_or_rows(spark, folder):
    asked = [(1, "31/2/2011", 0), (2, None, 1), (3, "1/1/2030", None), (4, "1/1/2011", 0)]
    requests = spark.createDataFrame(asked, "request_id bigint, day string, period int")
    requests = requests.selectExpr("*", "timestamp_ntz'2011-04-01 00:00:00' AS requested_at")
    requests.write.mode("overwrite").parquet(f"{folder}/report_requests.parquet")
    assert report.weekly_report(spark, folder).collect() == []
