"""Writes that must not lose rows: failed listings, reloads, batches in any order, odd titles."""

from __future__ import annotations

import os

import pytest

from trendmill.functions import dates
from trendmill.plans import ingest, report, trends
from trendmill.sources import changes, results, store

FACT = "projectcode string, page string, views bigint, day int, hour int"
OVERRIDES = "file_name string, replacement_path string, reason string"
FIRST, SECOND = (f"/in/pagecounts-20110103-0{h}0000.gz" for h in (1, 2))


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), "path string, line string")


def stored(spark, path):
    return sorted((r.page, r.views, r.hour) for r in store.FactTable(spark, path).read().collect())


def test_a_failed_listing_leaves_the_table_alone(spark, tmp_dir, monkeypatch):
    path = os.path.join(tmp_dir, "facts")
    row = [("en", "A", 9, 1, 1)]
    store.FactTable(spark, path).replace(spark.createDataFrame(row, FACT))

    def fail(read, path):
        raise ConnectionError("no answer")

    with monkeypatch.context() as m:
        m.setattr(store, "found_files", fail)
        with pytest.raises(ConnectionError):
            store.FactTable(spark, path).merge(spark.createDataFrame([("en", "B", 7, 1, 1)], FACT))
    assert stored(spark, path) == [("A", 9, 1)]


def test_a_reload_replaces_a_files_rows_and_rejects(spark, tmp_dir):
    table, rejects = os.path.join(tmp_dir, "facts"), os.path.join(tmp_dir, "rejects")
    none = spark.createDataFrame([], OVERRIDES)
    ingest.load_lines(spark, lines(spark, (FIRST, "en A 10 1"), (FIRST, "en B 20 1"), (FIRST, "broken"), (SECOND, "en C 30 1")), none, table, rejects)
    ingest.load_lines(spark, lines(spark, (FIRST, "en A 8 1")), none, table, rejects)
    assert stored(spark, table) == [("A", 8, 1), ("C", 30, 2)]
    assert spark.read.parquet(rejects).count() == 0
    ingest.load_lines(spark, lines(spark, (FIRST, "en A 1 1"), (SECOND, "en C 1 1")), none, table, rejects)
    assert stored(spark, table) == []


def test_changes_touch_no_stored_file_until_they_are_compacted(spark, tmp_dir):
    def rows(*made):
        return spark.createDataFrame([("en", *row) for row in made], FACT)

    table = changes.ChangedTable(spark, os.path.join(tmp_dir, "facts"))
    table.replace(rows(("A", 50, 2, 1), ("B", 9, 2, 1), ("A", 7, 3, 1)))
    before = sorted(table.read().inputFiles())
    assert table.compact() == [] and table.change(rows().limit(0), 0) == []
    assert table.change(rows(("A", 20, 2, 1), ("C", 8, 2, 2)), 1) == [2]
    assert table.change(rows(("A", 10, 2, 1)), 2) == [2]
    assert table.change(rows(("A", 10, 2, 1)), 2) == [2]  # a replay
    assert sorted(table.read().inputFiles()) == before
    want = [("A", 20, 1), ("B", 9, 1), ("C", 8, 2)]  # new views win over stored ones, and the largest among them
    assert sorted((r.page, r.views, r.hour) for r in table.current([2]).collect()) == want
    assert table.compact() == [2] and table.compact() == []
    assert stored(spark, table.path) == sorted([*want, ("A", 7, 1)])
    assert len(set(table.read().inputFiles()) & set(before)) == 1  # the day without changes
    table.change(rows(("A", 15, 2, 1)), 3)  # a key keeps the largest views of its generation, also after a merge
    table.change(rows(("B", 6, 2, 1)), 4, generation=1)  # a later load replaces them
    table.change(rows(("C", 7, 2, 2)), 5, generation=2)
    reopened = changes.ChangedTable(spark, table.path)
    assert reopened.compact() == [2]
    assert stored(spark, table.path) == [("A", 7, 1), ("A", 20, 1), ("B", 6, 1), ("C", 7, 2)]


def test_odd_titles_survive_the_stored_results(spark, tmp_dir):
    titles = ["a\rb", 'say "x"', "back\\slash", " outer "]
    pageviews = spark.createDataFrame([("en", t, 10 + k, 5, h) for k, t in enumerate(titles) for h in (1, 2)], FACT)
    pageviews.write.parquet(os.path.join(tmp_dir, "pageviews.parquet"))
    assert {r.page for r in trends.trending_24h(spark, tmp_dir, day=5).collect()} == set(titles)
    assert results.stored_days(spark, os.path.join(tmp_dir, "missing")) == []


def test_file_times_do_not_depend_on_the_session_zone(spark):
    name = spark.createDataFrame([("pagecounts-20110327-020000.gz",), ("pagecounts-20110229-020000.gz",)], "n string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", z)
            got = name.select(dates.file_hour_timestamp("n").cast("string").alias("h"), dates.file_exact_timestamp("n").cast("string").alias("s")).collect()
            assert [tuple(r) for r in got] == [("2011-03-27 02:00:00", "2011-03-27 02:00:00"), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_far_requests_are_rejected_without_being_ranked(spark, tmp_dir):
    spark.createDataFrame([("en", "A", 9, 5, 1), ("en", "A", 12, 5, 2)], FACT).write.parquet(f"{tmp_dir}/pageviews.parquet")
    asked = [(1, "6/1/2011", 0), (2, "1/1/9999", 1), (3, "31/2/2011", 0), (4, "6/1/2011", 7), (5, "8/1/2011", 1)]
    requests = spark.createDataFrame(asked, "request_id bigint, day string, period int").selectExpr("*", "timestamp_ntz'2011-04-01 00:00:00' AS requested_at")
    requests.write.parquet(f"{tmp_dir}/report_requests.parquet")
    spark.createDataFrame([], "lang string, title string, text string").write.parquet(f"{tmp_dir}/summaries.parquet")
    rejects = {r.request_id: r.reason for r in report.report_request_rejects(spark, tmp_dir).collect()}
    assert rejects == {2: "no data", 3: "date", 4: "period"}
    assert {r.request_id for r in report.trend_report(spark, tmp_dir).collect()} == {1, 5}


def test_watched_and_late_hour_rankings(spark, tmp_dir):
    rows = [("en", "A", 9, 5, 1), ("en", "A", 10, 5, 20), ("en", "A", 30, 5, 22), ("de", "B", 50, 5, 21)]
    spark.createDataFrame(rows, FACT).write.parquet(f"{tmp_dir}/pageviews.parquet")
    spark.createDataFrame([("A", None), ("A", "en"), ("B", "en")], "page string, projectcode string").write.parquet(f"{tmp_dir}/watch_pages.parquet")
    late = trends.trending_hot_hours(spark, tmp_dir).orderBy("rank").collect()
    assert [(r.page, r.total_views, list(r.series)) for r in late] == [("A", 40, [0, 0, 10, 0, 30, 0]), ("B", 50, [0, 0, 0, 50, 0, 0])]
    assert late[0].score == pytest.approx(20 / 2 / 40**0.5)
    assert [(r.period, r.page, r.total_views) for r in trends.watched_trends(spark, tmp_dir).collect()] == [(0, "A", 49)]
