"""Jobs without reference SQL, checked against plain-Python computations of
the same rules over the test tables (small scale and the dirty copy)."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from urllib.parse import unquote

import duckdb
import pytest

from trendmill.operators import patterns, sketches
from trendmill.plans import explore, ingest, report, trends

FOLDERS = ["sf0.001", "odd"]


def folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} is not in TEST_DATA_DIR")
    return path


def table(path, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{path}/{name}.parquet')").fetchall()


def py_decode(page: str) -> str:
    text = page.replace("_", " ").replace("+", "%2B")
    text = re.sub(r"%(?![0-9A-Fa-f]{2})", "%25", text)
    return unquote(text, encoding="utf-8", errors="replace")


def py_first_sentences(text):
    if text is None:
        return None
    m = re.match(r"(?s)^(.*?[.!?](?=[ \t\n\x0b\f\r]|\Z).*?[.!?](?=[ \t\n\x0b\f\r]|\Z))", text)
    return m.group(1) if m else text


def keys_max(rows):
    best = {}
    for p, page, views, day, hour in rows:
        k = (p, page, day, hour)
        best[k] = max(best.get(k, views), views)
    return best


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_title(spark, data_root, name):
    path = folder(data_root, name)
    got = dict(report.decode_title(spark, path).collect())
    pages = {r[1] for r in table(path, "pageviews")}
    assert got == {p: py_decode(p) for p in pages}


@pytest.mark.parametrize("name", FOLDERS)
def test_title_collisions(spark, data_root, name):
    path = folder(data_root, name)
    groups = defaultdict(set)
    for p, page, *_ in table(path, "pageviews"):
        groups[(p, py_decode(page))].add(page)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.projectcode, r.title): r.pages for r in report.title_collisions(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_display_labels(spark, data_root, name):
    path = folder(data_root, name)
    got = report.display_labels(spark, path).collect()
    for r in got:
        assert r.label == f"{py_decode(r.page)} ({r.projectcode})"
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def py_request_day(s):
    if s is None:
        return None
    s = s.strip(" ")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
    if not m:
        return None
    import datetime as dt

    try:
        d = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    return (d - dt.date(2011, 1, 1)).days


@pytest.mark.parametrize("name", FOLDERS)
def test_trend_report(spark, data_root, name, tmp_dir):
    path = folder(data_root, name)
    summaries = defaultdict(list)
    for lang, title, text in table(path, "summaries"):
        if lang == "en" and text is not None:
            summaries[title].append(text)
    cache = {}
    want = {}
    for rid, day, period, _ in table(path, "report_requests"):
        d = py_request_day(day)
        if d is None or period not in (0, 1):
            continue
        if (period, d) not in cache:
            job = trends.trending_24h if period == 0 else trends.trending_30d
            cache[(period, d)] = job(spark, path, day=d, out_dir=os.path.join(tmp_dir, f"{period}-{d}")).collect()
        for r in cache[(period, d)]:
            title = py_decode(r.page)
            texts = summaries.get(title)
            summary = py_first_sentences(min(texts)) if texts else "no sum up"
            want[(rid, r["rank"])] = (f"{title} ({r.projectcode})", summary, r.total_views, list(r.series))
    got = {(r.request_id, r["rank"]): (r.label, r.summary, r.total_views, list(r.series)) for r in report.trend_report(spark, path).collect()}
    assert got == want
    rejects = dict(report.report_request_rejects(spark, path).collect())
    answered = {rid for rid, _ in want}
    for rid, day, period, _ in table(path, "report_requests"):
        assert (rid in answered) != (rid in rejects)


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_pages(spark, data_root, name):
    path = folder(data_root, name)
    exact = defaultdict(set)
    for p, page, views, day, hour in table(path, "pageviews"):
        exact[(p, day)].add(page)
    got = {(r.projectcode, r.day): r.pages for r in explore.approx_distinct_pages(spark, path).collect()}
    assert set(got) == set(exact)
    for k, pages in exact.items():
        n = len(pages)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.03 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_view_quantiles(spark, data_root, name):
    path = folder(data_root, name)
    per_project = defaultdict(list)
    for (p, _, _, _), v in keys_max(table(path, "pageviews")).items():
        per_project[p].append(v)
    got = {r.projectcode: (r.p50, r.p90, r.p99) for r in explore.approx_view_quantiles(spark, path).collect()}
    assert set(got) == set(per_project)
    for p, values in per_project.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[p]):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def made(spark, rows):
    return spark.createDataFrame(rows, "projectcode string, page string, views bigint, day int, hour int")


def test_forecast_continues_a_straight_line_and_covers_every_page(spark):
    rows = [("en", "line", 10 + 5 * d, d, 3) for d in range(30)] + [("en", "old", 7, 2, 0)]
    got = {r.page: r for r in patterns.views_forecast(made(spark, rows)).collect()}
    assert got["line"].forecast == pytest.approx(160) and got["line"].day == 30
    assert got["old"].forecast == pytest.approx(7) and got["old"].days_used == 1


def test_forecast_of_an_old_rise_stays_near_the_last_views(spark):
    rows = [("en", "gone", 10, 0, 3), ("en", "gone", 100, 1, 3), ("en", "back", 10, 87, 3), ("en", "back", 100, 88, 3), ("en", "now", 5, 89, 3)]
    got = {r.page: r.forecast for r in patterns.views_forecast(made(spark, rows)).collect()}
    assert got["gone"] == pytest.approx(100) and got["back"] == pytest.approx(145)


def test_heavy_hitters_within_bounds_when_pages_outnumber_the_counters(spark):
    # 40 counters a day for 3,000 pages in several tasks: the summaries must drop most pages
    rows = [("en", f"P{p}", 1 + 60_000 // (1 + p) ** 2 + 7 * d, d, h) for d in (0, 1) for p in range(3000) for h in (1, 2)]
    rows += [("en", "P0", 9, 0, 1)]  # a repeated key counts once, with its largest views
    totals, views = defaultdict(int), defaultdict(int)
    for (_, page, day, _), v in keys_max([(p, t, v, d, h) for p, t, v, d, h in rows]).items():
        totals[day] += v
        views[day, page] += v
    found = sketches.heavy_hitters(made(spark, rows).repartition(5), min_share=0.1).collect()
    got = {(r.day, r.page): r.views for r in found}
    assert len(got) == len(found) and got
    assert {k for k, v in views.items() if v >= 0.1 * totals[k[0]]} <= set(got)
    for key, estimate in got.items():
        assert views[key] >= 0.075 * totals[key[0]]
        assert 0 <= views[key] - estimate <= 0.025 * totals[key[0]]


def test_a_spike_scores_highest_and_every_hour_has_a_score(spark):
    rows = [("en", "a", 50 + d % 3, d, h) for d in range(4) for h in (1, 2)] + [("en", "a", 500, 4, 1), ("en", "one", 9, 0, 0)]
    got = patterns.anomaly_hours(made(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.z_score is not None for r in got)
    top = max(got, key=lambda r: r.z_score)
    assert (top.views, top.day) == (500, 4) and top.z_score > 10


def test_clusters_tell_shapes_apart_and_cover_every_page(spark):
    rows = [("en", f"up{k}", (k + 1) * (d + 1), d, 0) for k in range(5) for d in range(6)]
    rows += [("en", f"down{k}", (k + 1) * (6 - d), d, 0) for k in range(5) for d in range(6)]
    got = {r.page: r for r in patterns.series_clusters(made(spark, rows), k=2).collect()}
    assert len(got) == 10
    assert len({got[f"up{k}"].cluster for k in range(5)}) == 1 and got["up0"].cluster != got["down0"].cluster
    assert got["up0"].typical == pytest.approx([(d + 1) / 6 for d in range(6)])
    assert patterns.series_clusters(made(spark, rows).limit(0)).count() == 0


def test_ingest_incremental_resumes(spark, data_root, tmp_dir):
    path = folder(data_root, "sf0.001")
    table_dir, log_dir = os.path.join(tmp_dir, "pv"), os.path.join(tmp_dir, "log")
    first = ingest.ingest_incremental(spark, path, table_dir=table_dir, log_dir=log_dir)
    rows = sorted(tuple(r) for r in first.collect())
    keys = [(r[0], r[1], r[3], r[4]) for r in rows]
    assert len(keys) == len(set(keys))
    logged = spark.read.parquet(log_dir)
    assert logged.count() > len(table(path, "loaded_files"))
    again = ingest.ingest_incremental(spark, path, table_dir=table_dir, log_dir=log_dir)
    assert sorted(tuple(r) for r in again.collect()) == rows
    assert spark.read.parquet(log_dir).count() == logged.count()


@pytest.mark.parametrize("name", FOLDERS)
def test_period_report_adds_up_to_all_views(spark, data_root, name):
    path = folder(data_root, name)
    daily = defaultdict(int)
    for (project, page, day, _), v in keys_max(table(path, "pageviews")).items():
        daily[project, page, day] += v
    got = defaultdict(dict)
    for r in report.period_report(spark, path).collect():
        assert r["rank"] not in got[r.from_day, r.to_day]
        got[r.from_day, r.to_day][r["rank"]] = r
    for first, last in ((0, 30), (31, 58), (59, 89), (0, 89)):
        totals, days = defaultdict(int), [0] * (last - first + 1)
        for (project, page, day), v in daily.items():
            if first <= day <= last:
                totals[project, page] += v
                days[day - first] += v
        best = sorted(totals, key=lambda p: (-totals[p], *p))
        rows = got.pop((first, last), {})
        assert len(rows) == min(len(best), 11)
        assert [sum(column) for column in zip(*(r.series for r in rows.values()))] == (days if best else [])
        for rank, page in enumerate(best[:10], 1):
            assert (rows[rank].projectcode, rows[rank].page, rows[rank].total_views) == (*page, totals[page])
            assert rows[rank].series == [daily.get((*page, d), 0) for d in range(first, last + 1)]
        if len(best) > 10:
            assert (rows[11].label, rows[11].projectcode, rows[11].page) == ("All others combined!", None, None)
    assert not got
