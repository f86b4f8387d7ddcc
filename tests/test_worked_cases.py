"""Hand-computed cases for the trend score, loading, titles and dates."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from trendmill.functions import dates, titles
from trendmill.operators import loading, trends
from trendmill.sources import dumps
from trendmill.sources.store import FactTable

PV = "projectcode string, page string, views bigint, day int, hour int"


def one_day_rows(day: int):
    rows = [
        ("en", "Rise", 10, day, 21), ("en", "Rise", 30, day, 22), ("en", "Rise", 60, day, 23),
        ("fr", "Rise", 10, day, 21), ("fr", "Rise", 30, day, 22), ("fr", "Rise", 60, day, 23),
        ("en", "Gap", 6, day, 0), ("en", "Gap", 30, day, 20),
        ("en", "Early", 10, day, 0), ("en", "Early", 90, day, 1),
        ("en", "Flat", 8, day, 22), ("en", "Flat", 8, day, 23),
        ("en", "Fall", 40, day, 22), ("en", "Fall", 9, day, 23),
        ("en", "Single", 1000, day, 23),
    ]
    return rows


EXPECTED_24H = [
    ("en", "Rise", 100, 4.0),
    ("fr", "Rise", 100, 4.0),
    ("en", "Gap", 36, 1.0),
    ("en", "Early", 100, 0.347826),
    ("en", "Flat", 16, 0.0),
    ("en", "Fall", 49, -4.428571),
    ("en", "Single", 1000, None),
]


def check_ranking(rows, expected):
    assert [r.rank for r in rows] == list(range(1, len(expected) + 1))
    for r, (p, page, total, score) in zip(rows, expected):
        assert (r.projectcode, r.page, r.total_views) == (p, page, total)
        if score is None:
            assert r.score is None
        else:
            assert r.score == pytest.approx(score, abs=1e-6)


def test_one_day_score_cases(spark):
    rows = one_day_rows(61)
    # Rows of neighbouring days and a repeated key with lower views change nothing.
    rows += [("en", "Gap", 500, 60, 23), ("en", "Fall", 1, 62, 0), ("en", "Rise", 5, 61, 22)]
    pv = spark.createDataFrame(rows, PV)
    out = trends.trending_24h(pv, 61).orderBy("rank").collect()
    check_ranking(out, EXPECTED_24H)
    gap = [r for r in out if r.page == "Gap"][0]
    assert gap.series == [6] + [0] * 19 + [30, 0, 0, 0]


def test_window_score_cases(spark):
    rows = [
        ("en", "Rise", 999, 0, 0), ("en", "Rise", 10, 1, 0), ("en", "Rise", 10, 29, 3), ("en", "Rise", 20, 29, 4),
        ("en", "Rise", 60, 30, 0), ("en", "Rise", 999, 31, 0),
        ("en", "Fall", 40, 29, 0), ("en", "Fall", 9, 30, 0),
        ("en", "OneDay", 6, 30, 0), ("en", "OneDay", 500, 30, 23),
    ]
    pv = spark.createDataFrame(rows, PV)
    out = trends.trending_window(pv, 31, 30).orderBy("rank").collect()
    check_ranking(out, [("en", "Rise", 100, 4.0), ("en", "Fall", 49, -4.428571), ("en", "OneDay", 506, None)])
    assert out[0].series[0] == 10 and out[0].series[28] == 30 and out[0].series[29] == 60
    assert len(out[0].series) == 30


def test_backfill_window_equals_single_targets(spark):
    rows = [("en", f"P{i % 7}", 6 + (i * 37) % 50, i % 40, i % 24) for i in range(600)]
    pv = spark.createDataFrame(rows, PV)
    every = trends.rank_windows(pv, 7, 40, window=7).collect()
    for target in (7, 20, 33, 40):
        single = trends.trending_window(pv, target, 7).collect()
        mine = sorted([r for r in every if r.target_day == target], key=lambda r: r["rank"])
        assert [(r.projectcode, r.page, r.total_views, r.series) for r in mine] == [
            (r.projectcode, r.page, r.total_views, r.series) for r in single
        ]
        for a, b in zip(mine, single):
            assert (a.score is None and b.score is None) or a.score == pytest.approx(b.score)


def test_bucketed_factor_one_equals_one_day(spark):
    pv = spark.createDataFrame(one_day_rows(5), PV)
    a = trends.trending_bucketed(pv, 5, 1).collect()
    b = trends.trending_24h(pv, 5).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_score_scales_with_root_of_views(spark):
    pv = spark.createDataFrame(one_day_rows(3), PV)
    scaled = pv.withColumn("views", F.col("views") * 9)
    a = {(r.projectcode, r.page): r.score for r in trends.day_scores(pv).collect()}
    b = {(r.projectcode, r.page): r.score for r in trends.day_scores(scaled).collect()}
    for k, s in a.items():
        if s is None:
            assert b[k] is None
        else:
            assert b[k] == pytest.approx(3 * s)


LINES = [
    "en Kept 6 100",
    "en Edge 5 100",
    "en.b Book 50 100",
    "en St._Louis 9 100",
    "nan NaN 7 1",
    'en "Heroes 8 1',
    "en Short",
    "en Float 12.7 1",
    "en Carriage 12 34\r",
    "",
]


def write_dump(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_ingest_file_lines(spark, tmp_dir):
    path = write_dump(tmp_dir, "pagecounts-20110303-220001.gz", LINES)
    lines = dumps.read_dump_files(spark, [path])
    none = spark.createDataFrame([], "file_name string, replacement_path string, reason string")
    rows = {(r.projectcode, r.page): r for r in loading.ingest_rows(lines, none).collect()}
    assert set(rows) == {("en", "Kept"), ("en", "St._Louis"), ("nan", "NaN"), ("en", '"Heroes'), ("en", "Carriage")}
    assert all((r.day, r.hour) == (61, 22) for r in rows.values())
    bad = {r.line for r in dumps.dump_rejects(lines).collect()}
    assert bad == {"en Short", "en Float 12.7 1", ""}
    with_bytes = {r.page: (r.views, r.bytes) for r in dumps.read_dumps_with_bytes(lines).collect()}
    assert with_bytes["Float"] == (12, 1)
    assert "Carriage" not in with_bytes  # the byte field carries a trailing carriage return


def test_reload_replaces_and_keeps_other_hours(spark, tmp_dir):
    none = spark.createDataFrame([], "file_name string, replacement_path string, reason string")
    h22 = write_dump(tmp_dir, "pagecounts-20110303-220000.gz", ["en A 10 1", "en B 20 1"])
    h23 = write_dump(tmp_dir, "pagecounts-20110303-230000.gz", ["en A 30 1"])
    table = FactTable(spark, os.path.join(tmp_dir, "pv"))
    table.merge(loading.ingest_rows(dumps.read_dump_files(spark, [h22]), none))
    table.merge(loading.ingest_rows(dumps.read_dump_files(spark, [h23]), none))
    table.merge(loading.ingest_rows(dumps.read_dump_files(spark, [h22]), none))
    got = sorted((r.page, r.hour, r.views) for r in table.read().collect())
    assert got == [("A", 22, 10), ("A", 23, 30), ("B", 22, 20)]
    fixed = write_dump(tmp_dir, "fix", ["en A 7 1"])
    os.replace(fixed, os.path.join(tmp_dir, "pagecounts-20110303-220000.gz"))
    table.merge(loading.ingest_rows(dumps.read_dump_files(spark, [h22]), none))
    got = sorted((r.page, r.hour, r.views) for r in table.read().collect())
    assert got == [("A", 22, 7), ("A", 23, 30), ("B", 22, 20)]


def test_truncated_gzip_fails_the_load(spark, tmp_dir):
    good = write_dump(tmp_dir, "pagecounts-20110303-210000.gz", [f"en P{i} {i + 6} 1" for i in range(5000)])
    data = open(good, "rb").read()
    cut = os.path.join(tmp_dir, "pagecounts-20110303-200000.gz")
    with open(cut, "wb") as f:
        f.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        dumps.read_dump_files(spark, [cut]).count()


TITLES = [
    ("Caf%C3%A9_au_lait", "Café au lait"),
    ("C++", "C++"),
    ("100%_Pure", "100% Pure"),
    ("50%_Caf%C3%A9", "50% Café"),
    ("A%5FB", "A_B"),
    ("%2525", "%25"),
    ("%E9", "�"),
]


def test_decode_titles(spark):
    df = spark.createDataFrame([(p,) for p, _ in TITLES], "page string")
    got = dict(df.select("page", titles.decode_title("page").alias("t")).collect())
    assert got == dict(TITLES)


DATES = [
    ("01/01/2011", 0), ("31/01/2011", 30), ("01/02/2011", 31), ("28/02/2011", 58), ("01/03/2011", 59),
    ("3/3/2011", 61), ("31/03/2011", 89), ("31/02/2011", None), (" 3/3/2011 ", 61), ("2011-03-03", None),
    ("", None), (None, None), ("3/3/11", None),
]


def test_request_days(spark):
    df = spark.createDataFrame(DATES, "s string, want int")
    for r in df.select("want", dates.request_day("s").alias("got")).collect():
        assert r.got == r.want


SENTENCES = [
    ("One. Two. Three.", "One. Two."),
    ("No end", "No end"),
    ("Only one.", "Only one."),
    ("e.g. this one. And next! Rest", "e.g. this one."),
    ("Wait... what? Yes.", "Wait... what?"),
    ("Line one.\nLine two.\nThree.", "Line one.\nLine two."),
    ("", ""),
    (None, None),
]


def test_first_sentences(spark):
    df = spark.createDataFrame(SENTENCES, "text string, want string")
    for r in df.select("want", titles.first_sentences("text").alias("got")).collect():
        assert r.got == r.want


def test_dump_names(spark):
    names = ["pagecounts-20110303-220001.gz", "pagecounts-20110229-010000.gz", "pagecounts-20110303-22.gz"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    day, hour = dates.dump_day_hour("n")
    got = df.where(dates.is_dump_name("n")).select("n", day.alias("d"), hour.alias("h")).collect()
    assert sorted((r.n, r.d, r.h) for r in got) == [
        ("pagecounts-20110229-010000.gz", None, 1),
        ("pagecounts-20110303-220001.gz", 61, 22),
    ]
