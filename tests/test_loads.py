"""Loads add what is new, rewrite only what changed, and refresh exactly the rankings they touch."""

from __future__ import annotations

import gzip
import os

import pytest

from trendmill.plans import backfill, ingest, nightly
from trendmill.sources import results
from trendmill.sources.store import FactTable

FACT = "projectcode string, page string, views bigint, day int, hour int"
NAME = "pagecounts-201102{:02d}-{:02d}0000.gz"  # day 31 is 1 February


def dump(day: int, hour: int) -> str:
    return NAME.format(day - 30, hour)


@pytest.fixture()
def folder(spark, tmp_dir):
    """Days 0 to 33 are loaded; pending are a reload of day 32, hour 1, and new hours of days 33 and 35."""
    stored = [("en", f"P{p}", 10 + p * d % 7, d, h) for d in range(34) for p in range(3) for h in (1, 2)]
    stored += [("en", "P0", 10, 5, 1)]  # stored twice
    spark.createDataFrame(stored, FACT).write.parquet(f"{tmp_dir}/pageviews.parquet")
    new = {(32, 1): ["en P0 500 1", "en New 70 1"], (33, 7): ["en P1 90 1", "en P1 80 1", "en.b P1 99 1"], (35, 0): ["fr Z 40 1", "fr Low 5 1", "broken"]}
    lines = [(f"/in/{dump(*at)}", line) for at, own in new.items() for line in own]
    spark.createDataFrame(lines, "path string, line string").write.parquet(f"{tmp_dir}/dump_lines.parquet")
    stamp = "timestamp_ntz'2011-04-01 00:00:00'"
    listed = spark.createDataFrame([(f"/in/{dump(*at)}", 9) for at in [*new, (31, 1)]], "path string, size bigint")
    listed.selectExpr("*", f"{stamp} AS modified").write.parquet(f"{tmp_dir}/dump_files.parquet")
    loaded = spark.createDataFrame([(dump(31, 1), 4)], "file_name string, batch_id bigint")
    loaded.selectExpr("*", f"{stamp} AS loaded_at").write.parquet(f"{tmp_dir}/loaded_files.parquet")
    spark.createDataFrame([], "file_name string, replacement_path string, reason string").write.parquet(f"{tmp_dir}/file_overrides.parquet")
    return tmp_dir


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_append_adds_only_new_hours_in_new_files(spark, folder):
    path = f"{folder}/facts"
    FactTable(spark, path).replace(spark.read.parquet(f"{folder}/pageviews.parquet"))
    old_files, old_rows = set(spark.read.parquet(path).inputFiles()), rows(FactTable(spark, path).read())
    got = rows(ingest.append_pageviews(spark, folder, path))
    assert got == sorted([*old_rows, ("en", "P1", 90, 33, 7), ("fr", "Z", 40, 35, 0)])
    files = set(spark.read.parquet(path).inputFiles())
    assert old_files < files
    assert rows(ingest.append_pageviews(spark, folder, path)) == got
    assert {f for f in spark.read.parquet(path).inputFiles() if spark.read.parquet(f).count()} <= files


def test_resumed_load_gives_the_merged_rows(spark, folder):
    path = f"{folder}/facts"
    expected = {r[:2] + r[3:]: r[2] for r in rows(spark.read.parquet(f"{folder}/pageviews.parquet"))}
    expected |= {("en", "P0", 32, 1): 500, ("en", "New", 32, 1): 70, ("en", "P1", 33, 7): 90, ("fr", "Z", 35, 0): 40}
    ingest.open_table(spark, spark.read.parquet(f"{folder}/pageviews.parquet"), path)
    untouched = {f for f in spark.read.parquet(path).inputFiles() if "day=32" not in f}
    got = rows(ingest.ingest_incremental(spark, folder, path, f"{folder}/log", batch_files=1))
    assert got == sorted((k[0], k[1], v, k[2], k[3]) for k, v in expected.items())
    assert untouched <= set(spark.read.parquet(path).inputFiles())  # only the reloaded day is rewritten


def test_nightly_run_replaces_exactly_the_rankings_it_touches(spark, folder):
    places = f"{folder}/facts", f"{folder}/log", f"{folder}/results"
    backfill.backfill_24h(spark, folder, f"{places[2]}/24h")
    old = {(r.target_day, r["rank"]): tuple(r) for r in backfill.backfill_30d(spark, folder, f"{places[2]}/30d").collect()}
    got = rows(nightly.nightly_refresh(spark, folder, *places))
    FactTable(spark, places[0]).read().write.parquet(f"{folder}/loaded/pageviews.parquet")
    whole = backfill.stored_rankings(backfill.backfill_24h(spark, f"{folder}/loaded"), backfill.backfill_30d(spark, f"{folder}/loaded"))
    touched = {(0, 32), (0, 33), (0, 35), (1, 33), (1, 34), (1, 35), (1, 36)}
    assert got == [r for r in rows(whole) if r[:2] in touched]
    assert {r[:2] for r in got} == touched
    # everything stored is now as if ranked from scratch, and days that weren't touched are still there
    stored = backfill.stored_rankings(backfill.backfill_24h(spark, folder, f"{places[2]}/24h"), backfill.backfill_30d(spark, folder, f"{places[2]}/30d"))
    assert rows(stored) == rows(whole)
    assert old[31, 1] in [r[1:] for r in rows(stored) if r[0] == 1]
    assert nightly.nightly_refresh(spark, folder, *places).collect() == []
    assert rows(stored) == rows(whole)


def test_an_interrupted_refresh_is_finished_by_the_next_run(spark, folder, monkeypatch):
    places = f"{folder}/facts", f"{folder}/log", f"{folder}/results"

    def fail(*args, **kwargs):
        raise ConnectionError("storage is away")

    with monkeypatch.context() as m:
        m.setattr(results, "write_results", fail)
        with pytest.raises(ConnectionError):
            nightly.nightly_refresh(spark, folder, *places)
    assert {r[:2] for r in rows(nightly.nightly_refresh(spark, folder, *places))} >= {(0, 32), (0, 35), (1, 36)}


def test_backfill_skips_stored_days_unless_told_to_refresh(spark, folder):
    root = f"{folder}/stored"
    first = backfill.backfill_24h(spark, folder, root).where("target_day = 3")
    made_up = first.limit(1).selectExpr("target_day", "rank", "'en' AS projectcode", "'Kept' AS page", "total_views", "score", "series")
    results.write_results(spark.createDataFrame(made_up.collect(), made_up.schema), root, 24)
    assert [r.page for r in backfill.backfill_24h(spark, folder, root).where("target_day = 3").collect()] == ["Kept"]
    assert {r.page for r in backfill.backfill_24h(spark, folder, root, refresh=True).where("target_day = 3").collect()} == {"P0", "P1", "P2"}


@pytest.mark.parametrize(
    ("changed", "before", "newest", "expected"),
    [({5}, 9, 9, [6, 7, 8]), ({9}, 7, 9, [9, 10]), ({2}, None, 4, [3, 4, 5]), (set(), 9, 9, [])],
)
def test_affected_windows(changed, before, newest, expected):
    assert nightly.affected_windows(changed, before, newest, window=3) == expected


def test_dump_files_are_read_once(spark, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/{dump(33, 7)}"
    with gzip.open(path, "wt") as f:
        f.write("en A 50 1\nen A 60 1\nen Low 2 1\nbroken\n")
    write_rejects = ingest.write_rejects

    def without_the_file(*args):
        os.remove(path)  # whatever reads it again now fails
        write_rejects(*args)

    monkeypatch.setattr(ingest, "write_rejects", without_the_file)
    got = rows(ingest.ingest_files(spark, [path], f"{tmp_dir}/facts", f"{tmp_dir}/rejects"))
    assert got == [("en", "A", 60, 33, 7)]
    assert [r.line for r in spark.read.parquet(f"{tmp_dir}/rejects").collect()] == ["broken"]
