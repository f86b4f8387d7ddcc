"""Physical plan checks: filters reach the scan, top-k runs before the
shuffle, and no Python evaluation sits in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from trendmill.operators import explore, history, pageday, trends

PV = "projectcode string, page string, views bigint, day int, hour int"


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture()
def stored(spark, tmp_dir):
    rows = [("en", f"P{i % 13}", 6 + i % 40, i % 9, i % 24) for i in range(500)]
    path = f"{tmp_dir}/pv"
    spark.createDataFrame(rows, PV).write.partitionBy("day").parquet(path)
    return spark.read.parquet(path)


def test_one_day_ranking_plan(stored):
    text = plan(trends.trending_24h(stored, 5))
    assert "TakeOrderedAndProject" in text
    assert "PartitionFilters: [isnotnull(day" in text and "(day#" in text
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
    assert "EvalPython" not in text


def test_every_day_ranking_limits_before_shuffle(stored):
    text = plan(trends.rank_days(stored))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "EvalPython" not in text


def test_window_ranking_plan(stored):
    text = plan(trends.rank_windows(stored, 3, 9, window=3))
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text
    assert "EvalPython" not in text


def test_time_filter_prunes_days(stored):
    text = plan(explore.filter_after(stored, "2011-01-05 12:00:00"))
    assert "PartitionFilters" in text and "(day#" in text


def test_tasks_of_rankings_hold_few_rows(stored, monkeypatch):
    monkeypatch.setattr(pageday, "TASK_ROWS", 100)
    made = {trends.rank_days: 4, lambda rows: trends.rank_windows(rows, 3, 9, window=3): 3, history.pack_months: 4, explore.traffic_drivers: 4}
    for job, copies in made.items():
        parts = re.search(r"hashpartitioning\(projectcode#\d+, page#\d+, (\d+)\), REPARTITION_BY_NUM", plan(job(stored)))
        assert parts and int(parts[1]) >= 500 * copies / 100
