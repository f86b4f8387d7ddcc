"""Predictions of the day's winners: as good as the ranking so far, and blind to what comes later."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendmill.operators import early, trends
from trendmill.plans import history
from trendmill.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_early_winners_beat_the_ranking_so_far(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"{scale} is not in TEST_DATA_DIR")
    rows = read_table(spark, path, "pageviews")
    final = {(r.target_day, r.projectcode, r.page) for r in trends.rank_days(rows).collect()}
    so_far = early.early_signs(rows, 18).where("early_rank IS NOT NULL AND day >= 30").collect()
    got = history.early_winners(spark, path).collect()
    assert all(0 <= r.probability <= 1 and r.target_day >= 30 for r in got)
    assert len({(r.target_day, r.rank) for r in got}) == len(got)
    hits = sum((r.target_day, r.projectcode, r.page) in final for r in got)
    assert hits >= 0.95 * sum((r.day, r.projectcode, r.page) in final for r in so_far) > 0


def test_late_hours_and_later_days_change_nothing(spark):
    made = [("en", f"p{k:02d}", 5 + (k * 7 + d * h) % 50, d, h) for d in range(34) for k in range(14) for h in (2, 9, 17, 20)]
    rows = spark.createDataFrame(made, "projectcode string, page string, views bigint, day int, hour int")
    known = rows.where("day < 32 OR (day = 32 AND hour < 18)")

    def predicted(pageviews):
        found = early.early_winners(pageviews, trends.rank_days(pageviews)).where(F.col("target_day") == 32)
        return [(r.rank, r.page, round(r.probability, 9)) for r in found.orderBy("rank").collect()]

    assert len(predicted(rows)) == 10 and predicted(rows) == predicted(known)
    assert early.early_winners(rows.limit(0), trends.rank_days(rows)).count() == 0
    untaught = early.early_winners(rows.where("day = 32"), trends.rank_days(rows)).orderBy("rank").collect()
    assert untaught[0].probability == pytest.approx(10 / 11)
