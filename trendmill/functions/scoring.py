"""The recency-weighted growth score.

A page's observations in a window form a sparse series: one slot per time
bucket ``0 .. H-1``, NULL where the page has no row (below the load threshold
or not loaded, never zero).  With observed buckets ``t1 < ... < tn``::

    score = (sum over i >= 2 of (v[ti] - v[ti-1]) / (H - ti)) / sqrt(sum of v)

Deltas skip gaps (previous observation, not previous bucket), each delta is
weighted by how close its later bucket is to the end of the window, and a page
observed once scores NULL.  The series is evaluated as a Spark array with
higher-order functions, so one row carries a page's whole window and no window
sort or extra shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recency_weight(bucket: Column | str, horizon: Column | int) -> Column:
    """``1 / (H - t)``: the last bucket of the window weighs 1."""
    h = horizon if isinstance(horizon, Column) else F.lit(horizon)
    return F.lit(1.0) / (h - _col(bucket)).cast("double")


def observed_points(series: Column | str) -> Column:
    """Array of ``struct(t, v)`` for the non-NULL slots of a series, in bucket order."""
    pts = F.transform(_col(series), lambda v, i: F.when(v.isNotNull(), F.struct(i.alias("t"), v.alias("v"))))
    return F.filter(pts, lambda p: p.isNotNull())


def series_total(series: Column | str) -> Column:
    """Sum of the observed values of a series (BIGINT)."""
    return F.aggregate(
        _col(series), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0).cast("bigint"))
    )


def weighted_growth(points: Column | str, horizon: int) -> Column:
    """Sum of the weighted deltas between consecutive observed points.

    NULL when there is at most one point.  Deltas are added in time order so
    equal series give bit-identical scores.  The points are gone through once,
    as a filter on the score would otherwise collect them anew for each use.
    """
    before = F.struct(F.lit(None).cast("bigint").alias("v"), F.lit(None).cast("double").alias("growth"))

    def add_delta(seen: Column, point: Column) -> Column:
        # NULL at the first point, which has none before it
        delta = (point["v"] - seen["v"]).cast("double") / (F.lit(horizon) - point["t"])
        return F.struct(point["v"].alias("v"), (F.coalesce(seen["growth"], F.lit(0.0)) + delta).alias("growth"))

    return F.aggregate(_col(points), before, add_delta, lambda seen: seen["growth"])


def trend_score(growth: Column | str, total_views: Column | str) -> Column:
    """Weighted growth over the square root of the window's total views."""
    return F.try_divide(_col(growth), F.sqrt(_col(total_views).cast("double")))


def dense_series(series: Column | str) -> Column:
    """Series with 0 in the slots that have no row, for charts and CSV files."""
    return F.transform(_col(series), lambda v: F.coalesce(v, F.lit(0).cast("bigint")))


def with_trend_score(df, series: str, horizon: int, keep_sparse: bool = False):
    """Add ``total_views``, ``score`` and a dense ``series`` from a sparse series column."""
    out = df.withColumn("_points", observed_points(series))
    out = out.withColumns(
        {
            "total_views": F.aggregate("_points", F.lit(0).cast("bigint"), lambda total, p: total + p["v"]),
            "_growth": weighted_growth("_points", horizon),
        }
    )
    out = out.withColumn("score", trend_score("_growth", "total_views"))
    if not keep_sparse:
        out = out.withColumn(series, dense_series(series))
    return out.drop("_points", "_growth")
