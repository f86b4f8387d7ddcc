"""Approximate and bounded-memory summaries for dashboards."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.operators.pageday import distinct_keys

PAGE_DAY = ["day", "projectcode", "page"]
#: Rows that a task gathers before it folds them into its summary.
FOLD_ROWS = 1 << 17


def approx_distinct_pages(pageviews: DataFrame, log_entries: int = 16) -> DataFrame:
    """Distinct pages per project and day, estimated with a theta sketch.

    The sketch keeps up to ``2**log_entries`` hashes, so smaller groups are
    exact and larger ones have a relative error of about 0.4%.
    """
    sketch = F.theta_sketch_agg("page", log_entries)
    return pageviews.groupBy("projectcode", "day").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("pages"))


def approx_view_quantiles(pageviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly views per project.

    ``percentile_approx`` merges per-partition summaries, so a project holding
    most rows still aggregates in bounded memory; rank error is ``1/accuracy``.
    """
    keys = distinct_keys(pageviews)
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return keys.groupBy("projectcode").agg(q.alias("q")).select(
        "projectcode", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"), F.get("q", 2).alias("p99")
    )


def fold(rows: pa.Table, counters: int, lost: Counter) -> pa.Table:
    """Sum views by page and day, and keep at most ``counters`` pages of each day.

    The views of a day's first page too many are taken from every page of that day, and added
    to ``lost``: a page's views are never too high, and too low by at most the day's loss.
    """
    sums = rows.group_by(PAGE_DAY).aggregate([("views", "sum")])
    day, views = sums["day"].to_numpy(), sums["views_sum"].to_numpy()
    order = np.lexsort((-views, day))
    day, views = day[order], views[order]
    surplus = np.searchsorted(day, day) + counters  # where the own day's first page too many would stand
    last = np.minimum(surplus, day.size - 1)
    cut = np.where((surplus < day.size) & (day[last] == day), views[last], 0)
    days, firsts = np.unique(day, return_index=True)
    lost.update(dict(zip(days.tolist(), cut[firsts].tolist(), strict=True)))
    kept = views > cut
    return sums.select(PAGE_DAY).take(order[kept]).append_column("views", pa.array((views - cut)[kept], pa.int64()))


def heavy_hitters(pageviews: DataFrame, min_share: float = 0.001, unique_keys: bool = False) -> DataFrame:
    """Pages taking at least ``min_share`` of a day's views, with their daily views, from a frequent-items summary.

    Each task reads its rows once and keeps ``4 / min_share`` pages a day, whatever their number;
    the summaries are added up.  Views are too low by at most ``min_share / 4`` of the day's total,
    and exact for a day with fewer pages than that.  No page above ``min_share`` is missed, and none
    below three quarters of it is returned.  Repeated keys are first brought together, which takes
    a shuffle of the table; ``unique_keys`` leaves that out for a table without any.
    """
    counters = int(np.ceil(4 / min_share))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lost = Counter(), Counter()
        waiting, size, summary = [], 0, None
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= max(FOLD_ROWS, summary.num_rows if summary else 0):
                summary = add(waiting, summary, total, lost)
                waiting, size = [], 0
        if waiting:
            summary = add(waiting, summary, total, lost)
        if summary is None:
            return
        zeros = pa.array(np.zeros(summary.num_rows, np.int64))
        yield from summary.append_column("total", zeros).append_column("lost", zeros).to_batches()
        days = list(total)
        sums = {"views": [0] * len(days), "total": [total[d] for d in days], "lost": [lost[d] for d in days]}
        nameless = pa.nulls(len(days), pa.string())
        columns = [pa.array(days, pa.int32()), nameless, nameless, *(pa.array(v, pa.int64()) for v in sums.values())]
        yield pa.RecordBatch.from_arrays(columns, [*PAGE_DAY, *sums])

    def add(batches: list[pa.RecordBatch], summary: pa.Table | None, total: Counter, lost: Counter) -> pa.Table:
        rows = pa.Table.from_batches(batches)
        by_day = rows.group_by("day").aggregate([("views", "sum")])
        total.update(dict(zip(by_day["day"].to_pylist(), by_day["views_sum"].to_pylist(), strict=True)))
        return fold(rows if summary is None else pa.concat_tables([summary, rows], promote_options="default"), counters, lost)

    rows = (pageviews if unique_keys else distinct_keys(pageviews)).select(*PAGE_DAY, F.col("views").cast("bigint").alias("views"))
    kind = "day int, projectcode string, page string, views bigint, total bigint, lost bigint"
    sums = [F.sum(c).alias(c) for c in ("views", "total", "lost")]
    merged = rows.mapInArrow(summarise, kind).groupBy(*PAGE_DAY).agg(*sums)
    whole = Window.partitionBy("day")
    shares = merged.withColumns({"total": F.sum("total").over(whole), "lost": F.sum("lost").over(whole)})
    heavy = (F.col("views") > 0) & (F.col("views") + F.col("lost") >= F.col("total") * F.lit(min_share))
    return shares.where(heavy).select(*PAGE_DAY, "views")
