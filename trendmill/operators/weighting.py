"""Trend rankings under weights that the user supplies, several weightings side by side.

A weight table holds one coefficient per ``weighting`` and ``age``.  Age counts the
buckets from a row to the end of its ranking's window, so the newest row has age 1:
24 minus the hour in a one-day ranking, target day minus day in a trailing window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, PAGE_KEY
from trendmill.functions.scoring import observed_points, trend_score
from trendmill.operators.pageday import HOURS, hour_matrix
from trendmill.operators.trends import top_k_per


def standard_weights(spark: SparkSession, ages: int = DEFAULTS.window_days) -> DataFrame:
    """Two weightings: ``recent`` gives a change 1 / age, as the standard rankings do, ``even`` counts all alike."""
    age = F.col("id").cast("int")
    recent = F.struct(F.lit("recent").alias("weighting"), (F.lit(1.0) / age).alias("coef"))
    even = F.struct(F.lit("even").alias("weighting"), F.lit(1.0).alias("coef"))
    return spark.range(1, ages + 1).select(age.alias("age"), F.inline(F.array(recent, even)))


def hour_changes(pageviews: DataFrame) -> DataFrame:
    """Every page-hour with its change against the page's previous row of that day.

    Returns ``projectcode, page, target_day, age, views, change``; ``change`` is NULL for the day's first row.
    """
    points = hour_matrix(pageviews).select(
        *PAGE_KEY, F.col("day").alias("target_day"), observed_points("hours").alias("_points")
    )
    # the same points, one place later; the last of them meets no point
    before = F.concat(F.array(F.lit(None).cast("struct<t: int, v: bigint>")), F.col("_points"))
    changes = F.zip_with(
        "_points",
        before,
        lambda now, last: F.struct(
            (F.lit(HOURS) - now["t"]).alias("age"), now["v"].alias("views"), (now["v"] - last["v"]).alias("change")
        ),
    )
    return points.select(*PAGE_KEY, "target_day", F.inline(changes)).where(F.col("age").isNotNull())


def rank_weighted(changes: DataFrame, weights: DataFrame, k: int = DEFAULTS.top_k) -> DataFrame:
    """Top ``k`` of every target day under each weighting.

    ``changes`` has ``projectcode, page, target_day, age, views, change``.  Rows whose age has no
    coefficient in a weighting count neither as change nor as views there, and a page without any
    other row isn't ranked.  The weightings stand side by side, in columns of their own, so a change is
    summed once for all of them: the coefficients, one row per age, are joined to the changes, which stay where they are.
    """
    known = weights.where(F.col("coef").isNotNull()).select(
        F.col("age").cast("int").alias("age"), "weighting", F.col("coef").cast("double").alias("coef")
    )
    # without any weighting no change finds a coefficient, so the nameless one stays empty
    names = [row.weighting for row in known.select("weighting").distinct().collect()] or [None]
    own = [F.lit(name).cast(known.schema["weighting"].dataType) for name in names]
    coefs = known.groupBy("age").agg(
        *[F.sum(F.when(F.col("weighting").eqNullSafe(name), F.col("coef"))).alias(f"_coef{i}") for i, name in enumerate(own)],
        *[F.sum(F.when(F.col("weighting").eqNullSafe(name), 1)).alias(f"_times{i}") for i, name in enumerate(own)],
    )
    sums = changes.join(F.broadcast(coefs), "age").groupBy(*PAGE_KEY, "target_day").agg(
        *[F.sum(F.col("views") * F.col(f"_times{i}")).alias(f"_views{i}") for i in range(len(own))],
        *[F.sum(F.col("change") * F.col(f"_coef{i}")).alias(f"_growth{i}") for i in range(len(own))],
    )
    each = [
        F.struct(name.alias("weighting"), F.col(f"_views{i}").alias("total_views"), F.col(f"_growth{i}").alias("_growth"))
        for i, name in enumerate(own)
    ]
    scored = (
        sums.select(*PAGE_KEY, "target_day", F.inline(F.array(*each)))
        .where(F.col("total_views").isNotNull())
        .withColumn("score", trend_score("_growth", "total_views"))
    )
    return top_k_per(scored, ["target_day", "weighting"], k).select(
        "weighting", "target_day", "rank", *PAGE_KEY, "total_views", "score"
    )
