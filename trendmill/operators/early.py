"""Predict the day's winners while the day is still running.

A logistic model learns from earlier days how the day so far tells which pages end in the
day's ranking.  It is fitted again for every ``refit_days`` days, each time on all days before
them, so no prediction knows anything of its own day's late hours or of later days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS, PAGE_KEY, new_work_dir
from trendmill.functions.scoring import weighted_growth, with_trend_score
from trendmill.operators.pageday import HOURS, dealt_by_page, hour_matrix
from trendmill.operators.trends import top_k_per

FEATURES = ["growth", "rise", "early_rise", "size", "single", "single_size", "last_size", "last_hour", "seen_hours", "leads", "lead"]


def early_signs(pageviews: DataFrame, before_hour: int, k: int = DEFAULTS.top_k) -> DataFrame:
    """``day, projectcode, page, early_rank`` and the features of every page-day with rows before an hour.

    ``early_rank`` is the rank by the trend score over those hours, NULL beyond ``k``.
    """
    days = hour_matrix(dealt_by_page(pageviews.where(F.col("hour") < before_hour)))
    early = days.withColumn("series", F.slice("hours", 1, before_hour))
    scored = with_trend_score(early, "series", before_hour, keep_sparse=True)
    leaders = top_k_per(scored.select("day", *PAGE_KEY, "score"), ["day"], k).select("day", *PAGE_KEY, F.col("rank").alias("early_rank"))
    points = F.filter(F.transform("series", lambda v, hour: F.struct(hour.alias("t"), v.alias("v"))), lambda p: p["v"].isNotNull())
    known = scored.withColumn("points", points).withColumn("last", F.element_at("points", -1))
    growth = F.asinh(F.coalesce(F.try_divide(weighted_growth("points", HOURS), F.sqrt("total_views")), F.lit(0.0)))
    single, size = F.col("score").isNull().cast("double"), F.log1p("total_views")
    place = F.coalesce(F.col("early_rank"), F.lit(k + 1))
    return known.join(leaders, ["day", *PAGE_KEY], "left").select(
        "day",
        *PAGE_KEY,
        "early_rank",
        growth.alias("growth"),
        F.pow(F.greatest(growth, F.lit(0.0)), 2).alias("rise"),
        F.greatest(F.asinh(F.coalesce("score", F.lit(0.0))), F.lit(0.0)).alias("early_rise"),
        size.alias("size"),
        single.alias("single"),
        (single * size).alias("single_size"),
        F.log1p("last.v").alias("last_size"),
        (F.col("last.t") / before_hour).alias("last_hour"),
        (F.size("points") / before_hour).alias("seen_hours"),
        F.col("early_rank").isNotNull().cast("double").alias("leads"),
        ((k + 1 - place) / k).alias("lead"),
    )


def early_winners(
    pageviews: DataFrame, winners: DataFrame, before_hour: int = 18, first_day: int = 30, refit_days: int = 30, k: int = DEFAULTS.top_k
) -> DataFrame:
    """The ``k`` pages of each day from ``first_day`` on that are likeliest to be among its ``winners``.

    ``winners`` has the finished rankings (``target_day, projectcode, page``).  Only pages with rows before
    ``before_hour`` are candidates.  Where the earlier days hold no page that was listed or none that wasn't,
    there is nothing to learn from, and the probability falls with the rank so far.
    """
    if not 1 <= before_hour < HOURS:
        raise ValueError("before_hour must lie in 1..23")
    spark = pageviews.sparkSession
    path = f"{new_work_dir(spark, 'early')}/signs"
    listed = winners.select(F.col("target_day").alias("day"), *PAGE_KEY, F.lit(1.0).alias("listed"))
    signs = early_signs(pageviews, before_hour, k).join(listed, ["day", *PAGE_KEY], "left").fillna(0.0, ["listed"])
    signs.write.parquet(path)  # every fit reads the same features
    signs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.read.schema(signs.schema).parquet(path))
    last = signs.agg(F.max("day")).first()[0]
    parts = []
    for start in range(first_day, first_day if last is None else last + 1, refit_days):
        days = signs.where(F.col("day").between(start, start + refit_days - 1))
        past = signs.where(F.col("day") < start)
        if past.agg(F.min("listed") < F.max("listed")).first()[0]:
            model = LogisticRegression(labelCol="listed", regParam=1e-5, maxIter=100).fit(past)
            chance = vector_to_array("probability")[1]
            days = model.transform(days)
        else:
            chance = F.coalesce((k + 1 - F.col("early_rank")) / (k + 1), F.lit(0.0))
        parts.append(days.select(F.col("day").alias("target_day"), *PAGE_KEY, chance.alias("probability")))
    if not parts:
        return spark.createDataFrame([], "target_day int, rank int, projectcode string, page string, probability double")
    order = [F.desc("probability"), F.asc("projectcode"), F.asc("page")]
    return top_k_per(reduce(DataFrame.unionByName, parts), ["target_day"], k, order).select("target_day", "rank", *PAGE_KEY, "probability")
