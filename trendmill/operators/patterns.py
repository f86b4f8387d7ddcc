"""Traffic patterns learned from page histories: unusual hours, next-day
forecasts and clusters of series shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import PAGE_KEY
from trendmill.operators.pageday import daily_views, distinct_keys


def anomaly_hours(pageviews: DataFrame, prior_days: float = 3.0) -> DataFrame:
    """Score each page-hour against what the page's other rows lead one to expect.

    The expected views are the page's mean at that hour of day over its other days,
    blended with its mean over all its other rows, which counts like ``prior_days``
    days: the fewer days an hour has, the more the page's overall pattern decides.
    The spread is blended alike and is at least that of chance counts.  The scored
    value itself is left out of both, so one spike cannot hide itself.  A page with a
    single row has nothing to compare it with and scores 0.
    """
    keys = distinct_keys(pageviews)
    v = F.col("views").cast("double")

    def others(*by: str) -> tuple[Column, Column, Column]:
        w = Window.partitionBy(*by)
        return F.count("*").over(w) - 1, F.sum(v).over(w) - v, F.sum(v * v).over(w) - v * v

    (n, total, squares), (n_all, total_all, squares_all) = others(*PAGE_KEY, "hour"), others(*PAGE_KEY)
    weight = n + F.when(n_all > 0, F.lit(prior_days)).otherwise(0.0)
    share = F.try_divide(F.lit(prior_days), n_all)
    mean = F.coalesce(F.try_divide(total + F.coalesce(share * total_all, F.lit(0.0)), weight), v)
    second = F.coalesce(F.try_divide(squares + F.coalesce(share * squares_all, F.lit(0.0)), weight), v * v)
    scored = keys.select(*PAGE_KEY, "day", "hour", "views", mean.alias("expected"), second.alias("_second"))
    spread = F.sqrt(F.greatest(F.col("_second") - F.col("expected") * F.col("expected"), F.col("expected"), F.lit(1.0)))
    return scored.withColumn("z_score", (F.col("views") - F.col("expected")) / spread).drop("_second")


def views_forecast(pageviews: DataFrame, half_life: float = 14.0) -> DataFrame:
    """Forecast each page's views for the day after the last loaded day.

    A least-squares line over all the page's daily views, in which a day counts half
    as much as one ``half_life`` days later; fitted with sums in one aggregation.  The
    forecast is the line's value at the page's last row and one step further; the step
    halves with each day since without a row, so an old rise doesn't go on for ever.
    Pages with a single day get that day's views.  Forecasts are not negative.
    """
    daily = daily_views(pageviews).select(*PAGE_KEY, "day", "views")
    last = daily.agg(F.max("day").alias("last"))
    x = (F.col("day") - F.col("last")).cast("double")
    y = F.col("views").cast("double")
    w = F.pow(F.lit(0.5), -x / half_life)
    fit = daily.join(F.broadcast(last)).groupBy(*PAGE_KEY, "last").agg(
        F.count("*").alias("n"), F.sum(w).alias("s"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"), F.max(x).alias("seen"),
    )
    slope = F.when(
        F.col("n") > 1, (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("s") * F.col("sxx") - F.col("sx") * F.col("sx"))
    ).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("s")
    return fit.select(
        *PAGE_KEY,
        (F.col("last") + 1).alias("day"),
        F.greatest(intercept + slope * (F.col("seen") + F.pow(F.lit(0.5), -F.col("seen"))), F.lit(0.0)).alias("forecast"),
        F.col("n").cast("int").alias("days_used"),
    )


def series_clusters(pageviews: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster pages by the shape of their daily view series with k-means.

    Each page becomes a vector over all loaded days (0 where no row), scaled to
    unit peak so clusters group shapes rather than volumes.  ``typical`` is the
    cluster's mean series.  Spark ML's k-means trains distributed.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    daily = daily_views(pageviews).select(*PAGE_KEY, "day", "views")
    span = pageviews.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return daily.select(*PAGE_KEY, F.lit(0).alias("cluster"), F.lit(0).alias("days"), F.array().cast("array<double>").alias("typical"))
    lo, hi = span["lo"], span["hi"]
    hist = daily.groupBy(*PAGE_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "views"))).alias("h"),
        F.count("*").cast("int").alias("days"),
        F.max("views").alias("peak"),
    )
    vec = F.transform(
        F.sequence(F.lit(lo), F.lit(hi)),
        lambda d: F.coalesce(F.try_element_at("h", d), F.lit(0)).cast("double") / F.col("peak"),
    )
    feats = hist.select(*PAGE_KEY, "days", array_to_vector(vec).alias("features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centers = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    cluster = F.col("cluster").cast("int")
    return model.transform(feats).select(*PAGE_KEY, cluster.alias("cluster"), "days", F.get(centers, cluster).alias("typical"))
