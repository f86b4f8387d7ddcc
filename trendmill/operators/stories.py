"""News stories: trending pages that belong to the same event, across pages, projects and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import PAGE_KEY, new_work_dir

MEMBER = ["target_day", *PAGE_KEY]


def _lowest(links: DataFrame) -> DataFrame:
    """Each end ``a`` of the links in both directions, with its other end ``b`` and the lowest of all of them and itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a")


def connect(links: DataFrame) -> DataFrame:
    """``a, b``: for every linked ``a`` but the lowest of its group, that lowest one as ``b``.

    ``links`` has pairs ``a, b`` of one comparable type.  Each round links the higher neighbours of
    each end to its lowest one, then the lower ones, which about halves the chains left; groups stay
    connected throughout.  Every round is written to the shared work folder and read back.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "connect")
    links, number = links.where("a != b"), 0
    while True:
        higher = _lowest(links).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        near = _lowest(higher.where("a != b"))
        down = near.where("b < a")
        lower = down.select(F.col("b").alias("a"), F.col("low").alias("b")).union(down.select("a", F.col("low").alias("b")))
        lower.where("a != b").distinct().write.parquet(f"{folder}/{number}")
        links, number = spark.read.schema(links.schema).parquet(f"{folder}/{number}"), number + 1
        # done when no lowest one is linked further and nothing has two of them
        chained = links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        forked = links.groupBy("a").count().where("count > 1")
        if chained.isEmpty() and forked.isEmpty():
            return links


def stories(winners: DataFrame, companions: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Group one-day winners and their close companions into stories; one row per member.

    A winner and a companion of at least ``similarity`` belong together, and so does a page on
    consecutive days.  A story is named by its first member by day, project and page.  Both tables
    hold a few rows per loaded day.
    """
    close = companions.where(F.col("similarity") >= similarity)
    met = close.select("target_day", F.col("companion_projectcode").alias("projectcode"), F.col("companion_page").alias("page"))
    every = winners.select(*MEMBER, F.lit(True).alias("winner")).unionByName(met.withColumn("winner", F.lit(False)))
    members = every.groupBy(*MEMBER).agg(F.max("winner").alias("winner"))
    by_page = Window.partitionBy(*PAGE_KEY)
    run = members.withColumn("run", F.col("target_day") - F.row_number().over(by_page.orderBy("target_day")))
    first = F.min("target_day").over(Window.partitionBy(*PAGE_KEY, "run"))
    days = run.select(F.struct(*MEMBER).alias("a"), F.struct(first.alias("target_day"), *PAGE_KEY).alias("b"))
    pairs = close.select(
        F.struct(*MEMBER).alias("a"),
        F.struct("target_day", F.col("companion_projectcode").alias("projectcode"), F.col("companion_page").alias("page")).alias("b"),
    )
    found = connect(days.union(pairs)).withColumnRenamed("b", "story")
    named = members.withColumn("a", F.struct(*MEMBER)).join(found, "a", "left").withColumn("story", F.coalesce("story", "a"))
    sizes = named.groupBy("story").agg(F.count("*").alias("members"), F.countDistinct("target_day").cast("int").alias("days"))
    return named.join(sizes, "story").select(
        *MEMBER,
        "winner",
        F.col("story.target_day").alias("story_day"),
        F.col("story.projectcode").alias("story_projectcode"),
        F.col("story.page").alias("story_page"),
        "members",
        "days",
    )
