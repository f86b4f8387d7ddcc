"""Finished reports, stored once and read for every request: Parquet with a folder per period and target day."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.sources.tables import found_files

SCHEMA = "rank int, label string, summary string, total_views bigint, series array<bigint>, period int, target_day int"
COLUMNS = ["period", "target_day", "rank", "label", "summary", "total_views", "series"]
_FOLDER = re.compile(r"/period=([0-9]+)/target_day=(-?[0-9]+)/")


class ReportArchive:
    """The reports under ``path``.  One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _files(self) -> list[str]:
        return found_files(self.spark.read.schema(SCHEMA).parquet, self.path)

    def published(self) -> set[tuple[int, int]]:
        """Period and target day of every stored report, from the folder listing."""
        return {(int(m[1]), int(m[2])) for f in self._files() if (m := _FOLDER.search(f))}

    def publish(self, reports: DataFrame) -> None:
        """Store reports; those of the same period and target day are replaced, all others stay."""
        (
            reports.select(*COLUMNS)
            .repartition("period", "target_day")
            .sortWithinPartitions("period", "target_day", "rank")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "target_day")
            .parquet(self.path)
        )

    def read(self, wanted: dict[int, list[int]] | None = None) -> DataFrame:
        """All stored reports, or those of the target days listed per period; only their folders are read."""
        if not self._files():
            return self.spark.createDataFrame([], SCHEMA).select(*COLUMNS)
        stored = self.spark.read.schema(SCHEMA).parquet(self.path).select(*COLUMNS)
        if wanted is None:
            return stored
        asked = F.lit(False)
        for period, days in wanted.items():
            asked |= (F.col("period") == period) & F.col("target_day").isin(days)
        return stored.where(asked)
