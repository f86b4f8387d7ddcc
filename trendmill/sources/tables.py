"""Open the project's tables from a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Columns are selected and cast to their declared types so scans read only what
a job uses and every job sees the same schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "pageviews": [("projectcode", "string"), ("page", "string"), ("views", "bigint"), ("day", "int"), ("hour", "int")],
    "dump_lines": [("path", "string"), ("line", "string")],
    "dump_files": [("path", "string"), ("size", "bigint"), ("modified", "timestamp_ntz")],
    "file_overrides": [("file_name", "string"), ("replacement_path", "string"), ("reason", "string")],
    "loaded_files": [("file_name", "string"), ("batch_id", "bigint"), ("loaded_at", "timestamp_ntz")],
    "summaries": [("lang", "string"), ("title", "string"), ("text", "string")],
    "report_requests": [("request_id", "bigint"), ("day", "string"), ("period", "int"), ("requested_at", "timestamp_ntz")],
    "watch_pages": [("page", "string"), ("projectcode", "string")],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns in order, cast to their declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Open table ``name`` of a data folder (Parquet by default)."""
    reader = spark.read.format(fmt).options(**options)
    return conform(reader.load(table_path(data_dir, name)), name)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Open any stored table by path, format and options."""
    return spark.read.format(fmt).options(**options).load(path)


class DataFolder:
    """The tables of one data folder, opened lazily by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def found_files(read: Callable[[str], DataFrame], path: str) -> list[str]:
    """Data files under ``path``; none if the path does not exist.

    Any other error is raised: a failed listing must not pass for a missing table.
    """
    try:
        return read(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
