"""Trend results stored as CSV: one root folder per trend mode, one folder per
target day (``<root>/target_day=D/``), a header line and the series spread
over one column per bucket (``h00..h23`` for hours, ``d00..`` for days)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.sources.tables import found_files

# Quotes are doubled inside quoted fields and white space is kept as is, so any
# raw title reads back byte for byte.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
RESULT_COLUMNS = [("rank", "int"), ("projectcode", "string"), ("page", "string"), ("total_views", "bigint"), ("score", "double")]


def bucket_names(prefix: str, n: int) -> list[str]:
    return [f"{prefix}{i:02d}" for i in range(n)]


def spread_series(df: DataFrame, n: int, prefix: str = "h", series: str = "series") -> DataFrame:
    """Replace an array column by ``n`` BIGINT columns ``<prefix>00 ...``."""
    cols = [F.get(F.col(series), i).alias(name) for i, name in enumerate(bucket_names(prefix, n))]
    rest = [c for c in df.columns if c != series]
    return df.select(*rest, *cols)


def gather_series(df: DataFrame, n: int, prefix: str = "h", series: str = "series") -> DataFrame:
    """Inverse of :func:`spread_series`."""
    names = bucket_names(prefix, n)
    rest = [c for c in df.columns if c not in names]
    return df.select(*rest, F.array(*names).alias(series))


def result_schema(n: int, prefix: str = "h", with_day: bool = True) -> str:
    cols = ([("target_day", "int")] if with_day else []) + RESULT_COLUMNS
    cols += [(name, "bigint") for name in bucket_names(prefix, n)]
    return ", ".join(f"{c} {t}" for c, t in cols)


def write_results(rankings: DataFrame, root: str, n: int, prefix: str = "h") -> None:
    """Write rankings (with ``target_day`` and array ``series``) as CSV under ``root``.

    Only the target days present in ``rankings`` are replaced.
    """
    wide = spread_series(rankings, n, prefix)
    cols = ["target_day"] + [c for c, _ in RESULT_COLUMNS] + bucket_names(prefix, n)
    (
        wide.select(*cols)
        .repartition("target_day")
        .sortWithinPartitions("target_day", "rank")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("target_day")
        .csv(root)
    )


def read_results(spark: SparkSession, root: str, n: int, prefix: str = "h") -> DataFrame:
    """Read every stored ranking under ``root`` (wide form, with ``target_day``)."""
    schema = result_schema(n, prefix, with_day=False) + ", target_day int"
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(root)


_DAY_DIR = re.compile(r"/target_day=(-?[0-9]+)/")


def stored_days(spark: SparkSession, root: str) -> list[int]:
    """Target days that already have a stored result, from the folder listing."""
    files = found_files(spark.read.options(**CSV_OPTIONS).schema("line string").csv, root)
    return sorted({int(m.group(1)) for f in files if (m := _DAY_DIR.search(f))})
