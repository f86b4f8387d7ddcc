"""From raw dump lines to cleaned hourly fact rows.

A line is kept when it parses, its file name is an exact dump name with a real
date, its file is not replaced by a copy under another path, its views exceed
the threshold (applied per hour, before any sum) and its project code has no
dot (non-main sites such as ``en.b``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS
from trendmill.functions import dates
from trendmill.sources import dumps
from trendmill.sources.store import FACT_COLUMNS, collapse_keys


def main_site(projectcode: str = "projectcode") -> F.Column:
    """True for project codes without a dot (main sites)."""
    return ~F.col(projectcode).contains(".")


def source_lines(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """The lines a load reads: those of replaced files come from the replacement path only."""
    return dumps.skip_overridden(lines, overrides)


def clean_batches(
    lines: DataFrame, overrides: DataFrame, threshold: int = DEFAULTS.threshold
) -> DataFrame:
    """Cleaned rows of every line, stamped with its file's day and hour; repeats kept."""
    parsed = dumps.read_dumps(source_lines(lines, overrides))
    stamped = dumps.stamp_file_time(parsed)
    kept = stamped.where((F.col("views") > threshold) & main_site())
    return kept.select(*FACT_COLUMNS)


def ingest_rows(
    lines: DataFrame, overrides: DataFrame, threshold: int = DEFAULTS.threshold
) -> DataFrame:
    """Cleaned fact rows, one per key with the largest views."""
    return collapse_keys(clean_batches(lines, overrides, threshold))


def rejects(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Lines of the files a load reads that do not parse."""
    return dumps.dump_rejects(source_lines(lines, overrides))


def split_lines(lines: DataFrame, overrides: DataFrame, threshold: int = DEFAULTS.threshold) -> DataFrame:
    """The lines that a load keeps, as fact rows, and those that do not parse, from one parse.

    ``valid`` tells them apart; rejects have ``path`` and ``line``, the others the fact columns.
    """
    parsed = dumps.parse_lines(source_lines(lines, overrides))
    day, hour = dates.dump_day_hour(dates.file_name("path"))
    parsed = parsed.withColumns({"day": day, "hour": hour})
    kept = F.col("day").isNotNull() & (F.col("views") > threshold) & main_site()
    source = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("path", "line")]
    return parsed.where(~F.col("valid") | kept).select(*source, *FACT_COLUMNS, "valid")


VIEW_BANDS = [("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4", 4, 4), ("5-9", 5, 9), ("10-99", 10, 99), ("100+", 100, None)]


def views_histogram(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Share of valid lines per views band, before the threshold.

    Lines with 0 views are in no band but count in the total.  Band counts are
    one aggregation with a conditional count per band.
    """
    parsed = dumps.read_dumps(source_lines(lines, overrides))
    parsed = dumps.stamp_file_time(parsed)
    v = F.col("views")
    counts = [F.count(F.when(v.between(lo, hi) if hi is not None else v >= lo, 1)).alias(name) for name, lo, hi in VIEW_BANDS]
    agg = parsed.agg(F.count("*").alias("_all"), *counts)
    rows = F.array(*[F.struct(F.lit(name).alias("band"), F.col(name).alias("lines")) for name, _, _ in VIEW_BANDS])
    out = agg.select("_all", F.inline(rows))
    return out.select("band", "lines", F.try_divide(F.col("lines").cast("double"), F.col("_all")).alias("share"))


def bytes_per_view(lines: DataFrame) -> DataFrame:
    """Lines, views, bytes and bytes per view of each project code."""
    parsed = dumps.read_dumps_with_bytes(lines)
    agg = parsed.groupBy("projectcode").agg(
        F.count("*").alias("lines"), F.try_sum("views").alias("views"), F.try_sum("bytes").alias("bytes")
    )
    return agg.withColumn("bytes_per_view", F.try_divide(F.col("bytes").cast("double"), F.col("views")))


def file_days(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """``file_name, day, hour`` of the files a load reads (exact names, real dates)."""
    src = source_lines(lines, overrides).select("path").distinct()
    name = dates.file_name("path")
    day, hour = dates.dump_day_hour(name)
    return (
        src.where(dates.is_dump_name(name))
        .select(name.alias("file_name"), day.alias("day"), hour.alias("hour"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
