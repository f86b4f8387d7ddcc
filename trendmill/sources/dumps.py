"""Raw hourly dump files: one text line per page, ``projectcode page views bytes``.

Lines are split on single spaces.  Quotes are data (no CSV quoting), and any
line that does not parse is kept aside as a reject instead of failing the load.
A dump's time lives only in its file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions import dates

DIGITS = r"^[0-9]+\z"
DECIMAL_VIEWS = r"^[0-9]+(\.[0-9]*)?\z"


def read_dump_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read gzip (or plain) dump files as ``(path, line)`` rows.

    The text source decompresses by extension; a truncated gzip raises, so a
    damaged file fails the load rather than loading half of it.  Lines end at
    ``\n`` only, so a stray carriage return stays part of its line.
    """
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def _fields(line: Column) -> Column:
    return F.split(line, " ", -1)


def _long_digits(text: Column) -> Column:
    """BIGINT of an ASCII digit string, NULL when not digits or above 2^63-1."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def parse_columns(line: Column | str = "line") -> dict[str, Column]:
    """Typed fields of a dump line; ``views`` is NULL when the line is invalid.

    Valid: exactly four single-space fields, the first two non-empty and the
    third ASCII digits at most 2^63-1.
    """
    f = _fields(F.col(line) if isinstance(line, str) else line)
    ok = (F.size(f) == 4) & (F.get(f, 0) != "") & (F.get(f, 1) != "")
    views = _long_digits(F.get(f, 2))
    return {
        "projectcode": F.get(f, 0),
        "page": F.get(f, 1),
        "views": F.when(ok, views),
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """``path, line, projectcode, page, views, valid`` for every line; lines parsed before stay as they are."""
    if "valid" in lines.columns:
        return lines
    cols = parse_columns("line")
    return lines.select(
        "path",
        "line",
        cols["projectcode"].alias("projectcode"),
        cols["page"].alias("page"),
        cols["views"].alias("views"),
    ).withColumn("valid", F.col("views").isNotNull())


def read_dumps(lines: DataFrame) -> DataFrame:
    """Every valid line as ``path, projectcode, page, views``; repeats kept."""
    return parse_lines(lines).where("valid").select("path", "projectcode", "page", "views")


def dump_rejects(lines: DataFrame) -> DataFrame:
    """Every line that is not valid, unchanged, with its path; repeats kept."""
    return parse_lines(lines).where(~F.col("valid")).select("path", "line")


def read_dumps_with_bytes(lines: DataFrame) -> DataFrame:
    """Valid lines with the byte count; views may be written as ``12.7`` (read as 12)."""
    f = _fields(F.col("line"))
    views_text = F.get(f, 2)
    int_part = F.split(views_text, r"\.", 2).getItem(0)
    views = F.when(views_text.rlike(DECIMAL_VIEWS), _long_digits(int_part))
    nbytes = _long_digits(F.get(f, 3))
    ok = (F.size(f) == 4) & (F.get(f, 0) != "") & (F.get(f, 1) != "")
    return (
        lines.select(
            "path",
            F.get(f, 0).alias("projectcode"),
            F.get(f, 1).alias("page"),
            F.when(ok, views).alias("views"),
            F.when(ok, nbytes).alias("bytes"),
        )
        .where(F.col("views").isNotNull() & F.col("bytes").isNotNull())
    )


def stamp_file_time(parsed: DataFrame, epoch: str | None = None) -> DataFrame:
    """Add ``day`` and ``hour`` from each row's file name.

    Only exact dump names with a real date count; rows of other files drop.
    """
    name = dates.file_name("path")
    day, hour = dates.dump_day_hour(name) if epoch is None else dates.dump_day_hour(name, epoch)
    return (
        parsed.where(dates.is_dump_name(name))
        .withColumns({"day": day, "hour": hour})
        .where(F.col("day").isNotNull())
    )


def skip_overridden(lines: DataFrame, overrides: DataFrame) -> DataFrame:
    """Drop lines of files that have a replacement copy under another path.

    The anti join matches on file name and keeps the lines read from the
    replacement path itself.
    """
    replaced = overrides.select(
        F.col("file_name").alias("_name"), F.col("replacement_path").alias("_replacement")
    )
    named = lines.withColumn("_name", dates.file_name("path"))
    cond = (named["_name"] == replaced["_name"]) & (named["path"] != replaced["_replacement"])
    return named.join(replaced, cond, "left_anti").drop("_name")
