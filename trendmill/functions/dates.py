"""Dates and times of dump files, day numbers and report requests.

Day numbers count days from an epoch date (day 0).  A dump file's name is
``pagecounts-YYYYMMDD-HHMMSS.gz``; its time lives only in the name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.config import DEFAULTS

# Full dump file name: date, hour, minutes and seconds.
DUMP_NAME_PATTERN = r"^pagecounts-([0-9]{8})-([0-9]{2})([0-9]{2})([0-9]{2})\.gz\z"
# Looser form used when only the date and hour matter: anywhere in the name.
DUMP_HOUR_PATTERN = r"pagecounts-([0-9]{8})-([0-9]{2})"
DUMP_SECONDS_PATTERN = r"pagecounts-([0-9]{8})-([0-9]{6})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_dump_name(name: Column | str) -> Column:
    """True for names of the exact form ``pagecounts-YYYYMMDD-HHMMSS.gz``."""
    return _col(name).rlike(DUMP_NAME_PATTERN)


def epoch_date(epoch: str = DEFAULTS.epoch) -> Column:
    return F.to_date(F.lit(epoch))


def day_index(date: Column, epoch: str = DEFAULTS.epoch) -> Column:
    """Calendar date to day number (0 at the epoch)."""
    return F.datediff(date, epoch_date(epoch)).cast("int")


def day_to_date(day: Column | str, epoch: str = DEFAULTS.epoch) -> Column:
    """Day number back to its calendar date."""
    return F.date_add(epoch_date(epoch), _col(day))


def name_date(name: Column | str) -> Column:
    """Date named by a dump file (YYYYMMDD); NULL when the date does not exist."""
    ymd = F.regexp_extract(_col(name), DUMP_HOUR_PATTERN, 1)
    return F.when(ymd != "", F.try_to_date(ymd, "yyyyMMdd"))


def name_hour(name: Column | str) -> Column:
    """Hour field (HH) of a dump file name as an integer."""
    hh = F.regexp_extract(_col(name), DUMP_HOUR_PATTERN, 2)
    return F.when(hh != "", hh.cast("int"))


def dump_day_hour(name: Column | str, epoch: str = DEFAULTS.epoch) -> tuple[Column, Column]:
    """Day number and hour of an exact dump name; day NULL for impossible dates.

    The exact form fixes the positions of the date (12-19) and hour (21-22),
    so plain substrings and a cast to DATE replace pattern matching; the cast
    yields NULL for dates that do not exist.
    """
    n = _col(name)
    ymd = F.substring(n, 12, 8)
    iso = F.concat_ws("-", F.substring(ymd, 1, 4), F.substring(ymd, 5, 2), F.substring(ymd, 7, 2))
    exact = is_dump_name(n)
    return (
        F.when(exact, day_index(iso.try_cast("date"), epoch)),
        F.when(exact, F.substring(n, 21, 2).cast("int")),
    )


def file_day_hour(name: Column | str, epoch: str = DEFAULTS.epoch) -> tuple[Column, Column]:
    """Day and hour of a name containing ``pagecounts-YYYYMMDD-HH``.

    The year is ignored: the month and day are placed in the epoch's year.
    Minutes and seconds are ignored too.  Hours above 23 give NULL.
    """
    ymd = F.regexp_extract(_col(name), DUMP_HOUR_PATTERN, 1)
    year = F.year(epoch_date(epoch)).cast("string")
    date = F.try_to_date(F.concat(year, F.substring(ymd, 5, 4)), "yyyyMMdd")
    hour = name_hour(name)
    return day_index(date, epoch), F.when(hour <= 23, hour)


def _timestamp(ymd: Column, hms: Column) -> Column:
    """``YYYYMMDD`` and ``HHMMSS`` as a timestamp without zone; NULL if there is no such time."""
    parts = [F.substring(ymd, 1, 4), F.substring(ymd, 5, 2), F.substring(ymd, 7, 2)]
    parts += [F.substring(hms, 1, 2), F.substring(hms, 3, 2), F.substring(hms, 5, 2)]
    year, month, day, hour, minute, second = (F.try_to_number(p, F.lit("9999")).cast("int") for p in parts)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)"))


def file_hour_timestamp(name: Column | str) -> Column:
    """``YYYY-MM-DD HH:00:00`` of a name; NULL if the date or hour does not exist."""
    hit = F.regexp_extract(_col(name), DUMP_HOUR_PATTERN, 0)
    stamp = F.regexp_extract(_col(name), DUMP_HOUR_PATTERN, 1)
    hh = F.regexp_extract(_col(name), DUMP_HOUR_PATTERN, 2)
    return F.when((hit != "") & (hh <= "23"), _timestamp(stamp, F.concat(hh, F.lit("0000"))))


def file_exact_timestamp(name: Column | str) -> Column:
    """Full timestamp of a name with seconds; NULL if any part does not exist."""
    stamp = F.regexp_extract(_col(name), DUMP_SECONDS_PATTERN, 1)
    hms = F.regexp_extract(_col(name), DUMP_SECONDS_PATTERN, 2)
    real = (F.substring(hms, 1, 2) <= "23") & (F.substring(hms, 5, 2) <= "59")
    return F.when((stamp != "") & real, _timestamp(stamp, hms))


def hour_timestamp(day: Column | str, hour: Column | str, epoch: str = DEFAULTS.epoch) -> Column:
    """Timestamp (no zone) of a day number and hour of day."""
    start = F.to_timestamp_ntz(F.lit(f"{epoch} 00:00:00"))
    return start + F.make_dt_interval(_col(day), _col(hour))


def timestamp_day(ts: str, epoch: str = DEFAULTS.epoch) -> int:
    """Day number of a literal timestamp string, for partition pruning bounds."""
    import datetime as _dt

    day = _dt.date.fromisoformat(ts[:10])
    return (day - _dt.date.fromisoformat(epoch)).days


REQUEST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def request_day(text: Column | str, epoch: str = DEFAULTS.epoch) -> Column:
    """Day number of a ``D/M/YYYY`` form date after trimming spaces.

    One or two digits for day and month, four for the year; NULL for null,
    empty, other forms and dates that do not exist (``31/02/2011``).
    """
    s = F.trim(_col(text))
    date = F.when(s.rlike(REQUEST_DATE_PATTERN), F.try_to_date(s, "d/M/yyyy"))
    return day_index(date, epoch)


def window_start(day: Column, period: Column, window_days: int = DEFAULTS.window_days) -> Column:
    """First day of a request's window: the day itself (period 0) or ``day - window`` (1)."""
    return (
        F.when(period == 0, day)
        .when(period == 1, day - F.lit(window_days))
        .cast("int")
    )
