"""A page's hourly history packed into one row per month, without loss.

``packed`` lists the days with rows as ``day of month:hour=views,hour=views``, joined by ``;``,
as in ``1:0=12,13=7;28:22=50``.  Hours without a row are absent, never 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import PAGE_KEY
from trendmill.functions import dates
from trendmill.functions.scoring import series_total
from trendmill.operators.pageday import dealt_by_page, hour_matrix
from trendmill.sources.store import FACT_COLUMNS

PACKED_COLUMNS = [*PAGE_KEY, "month", "hours", "total_views", "packed"]


def pack_months(pageviews: DataFrame) -> DataFrame:
    """``projectcode, page, month, hours, total_views, packed``: one row per page and month with rows.

    Rows are dealt by page once, which serves the sums per day and those per month; a month has at
    most 31 days of 24 hours, however popular its page.
    """
    days = hour_matrix(dealt_by_page(pageviews))
    date = dates.day_to_date("day")
    entries = F.transform("hours", lambda views, hour: F.concat(hour.cast("string"), F.lit("="), views.cast("string")))
    texts = days.select(
        *PAGE_KEY,
        F.date_format(date, "yyyy-MM").alias("month"),
        F.dayofmonth(date).alias("date"),
        F.size(F.filter("hours", lambda v: v.isNotNull())).alias("hours"),
        series_total("hours").alias("views"),
        F.array_join(entries, ",").alias("text"),  # leaves out hours without a row
    )
    listed = F.transform(
        F.sort_array(F.collect_list(F.struct("date", "text"))), lambda d: F.concat(d["date"].cast("string"), F.lit(":"), d["text"])
    )
    return texts.groupBy(*PAGE_KEY, "month").agg(
        F.sum("hours").cast("int").alias("hours"), F.sum("views").alias("total_views"), F.array_join(listed, ";").alias("packed")
    )


def unpack_months(packed: DataFrame) -> DataFrame:
    """The hourly rows of packed months, as the fact table has them without repeated keys."""
    days = packed.select(*PAGE_KEY, "month", F.explode(F.split("packed", ";")).alias("part"))
    date = F.date_add(F.to_date(F.concat("month", F.lit("-01"))), F.substring_index("part", ":", 1).cast("int") - 1)
    hours = days.select(*PAGE_KEY, dates.day_index(date).alias("day"), F.explode(F.split(F.substring_index("part", ":", -1), ",")).alias("entry"))
    return hours.select(
        *PAGE_KEY, F.substring_index("entry", "=", -1).cast("bigint").alias("views"), "day", F.substring_index("entry", "=", 1).cast("int").alias("hour")
    ).select(*FACT_COLUMNS)


def write_months(packed: DataFrame, path: str) -> None:
    """Store packed months by month, each file holding a range of pages in order.

    The files' statistics then tell a reader of one page which of them to skip.
    """
    order = ["month", *PAGE_KEY]
    packed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("month").parquet(path)
