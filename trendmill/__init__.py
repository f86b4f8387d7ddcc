"""trendmill: find what is trending in large hourly page-view logs with Spark.

The package loads hourly page-count dumps into a cleaned, day-partitioned fact
table, ranks pages by recency-weighted growth over one day or a trailing window
of days, backfills those rankings over the whole history in single jobs, and
builds report tables (readable titles, summaries, view series) on top.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
native column expressions, so Catalyst plans it and nothing is collected to
the driver.  ``trendmill.plans`` holds the end-to-end jobs that read a data
folder and return a DataFrame.
"""

from trendmill.config import Defaults, work_root

__all__ = ["Defaults", "work_root"]
