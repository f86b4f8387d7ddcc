"""End-to-end jobs.  Each takes a SparkSession and a data folder holding the
project's tables (``<folder>/<name>.parquet``), plus keyword parameters, and
returns a DataFrame.  Jobs that store results write them under the shared work
folder (see :func:`trendmill.config.work_root`) and return what they wrote."""
