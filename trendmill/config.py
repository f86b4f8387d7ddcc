"""Defaults shared by the jobs and the location of their working files."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    """Parameter defaults of the trend jobs.

    ``epoch`` is the calendar date of day 0, ``threshold`` the strict lower
    bound on hourly views kept at load time, ``top_k`` the size of a ranking
    and ``window_days`` the length of the trailing window of the long trend.
    """

    epoch: str = "2011-01-01"
    threshold: int = 5
    top_k: int = 10
    window_days: int = 30
    batch_files: int = 5


DEFAULTS = Defaults()

PAGE_KEY = ("projectcode", "page")
HOUR_KEY = ("projectcode", "page", "day", "hour")

_local_root: dict[str, str] = {}


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions expose no SparkContext
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and results written by the jobs.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or one already set on the SparkContext).  Only a local-mode session
    without that setting gets a fresh temporary folder; a cluster session
    without it is an error, since executors cannot share a local folder.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    key = sc.applicationId if sc is not None else "local"
    if key not in _local_root:
        folder = tempfile.mkdtemp(prefix="trendmill-")
        if sc is not None:
            sc.setCheckpointDir(folder)
        _local_root[key] = folder
    return _local_root[key]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`work_root` for one run of ``job``."""
    return f"{work_root(spark)}/trendmill/{job}-{uuid.uuid4().hex[:12]}"
