"""Session and work-folder helpers.

Jobs that write (snapshot tables, staging, copy targets, run logs) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting gets one only through
:func:`local_session`, which tests and small trials use.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession


def local_session(app: str = "medtally", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_root(spark):
        root = tempfile.mkdtemp(prefix="medtally-local-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a private folder of its
    own (there is only one machine); a cluster session without it is an
    error, since a machine-local folder would not be shared by executors.
    """
    root = _configured_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="medtally-local-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/medtally-runs/{job}-{stamp}-{uuid.uuid4().hex[:10]}"
