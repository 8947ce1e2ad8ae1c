"""Session-level helpers: the shared folder for checkpoints and stored marts."""

from __future__ import annotations

import hashlib
import os
import tempfile
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a machine-local folder would be
    invisible to other executors). In local mode an unset value is replaced by
    a fresh temporary folder so that tests and notebooks work unconfigured.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="retentio-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession, tables_dir: str) -> str:
    """Default home of the marts built from ``tables_dir``.

    Marts live under the shared folder, one sub-folder per input folder, so
    that jobs over different inputs never overwrite each other's marts.
    """
    # A URI means the same from any working directory; a plain path is made absolute.
    place = tables_dir if urlsplit(tables_dir).scheme else os.path.abspath(tables_dir)
    tag = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/retentio-warehouse/{tag}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty sub-folder of the shared folder for one run of a job."""
    base = shared_dir(spark)
    token = hashlib.sha1(os.urandom(16)).hexdigest()[:16]
    return f"{base}/retentio-scratch/{name}-{token}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cached or
    locally checkpointed copy, and stops long plans from being recomputed by
    every later action.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
