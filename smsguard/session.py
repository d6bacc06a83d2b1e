"""Where jobs keep their intermediate and output folders.

Jobs that must write (model folders, clean tables, side outputs, streaming
checkpoints) put them under the cluster's shared checkpoint folder, named by
the ``spark.checkpoint.dir`` setting. Only a local-mode session without that
setting gets a private temporary folder, which is then recorded as the
session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for lineage cuts and job outputs."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="smsguard-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/smsguard/{job}-{uuid.uuid4().hex[:12]}"
