"""Session helpers: where jobs keep the tables they write.

Jobs that publish snapshots, rejects or stream checkpoints write below the
shared folder that the cluster names in ``spark.checkpoint.dir``.  That folder
must be visible to every executor (HDFS, object storage or a shared mount); a
machine-local temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared work folder, as configured for checkpoints.

    A session with a ``local`` master has one machine only and gets a fresh
    temporary folder if it names none; any other session must name one.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared "
            "folder visible to all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
