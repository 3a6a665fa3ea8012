"""Shared scratch space for jobs that need somewhere to write.

Jobs that store tables when no destination is given, and jobs that cut
lineage, use the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
so that files survive the loss of any executor.  Only a local-mode session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tripmart.sources.raw import join_path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up if a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs store intermediate tables and checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return join_path(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
