"""Session helpers: where jobs keep intermediate and output data, and a default session.

Jobs that write (landing, validated trips, warehouse tables, models, stream checkpoints)
place their output under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files. A session without that
setting gets one only when it runs in local mode (tests, a laptop); on a cluster the
setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session's settings.

    ``spark.checkpoint.dir`` is fixed when the application starts; an application that set
    its folder later through ``SparkContext.setCheckpointDir`` is honoured as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the shared folder."""
    return shared_root(spark)


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_root(spark), "tripmart-jobs", f"{name}-{stamp}-{uuid.uuid4().hex[:8]}")


def local_session(app_name: str = "tripmart", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect: UTC clock, AQE on, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
