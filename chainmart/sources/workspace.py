"""Where jobs write the tables they produce.

Jobs write into a folder that every executor shares, so written tables survive
the loss of any executor and cut long lineages. Each call gets a fresh
sub-folder, so concurrent or repeated runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A session without one gets a folder under its warehouse, which executors
    share as well, and keeps it for its own checkpoints.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/chainmart/{label}-{uuid.uuid4().hex[:12]}"
