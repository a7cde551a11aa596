"""The working folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Working stores and stream progress live there so that every executor sees
    them and they survive the loss of any one machine. A session that runs in one
    process on this machine and names no folder gets a temporary one.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="loanmart-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's stores."""
    return f"{checkpoint_root(spark)}/loanmart/{name}-{uuid.uuid4().hex[:12]}"
