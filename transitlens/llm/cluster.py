"""Cluster conventions the text operators share: checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of a fixed small width that are sent to every executor.
BROADCAST_ROWS = 1_000_000


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure checkpoints have a folder that every executor shares.

    The folder is the one the cluster names in ``spark.checkpoint.dir``.  Only
    a local session without that setting gets a temporary folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame's rows, stored in the shared folder so that a lost executor costs no recomputation."""
    use_checkpoints(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a checkpointed frame with short rows if it has few of them.

    Beyond the bound the frame comes back without the hint, and joins shuffle.
    """
    return F.broadcast(frame) if frame.count() <= rows else frame


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of a frame."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
