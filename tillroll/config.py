"""Where jobs keep intermediate tables and outputs.

Lineage is cut with reliable checkpoints in the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

READ_SIZE_KEY, READ_SIZE = "spark.sql.files.maxPartitionBytes", "16m"


def read_in_small_pieces(spark: SparkSession) -> None:
    """Let a task read 16 MB of files at most, unless the session sets another size.

    Invoice lines take about twenty times their stored size in the memory of a task that groups
    equal ones, so Spark's default of 128 MB would need gigabytes for each.
    """
    if spark.conf.get(READ_SIZE_KEY, None) is None:
        spark.conf.set(READ_SIZE_KEY, READ_SIZE)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, inside the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
