"""Where jobs keep checkpoints, stream state and intermediate tables.

On a cluster this must be a shared, fault-tolerant folder (HDFS, an object
store, ...), named by the standard ``spark.checkpoint.dir`` setting. Each job
run takes a fresh sub-folder, so concurrent and repeated runs never collide
and nothing a run did not create is ever removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session (development, tests)
    a private folder is created and registered as the context's checkpoint
    folder; on a cluster an absent setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_SETTING, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_SETTING} is not set: point it at a shared folder the whole cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
