"""Where a job keeps the files it makes: the checkpoint folder and job workspaces.

On a cluster both live under the shared folder named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.clickstrata.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir``.

    A local session with no setting gets a fresh folder; a cluster session
    without one is refused, since a machine-local folder would not survive the
    loss of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickstrata-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the checkpoint folder, so that nothing stays in executors and a lost
    one costs only a reread."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job's outputs.

    It lies under ``spark.clickstrata.workspace`` when that is set, otherwise
    beside the checkpoints in the shared checkpoint folder."""
    root = spark.conf.get(WORKSPACE_CONF, None) or checkpoint_dir(spark).rstrip("/") + "/workspace"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
