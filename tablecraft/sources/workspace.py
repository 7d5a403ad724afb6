"""Where jobs keep files they write: a folder under the cluster's shared checkpoint directory.

On a cluster `spark.checkpoint.dir` names shared storage that every executor can reach and that
survives the loss of an executor. The session's setting is always read first. Only a local session
(one machine, as in tests) without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; sets a fresh local one only for an unset local session."""
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
            )
        path = tempfile.mkdtemp(prefix="tablecraft-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job `name` (not created until written)."""
    return f"{shared_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
