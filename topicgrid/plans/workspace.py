"""Where jobs keep what they write: stored grids, exports, stream checkpoints.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which must be reachable from every executor.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if base and not current:
        sc.setCheckpointDir(base)
    if not base:
        base = current
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="topicgrid-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the checkpoint root."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{checkpoint_root(spark)}/topicgrid/{job}/{tag}"
