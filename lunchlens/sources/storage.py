"""Where jobs keep the tables and checkpoints they write.

Everything a job writes goes under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a folder every executor can reach.
Each run takes its own sub-folder, so concurrent or repeated runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh temporary folder (as in tests); a cluster
    session without one is refused, since a machine-local folder would not be shared.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="lunchlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across runs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lunchlens/{job}/{new_run_id()}"
