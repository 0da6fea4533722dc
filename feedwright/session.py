"""Where jobs keep their checkpoints and intermediate tables.

Streaming checkpoints, landed files and cut-lineage tables must live on storage
that every executor and the driver can reach.  A cluster names that storage in
``spark.checkpoint.dir``; jobs read it from the session.  Only a local session
without that setting gets a fresh temporary folder, so a laptop run works too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state, taken from ``spark.checkpoint.dir``.

    A local session that names no folder gets a new temporary one, registered
    as the session's checkpoint folder.  A cluster session without the setting
    is an error: a machine-local folder would not survive an executor loss.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "streaming checkpoints and landed files are kept there"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/feedwright/{label}-{uuid.uuid4().hex[:12]}"
