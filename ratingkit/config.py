"""Where jobs keep the tables and checkpoints they write.

Jobs that write (imports, snapshots, published lists, streaming sinks) put
their output under the shared folder named by ``spark.checkpoint.dir``, the
same folder Spark uses to cut lineage. On a cluster that setting must point
at storage every executor can reach. Only a local-mode session without the
setting gets a fresh private folder, so that tests and notebooks just work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables of this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        _ensure_context_checkpoint(spark, root)
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _local_roots:
        return _local_roots[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that every "
            "executor can read and write before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="ratingkit-")
    _local_roots[app] = root
    _ensure_context_checkpoint(spark, root)
    return root


def _ensure_context_checkpoint(spark: SparkSession, root: str) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path no earlier run used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ratingkit/{purpose}-{uuid.uuid4().hex[:12]}"
