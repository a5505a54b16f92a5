"""Where jobs keep the tables they write.

Jobs that materialise data (staging copies, published star tables,
current-state tables, quarantines, stream checkpoints) write below one shared
folder. That folder comes from the session setting ``spark.checkpoint.dir``,
which a cluster points at shared storage. Only a local-mode session without
the setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder named by ``spark.checkpoint.dir``.

    The setting is fixed when the session starts; a checkpoint folder set on
    the running context counts too. A local-mode session with neither gets
    a new temporary folder, registered as its checkpoint folder. On a
    cluster the setting is required, because a machine-local folder is not
    visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_KEY} to a folder on shared storage; "
            "jobs write their tables below it."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared work folder."""
    return "/".join([shared_dir(spark), "starmart", *parts])


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    import time

    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return work_path(spark, job, new_run_id())


def progress_root(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` keeps its output and progress for one input folder, so that a later run resumes."""
    return work_path(spark, job, hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16])
