"""Spark session defaults and the shared work folder.

Jobs that write tables (targets, history, audit log, vector collections,
streaming checkpoints) put them under a fresh folder inside the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  Only when the session names none
(a local session, as in tests) is a local folder created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "loadstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session has none, a local folder is made and registered as
    the checkpoint folder.  On a cluster each machine would write to its own
    disk, so there the setting is required.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="loadstar-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder that no earlier run used, for the tables of one job run."""
    return f"{checkpoint_root(spark)}/loadstar/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several outputs, so it is neither
    recomputed nor lost with an executor.  The rows are cached while the
    checkpoint is written, since writing it would otherwise compute them twice.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
