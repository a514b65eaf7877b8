"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Run all timestamp casts, truncations and renderings in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where the setting is missing, a session on a local master gets a new scratch
    folder, which all of its tasks see; on a cluster the job fails instead of
    writing to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A location under the shared checkpoint folder for one job's outputs.

    With ``unique`` a fresh sub-folder is used, so a rerun never reads the data
    it is about to overwrite.
    """
    path = "/".join([checkpoint_root(spark), "mailpulse", *parts])
    return f"{path}/{uuid.uuid4().hex}" if unique else path


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the data survives the loss of executors.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/mailpulse/rdd")
    return df.checkpoint(eager=True)
