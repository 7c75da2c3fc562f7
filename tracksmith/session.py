"""Session settings and shared working folders.

Jobs that cut lineage or materialise results write under the cluster's
shared folder, ``spark.checkpoint.dir``, read from the session.  Each call
takes its own fresh sub-folder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings every job in this library assumes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tracksmith", **conf: str) -> SparkSession:
    """A session with the library's recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``); fails when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/tracksmith/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no directory yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/tracksmith/checkpoints")


def materialize(spark: SparkSession, df):
    """Write ``df`` once as a checkpoint in the shared folder and return it with its lineage cut.

    For small derived tables read several times (stay points, component
    labels), so they are computed once and survive lost executors.
    """
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)
