"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksmith.session import fresh_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and return a DataFrame that reads it.

    The rows are computed once, and any executor can read them again after another is lost.  What was shuffled
    for them is removed when they are written; else it stays until the driver collects its garbage.
    """
    path, before = fresh_dir(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
