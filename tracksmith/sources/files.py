"""Readers for raw archive trees: ``<user>/Trajectory/<digits>.plt`` and ``<user>/labels.txt``.

Files are read as text lines (CRLF or LF) and split with built-in string
functions into the same all-string line layout as the line tables, so every
downstream operator works on either input.  Spark packs the many small track
files into shared input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    )


def _field(parts, index: int):
    return F.get(parts, index)


def track_lines_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every ``*.plt`` file under ``root``, at any depth.

    Fields 1 to 7 become columns; fields 8 and on are joined by commas into
    ``extra`` (NULL when the line has seven fields or fewer).
    """
    parts = F.split(F.col("value"), ",")
    return _lines(spark, root, "*.plt").select(
        "path",
        _field(parts, 0).alias("latitude"),
        _field(parts, 1).alias("longitude"),
        _field(parts, 2).alias("filler"),
        _field(parts, 3).alias("altitude"),
        _field(parts, 4).alias("day_serial"),
        _field(parts, 5).alias("date_text"),
        _field(parts, 6).alias("time_text"),
        F.when(F.size(parts) > 7, F.array_join(F.slice(parts, 8, 1 << 30), ",")).alias("extra"),
    )


def label_lines_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file named ``labels.txt`` under ``root``, header lines included.

    Fields are tab-separated; fields 4 and on are joined by tabs into ``extra``.
    """
    parts = F.split(F.col("value"), "\t")
    return _lines(spark, root, "labels.txt").select(
        "path",
        _field(parts, 0).alias("start_time"),
        _field(parts, 1).alias("end_time"),
        _field(parts, 2).alias("transportation_mode"),
        F.when(F.size(parts) > 3, F.array_join(F.slice(parts, 4, 1 << 30), "\t")).alias("extra"),
    )
