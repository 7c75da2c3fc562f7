"""Line tables: the archive's raw lines kept as all-string Parquet tables.

A line table holds one row per text line, split at the delimiter but not
parsed, plus the file path.  Reading it with a fixed schema keeps the scan
columnar: only the fields a query uses are read, and filters on ``path``
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

_TYPES = {
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "double": DoubleType(),
    "bigint": LongType(),
}


def schema_of(spec: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` (types: string, date, timestamp, double, bigint)."""
    fields = [part.split() for part in spec.split(",")]
    return StructType([StructField(name, _TYPES[kind]) for name, kind in fields])


# Track lines: file path, then the fields of one .plt line.
TRACK_LINE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("latitude", StringType()),
        StructField("longitude", StringType()),
        StructField("filler", StringType()),
        StructField("altitude", StringType()),
        StructField("day_serial", StringType()),
        StructField("date_text", StringType()),
        StructField("time_text", StringType()),
        StructField("extra", StringType()),
    ]
)

# Label lines: file path, then the tab-separated fields of one labels.txt line.
LABEL_LINE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("transportation_mode", StringType()),
        StructField("extra", StringType()),
    ]
)


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_track_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``track_points`` line table under ``tables_dir``."""
    return spark.read.schema(TRACK_LINE_SCHEMA).parquet(_table(tables_dir, "track_points"))


def read_label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``trip_labels`` line table under ``tables_dir``."""
    return spark.read.schema(LABEL_LINE_SCHEMA).parquet(_table(tables_dir, "trip_labels"))


def read_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``job_runs`` request log under ``tables_dir``."""
    return spark.read.parquet(_table(tables_dir, "job_runs"))
