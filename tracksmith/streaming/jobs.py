"""Structured Streaming jobs over arriving track and label lines.

Sources are line tables read as file streams.  Every job keeps its progress
(and aggregation state) in a checkpoint folder, and writes each micro-batch
with ``foreachBatch`` into a folder named by the batch id, replacing it if it
exists.  A batch that is replayed after a stop therefore overwrites its own
output instead of adding to it: restarts neither lose nor double-count rows.

* ``ingest_points``: valid points appended to a points table, rejected lines
  (with reasons) to a quarantine table.
* ``hourly_activity``: points per user and UTC hour of event time; no
  watermark, so late lines still update their hour (update mode).
* ``point_sessions``: per-user session windows with a 30-minute gap; late
  lines may merge sessions, so the full result is re-emitted (complete mode).
* ``mode_catalogue``: distinct modes with the first start time seen.
* ``late_points``: per user, points arriving after their hour window had
  closed for that user, i.e. after later fixes of the user were already seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tracksmith.operators.quality import split_track_lines, valid_intervals
from tracksmith.operators.sequence import deal, prior_max_by_bins, task_count
from tracksmith.sources.scan import scan_intervals
from tracksmith.sources.tables import LABEL_LINE_SCHEMA, TRACK_LINE_SCHEMA, schema_of

BATCH_COLUMN = "batch_id"


POINTS_SCHEMA = schema_of(
    "user_id string, trajectory_id string, date date, datetime timestamp, latitude double, longitude double"
)
QUARANTINE_SCHEMA = schema_of(
    "path string, latitude string, longitude string, date_text string, time_text string, reason string"
)
HOURLY_SCHEMA = schema_of(
    "user_id string, window_start timestamp, points bigint, first_time timestamp, last_time timestamp"
)
SESSION_SCHEMA = schema_of("user_id string, session_start timestamp, session_end timestamp, points bigint")
CATALOGUE_SCHEMA = schema_of("label string, first_seen timestamp")
SEEN_SCHEMA = schema_of("user_id string, seen_until timestamp")
LATE_SCHEMA = schema_of(
    "user_id string, trajectory_id string, datetime timestamp, latitude double, longitude double, "
    "seen_until timestamp, late_by_s bigint"
)


def stream_lines(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet line files arriving in ``source_dir`` as a stream (only files and folders matching ``glob``).

    Files that appear in the folder later are picked up by later batches;
    ``max_files_per_trigger`` bounds how many one batch takes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}" if glob else source_dir)


def stream_track_lines(spark: SparkSession, source_dir: str, glob: str | None = "track_points*.parquet", **kw) -> DataFrame:
    """Arriving track line files as a stream."""
    return stream_lines(spark, source_dir, TRACK_LINE_SCHEMA, glob, **kw)


def stream_label_lines(spark: SparkSession, source_dir: str, glob: str | None = "trip_labels*.parquet", **kw) -> DataFrame:
    """Arriving label line files as a stream."""
    return stream_lines(spark, source_dir, LABEL_LINE_SCHEMA, glob, **kw)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def run_batches(query_builder, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str = "append") -> StreamingQuery:
    query = (
        query_builder.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_points(lines: DataFrame, points_dir: str, quarantine_dir: str, checkpoint: str) -> StreamingQuery:
    """Validate arriving track lines; valid points go to ``points_dir``, rejected lines to ``quarantine_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid, rejected = split_track_lines(batch)
            write_batch(valid, points_dir, batch_id)
            write_batch(rejected, quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    return run_batches(lines, checkpoint, handle)


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """A table written batch by batch, without its batch column."""
    full = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    return spark.read.schema(full).parquet(root).drop(BATCH_COLUMN)


def _valid_points_stream(lines: DataFrame) -> DataFrame:
    return split_track_lines(lines)[0]


def hourly_activity(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Points, first and last time per user and UTC hour, updated as lines arrive (no watermark)."""
    points = _valid_points_stream(lines)
    agg = points.groupBy("user_id", F.window("datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("points"), F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time")
    )
    rows = agg.select("user_id", F.col("w.start").alias("window_start"), "points", "first_time", "last_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_batches(rows, checkpoint, handle, mode="update")


def hourly_activity_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly table: per key, the latest (largest) running aggregate emitted."""
    return (
        read_table(spark, out_dir, HOURLY_SCHEMA)
        .groupBy("user_id", "window_start")
        .agg(
            F.max("points").alias("points"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def point_sessions(lines: DataFrame, out_dir: str, checkpoint: str, gap_seconds: int = 1800) -> StreamingQuery:
    """Per-user activity sessions (no pause of ``gap_seconds`` or more), re-emitted whole as lines arrive."""
    points = _valid_points_stream(lines)
    # A session window also joins fixes exactly one gap apart, and times are whole seconds.
    gap = f"{gap_seconds - 1} seconds"
    agg = points.groupBy("user_id", F.session_window("datetime", gap).alias("s")).agg(
        F.min("datetime").alias("session_start"), F.max("datetime").alias("session_end"), F.count(F.lit(1)).alias("points")
    )
    rows = agg.select("user_id", "session_start", "session_end", "points")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_batches(rows, checkpoint, handle, mode="complete")


def point_sessions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions as of the last completed batch."""
    df = spark.read.schema(StructType([*SESSION_SCHEMA.fields, StructField(BATCH_COLUMN, LongType())])).parquet(out_dir)
    last = df.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return df.join(last, BATCH_COLUMN).drop(BATCH_COLUMN)


def mode_catalogue(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Distinct modes of valid label lines with the earliest start seen, updated as lines arrive."""
    intervals = valid_intervals(scan_intervals(lines))
    agg = intervals.groupBy("label").agg(F.min("start_ts").alias("first_seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run_batches(agg, checkpoint, handle, mode="update")


def mode_catalogue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir, CATALOGUE_SCHEMA).groupBy("label").agg(F.min("first_seen").alias("first_seen"))


def _prior_max_by_arrival(points: DataFrame, tasks: int | None, chunk_rows: int = 1 << 17) -> DataFrame:
    """Per row, the user's largest event time among rows that arrived earlier in the same batch.

    Arrival order is that of the files' modification times and names, then of the rows in a file
    (``_arrival``); the running maximum is split by chunks of rows so no task orders a whole user.
    ``tasks`` share the points.
    """
    chunk = F.struct("_arrival.file_time", "_arrival.file", F.floor(F.col("_arrival.row") / chunk_rows).alias("chunk"))
    seq = deal(points.withColumn("_chunk", chunk), tasks, "user_id", "_chunk")
    return prior_max_by_bins(seq, ["user_id"], "_chunk", ["_arrival"], "datetime", "prior_max").drop("_chunk")


def late_points(lines: DataFrame, late_dir: str, seen_dir: str, checkpoint: str, allowed_lateness_s: int = 3600) -> StreamingQuery:
    """Set aside points whose UTC hour window had closed for their user when they arrived.

    A user's window closes once a fix of that user more than
    ``allowed_lateness_s`` past the window's end has been seen, in an earlier
    batch or earlier in the same batch.  The per-user latest time seen is
    kept in ``seen_dir`` (one version per batch), the late points in ``late_dir``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = split_track_lines(batch, keep=["_arrival"])[0]
        ranked = _prior_max_by_arrival(points, task_count(batch))
        if batch_id > 0:
            seen = spark.read.schema(SEEN_SCHEMA).parquet(_batch_path(seen_dir, batch_id - 1))
            ranked = ranked.join(seen.withColumnRenamed("seen_until", "_seen_before"), "user_id", "left").withColumn(
                "prior_max", F.greatest("prior_max", "_seen_before")
            )
        window_end = F.date_trunc("hour", F.col("datetime")) + F.expr("INTERVAL 1 HOUR")
        late = ranked.where(F.unix_seconds("prior_max") - F.unix_seconds(window_end) > allowed_lateness_s).select(
            "user_id",
            "trajectory_id",
            "datetime",
            "latitude",
            "longitude",
            F.col("prior_max").alias("seen_until"),
            (F.unix_seconds("prior_max") - F.unix_seconds("datetime")).alias("late_by_s"),
        )
        write_batch(late, late_dir, batch_id)
        seen_now = points.groupBy("user_id").agg(F.max("datetime").alias("seen_until"))
        if batch_id > 0:
            seen_now = (
                spark.read.schema(SEEN_SCHEMA).parquet(_batch_path(seen_dir, batch_id - 1))
                .unionByName(seen_now)
                .groupBy("user_id")
                .agg(F.max("seen_until").alias("seen_until"))
            )
        write_batch(seen_now, seen_dir, batch_id)

    arrival = F.struct(
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return run_batches(lines.withColumn("_arrival", arrival), checkpoint, handle)
