"""Validation and quarantine of points and intervals.

``valid_points`` / ``valid_intervals`` keep usable rows; ``rejected_points`` /
``rejected_intervals`` keep every other line with the first reason it fails,
so that valid plus rejected always adds up to the input.  Both sides are built
from the same predicates as the scans, in one pass over the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.parse import (
    label_path_user,
    parse_date,
    parse_number,
    parse_timestamp,
    track_path_ids,
)
from tracksmith.sources.scan import (
    INTERVAL_COLUMNS,
    POINT_COLUMNS,
    _label_cols,
    interval_is_readable,
    is_label_file,
    is_track_file,
    point_is_readable,
    scan_intervals,
    scan_points,
)


def point_in_range(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], bounds included, NaN failing."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def valid_points(points: DataFrame) -> DataFrame:
    """Points with coordinates in range, a date and an instant, and a user."""
    return points.where(
        point_in_range(F.col("latitude"), F.col("longitude"))
        & F.col("date").isNotNull()
        & F.col("datetime").isNotNull()
        & (F.col("user_id") != "")
    )


def valid_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals with a user and a non-empty mode.  Start after end passes."""
    return intervals.where((F.col("user_id") != "") & F.col("label").isNotNull() & (F.col("label") != ""))


def points_from_lines(track_lines: DataFrame) -> DataFrame:
    """Track lines straight to valid points, with each field parsed as few times as possible.

    Equal to ``valid_points(scan_points(lines))``.  ``abs(x) <= bound`` alone
    rejects NULL (not a number), NaN and out-of-range values, and a parsed
    instant implies present, valid date and time text, so the filter needs
    one parse of each field besides the projection's.  The date of a valid
    point is the date of its instant (both read in the session zone).
    """
    lat = parse_number(F.col("latitude"))
    lon = parse_number(F.col("longitude"))
    user_id, trajectory_id = track_path_ids(F.col("path"))
    instant = parse_timestamp(F.col("date_text"), F.col("time_text"))
    return track_lines.where(
        is_track_file(F.col("path"))
        & (F.abs(lat) <= 90.0)
        & (F.abs(lon) <= 180.0)
        & instant.isNotNull()
        & (user_id != "")
    ).select(
        user_id.alias("user_id"),
        trajectory_id.alias("trajectory_id"),
        F.to_date(instant).alias("date"),
        instant.alias("datetime"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def intervals_from_lines(label_lines: DataFrame) -> DataFrame:
    """Label lines straight to valid intervals."""
    return valid_intervals(scan_intervals(label_lines))


def classify_track_lines(track_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every track line with its typed point columns and ``reason``: NULL when valid, else the first failure.

    Reasons, in order: ``not_track_file``, ``unreadable``, ``no_user``,
    ``bad_time``, ``out_of_range``.  Columns named in ``keep`` are passed on.
    """
    lat = parse_number(F.col("latitude"))
    lon = parse_number(F.col("longitude"))
    user_id, trajectory_id = track_path_ids(F.col("path"))
    typed = track_lines.select(
        "path",
        "latitude",
        "longitude",
        "date_text",
        "time_text",
        user_id.alias("_user_id"),
        trajectory_id.alias("_trajectory_id"),
        parse_date(F.col("date_text")).alias("_date"),
        parse_timestamp(F.col("date_text"), F.col("time_text")).alias("_datetime"),
        lat.alias("_lat"),
        lon.alias("_lon"),
        *keep,
    )
    reason = (
        F.when(~is_track_file(F.col("path")), F.lit("not_track_file"))
        .when(
            ~point_is_readable(F.col("_lat"), F.col("_lon"), F.col("date_text"), F.col("time_text")),
            F.lit("unreadable"),
        )
        .when(F.col("_user_id") == "", F.lit("no_user"))
        .when(F.col("_date").isNull() | F.col("_datetime").isNull(), F.lit("bad_time"))
        .when(~point_in_range(F.col("_lat"), F.col("_lon")), F.lit("out_of_range"))
    )
    return typed.withColumn("reason", reason)


def split_track_lines(track_lines: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(valid points with the columns ``keep``, rejected raw lines with reason) from one classification."""
    classified = classify_track_lines(track_lines, keep)
    valid = classified.where(F.col("reason").isNull()).select(
        F.col("_user_id").alias("user_id"),
        F.col("_trajectory_id").alias("trajectory_id"),
        F.col("_date").alias("date"),
        F.col("_datetime").alias("datetime"),
        F.col("_lat").alias("latitude"),
        F.col("_lon").alias("longitude"),
        *keep,
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "path", "latitude", "longitude", "date_text", "time_text", "reason"
    )
    return valid, rejected


def rejected_points(track_lines: DataFrame) -> DataFrame:
    """Every track line that yields no valid point, with the first reason it fails."""
    return split_track_lines(track_lines)[1]


def classify_label_lines(label_lines: DataFrame) -> DataFrame:
    """Every label line with ``reason``: NULL when it yields a valid interval, else the first failure.

    Reasons, in order: ``not_label_file``, ``malformed``, ``no_user``, ``empty_mode``.
    """
    c = _label_cols()
    reason = (
        F.when(~is_label_file(c["path"]), F.lit("not_label_file"))
        .when(~interval_is_readable(c), F.lit("malformed"))
        .when(label_path_user(c["path"]) == "", F.lit("no_user"))
        .when(c["transportation_mode"] == "", F.lit("empty_mode"))
    )
    return label_lines.select("path", "start_time", "end_time", "transportation_mode", reason.alias("reason"))


def rejected_intervals(label_lines: DataFrame) -> DataFrame:
    """Every label line that yields no valid interval, with the first reason it fails."""
    return classify_label_lines(label_lines).where(F.col("reason").isNotNull())


def ingest_audit(track_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Per user: lines read and lines surviving validation, for tracks and labels.

    Both sides are pre-aggregated per user before they meet, so the outer join
    only sees one row per user and side.
    """
    pts = scan_points(track_lines)
    point_counts = pts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("point_lines"),
        F.count_if(
            point_in_range(F.col("latitude"), F.col("longitude"))
            & F.col("date").isNotNull()
            & F.col("datetime").isNotNull()
            & (F.col("user_id") != "")
        ).alias("valid_points"),
    )
    ivl = scan_intervals(label_lines)
    interval_counts = ivl.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interval_lines"),
        F.count_if((F.col("user_id") != "") & (F.col("label") != "")).alias("valid_intervals"),
    )
    joined = point_counts.join(interval_counts, "user_id", "full_outer")
    return joined.select(
        "user_id",
        F.coalesce("point_lines", F.lit(0)).cast("long").alias("point_lines"),
        F.coalesce("valid_points", F.lit(0)).cast("long").alias("valid_points"),
        F.coalesce("interval_lines", F.lit(0)).cast("long").alias("interval_lines"),
        F.coalesce("valid_intervals", F.lit(0)).cast("long").alias("valid_intervals"),
    )


__all__ = [
    "INTERVAL_COLUMNS",
    "POINT_COLUMNS",
    "classify_label_lines",
    "classify_track_lines",
    "ingest_audit",
    "intervals_from_lines",
    "point_in_range",
    "points_from_lines",
    "rejected_intervals",
    "rejected_points",
    "split_track_lines",
    "valid_intervals",
    "valid_points",
]
