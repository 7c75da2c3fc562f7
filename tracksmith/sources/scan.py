"""Typed scans of line tables: points from track lines, intervals from label lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.parse import (
    label_path_user,
    parse_date,
    parse_label_time,
    parse_number,
    parse_timestamp,
    track_path_ids,
)

POINT_COLUMNS = ["user_id", "trajectory_id", "date", "datetime", "latitude", "longitude"]
INTERVAL_COLUMNS = ["user_id", "start_ts", "end_ts", "label"]


def is_track_file(path: Column) -> Column:
    """Track readers read only files whose name ends in ``.plt``."""
    return path.endswith(".plt")


def is_label_file(path: Column) -> Column:
    """Label readers read only files named exactly ``labels.txt``."""
    return path.endswith("/labels.txt") | (path == "labels.txt")


def point_is_readable(lat: Column, lon: Column, date_text: Column, time_text: Column) -> Column:
    """A track line reads as a point when both coordinates are numbers and date and time text exist."""
    return lat.isNotNull() & lon.isNotNull() & date_text.isNotNull() & time_text.isNotNull()


def scan_points(track_lines: DataFrame) -> DataFrame:
    """Track lines to typed points.

    Keeps lines of ``.plt`` files whose latitude and longitude are numbers and
    whose date and time text are present; preamble lines fall out here.  The
    user and trajectory come from the path ('' when it is not a track path),
    ``date`` and ``datetime`` are NULL when the text is not a real date or
    instant.  Fields 3 to 5 and ``extra`` are never read, so junk altitude or
    an extra field does not cost a point.  Repeated lines stay repeated.
    """
    lat = parse_number(F.col("latitude"))
    lon = parse_number(F.col("longitude"))
    user_id, trajectory_id = track_path_ids(F.col("path"))
    return (
        track_lines.where(is_track_file(F.col("path")))
        .select(
            user_id.alias("user_id"),
            trajectory_id.alias("trajectory_id"),
            parse_date(F.col("date_text")).alias("date"),
            parse_timestamp(F.col("date_text"), F.col("time_text")).alias("datetime"),
            lat.alias("latitude"),
            lon.alias("longitude"),
            F.col("date_text"),
            F.col("time_text"),
        )
        .where(point_is_readable(F.col("latitude"), F.col("longitude"), F.col("date_text"), F.col("time_text")))
        .select(*POINT_COLUMNS)
    )


def interval_is_readable(label_lines_cols: dict[str, Column]) -> Column:
    """A label line reads as an interval when it has exactly three fields and both bounds parse."""
    c = label_lines_cols
    return (
        c["start_time"].isNotNull()
        & c["end_time"].isNotNull()
        & c["transportation_mode"].isNotNull()
        & c["extra"].isNull()
        & parse_label_time(c["start_time"]).isNotNull()
        & parse_label_time(c["end_time"]).isNotNull()
    )


def _label_cols() -> dict[str, Column]:
    return {n: F.col(n) for n in ("path", "start_time", "end_time", "transportation_mode", "extra")}


def scan_intervals(label_lines: DataFrame) -> DataFrame:
    """Label lines to typed trip intervals.

    Reads lines of files named ``labels.txt`` that have three fields and two
    parseable bounds (``yyyy/MM/dd HH:mm:ss``); header lines fail the parse and
    drop out.  The mode text is kept exactly as typed.  Repeated lines stay
    repeated and a start after its end is kept.
    """
    return label_lines.where(is_label_file(F.col("path")) & interval_is_readable(_label_cols())).select(
        label_path_user(F.col("path")).alias("user_id"),
        parse_label_time(F.col("start_time")).alias("start_ts"),
        parse_label_time(F.col("end_time")).alias("end_ts"),
        F.col("transportation_mode").alias("label"),
    )
