"""Structured Streaming versions of ingestion and the incremental reports."""

from tracksmith.streaming.jobs import (
    LATE_SCHEMA,
    POINTS_SCHEMA,
    QUARANTINE_SCHEMA,
    hourly_activity,
    hourly_activity_result,
    ingest_points,
    late_points,
    mode_catalogue,
    mode_catalogue_result,
    point_sessions,
    point_sessions_result,
    read_table,
    stream_label_lines,
    stream_track_lines,
)

__all__ = [
    "LATE_SCHEMA",
    "POINTS_SCHEMA",
    "QUARANTINE_SCHEMA",
    "hourly_activity",
    "hourly_activity_result",
    "ingest_points",
    "late_points",
    "mode_catalogue",
    "mode_catalogue_result",
    "point_sessions",
    "point_sessions_result",
    "read_table",
    "stream_label_lines",
    "stream_track_lines",
]
