"""Readers: raw line tables or raw file trees in, typed points and intervals out."""

from tracksmith.sources.files import label_lines_from_files, track_lines_from_files
from tracksmith.sources.scan import scan_intervals, scan_points
from tracksmith.sources.tables import (
    LABEL_LINE_SCHEMA,
    TRACK_LINE_SCHEMA,
    read_job_runs,
    read_label_lines,
    read_track_lines,
)

__all__ = [
    "LABEL_LINE_SCHEMA",
    "TRACK_LINE_SCHEMA",
    "label_lines_from_files",
    "read_job_runs",
    "read_label_lines",
    "read_track_lines",
    "scan_intervals",
    "scan_points",
    "track_lines_from_files",
]
