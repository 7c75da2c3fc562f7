"""Builders for small line tables written by the tests themselves."""

from __future__ import annotations

import os
import tempfile

from tracksmith.sources.tables import LABEL_LINE_SCHEMA, TRACK_LINE_SCHEMA

# The six preamble lines every track file starts with (made up for the tests).
PREAMBLE = [
    ["GPS track export"],
    ["Datum WGS-84"],
    ["Altitude is in feet"],
    ["Reserved field 3"],
    ["0", "1", "200", "Unnamed", "0", "0", "3", "5066061"],
    ["0"],
]


def track_path(user: str, file: str, root: str = "/archive/tracks/Data") -> str:
    return f"{root}/{user}/Trajectory/{file}.plt"


def label_path(user: str, root: str = "/archive/tracks/Data") -> str:
    return f"{root}/{user}/labels.txt"


def point_line(path: str, lat, lon, day: str, time: str, altitude: str = "-777", extra=None) -> tuple:
    """One track line: path and fields as text."""
    return (path, str(lat), str(lon), "0", altitude, "0", day, time, extra)


def preamble_lines(path: str) -> list[tuple]:
    rows = []
    for fields in PREAMBLE:
        padded = fields[:7] + [None] * (7 - len(fields[:7]))
        extra = ",".join(fields[7:]) if len(fields) > 7 else None
        rows.append((path, *padded, extra))
    return rows


def label_line(path: str, start, end, mode, extra=None) -> tuple:
    return (path, start, end, mode, extra)


def header_line(path: str) -> tuple:
    return (path, "Start Time", "End Time", "Transportation Mode", None)


def write_tables(spark, track_rows: list[tuple], label_rows: list[tuple], folder: str | None = None) -> str:
    """Write the rows as ``track_points`` and ``trip_labels`` Parquet tables; return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="tracksmith-lines-")
    spark.createDataFrame(track_rows, TRACK_LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "track_points.parquet")
    )
    spark.createDataFrame(label_rows, LABEL_LINE_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "trip_labels.parquet")
    )
    return folder
