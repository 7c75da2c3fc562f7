"""A track archive: the shared, lazily built chain from raw lines to trip segments.

Every report starts the same way: lines to valid points and valid intervals,
intervals to trip groups, points to moving pairs, pairs to trip segments.
``TrackArchive`` builds each stage once per archive object and hands out the
DataFrames; nothing runs until a report is written or collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tracksmith.operators import quality, reports, segments, trips
from tracksmith.operators.sequence import task_count
from tracksmith.operators.trips import DEFAULT_BIN_SECONDS
from tracksmith.sources import files, tables
from tracksmith.sources.scan import scan_intervals, scan_points


@dataclass
class TrackArchive:
    """Raw track and label lines plus every stage derived from them."""

    track_lines: DataFrame
    label_lines: DataFrame
    bin_seconds: int = DEFAULT_BIN_SECONDS
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "TrackArchive":
        """Line tables ``track_points`` and ``trip_labels`` under ``tables_dir``."""
        return cls(tables.read_track_lines(spark, tables_dir), tables.read_label_lines(spark, tables_dir), **kw)

    @classmethod
    def from_files(cls, spark: SparkSession, root: str, **kw) -> "TrackArchive":
        """A raw tree of ``<user>/Trajectory/*.plt`` and ``<user>/labels.txt`` files under ``root``."""
        return cls(files.track_lines_from_files(spark, root), files.label_lines_from_files(spark, root), **kw)

    @classmethod
    def open(cls, spark: SparkSession, source: str, input_format: str = "tables", **kw) -> "TrackArchive":
        """``input_format`` is ``tables`` (line tables) or ``files`` (raw tree)."""
        if input_format == "files":
            return cls.from_files(spark, source, **kw)
        if input_format == "tables":
            return cls.from_tables(spark, source, **kw)
        raise ValueError(f"unknown input format {input_format!r}")

    @cached_property
    def tasks(self) -> int | None:
        """How many tasks share the points when they are sorted; only the lines are counted for it."""
        return task_count(self.track_lines)

    @cached_property
    def scanned_points(self) -> DataFrame:
        return scan_points(self.track_lines)

    @cached_property
    def scanned_intervals(self) -> DataFrame:
        return scan_intervals(self.label_lines)

    @cached_property
    def points(self) -> DataFrame:
        """Valid points."""
        return quality.points_from_lines(self.track_lines)

    @cached_property
    def intervals(self) -> DataFrame:
        """Valid intervals."""
        return quality.valid_intervals(self.scanned_intervals)

    @cached_property
    def groups(self) -> DataFrame:
        """Distinct valid intervals with copies and first trip id."""
        return trips.trip_groups(self.intervals)

    @cached_property
    def unnumbered_groups(self) -> DataFrame:
        """Distinct valid intervals with copies, without trip ids."""
        return trips.interval_groups(self.intervals)

    @cached_property
    def trips(self) -> DataFrame:
        """Valid intervals with trip ids."""
        return trips.assign_trip_ids(self.intervals)

    @cached_property
    def point_groups(self) -> DataFrame:
        """Valid points matched to trip groups (copies not expanded)."""
        return trips.point_group_matches(self.points, self.groups, self.bin_seconds, self.tasks)

    @cached_property
    def labelled_points(self) -> DataFrame:
        return trips.labelled_points(self.points, self.groups, self.bin_seconds, self.tasks)

    @cached_property
    def pairs(self) -> DataFrame:
        """Each user's moving consecutive point pairs."""
        return segments.moving_pairs(self.points, self.bin_seconds, self.tasks)

    @cached_property
    def trip_segments(self) -> DataFrame:
        """Moving pairs per trip group (copies not expanded)."""
        return segments.trip_segments(self.pairs, self.groups, self.bin_seconds)

    @cached_property
    def mode_segments(self) -> DataFrame:
        """Moving pairs per interval group without trip ids, for results that never name a trip."""
        return segments.trip_segments(self.pairs, self.unnumbered_groups, self.bin_seconds)

    @cached_property
    def segments(self) -> DataFrame:
        """One row per segment and trip id."""
        return segments.segments(self.trip_segments)

    @cached_property
    def segment_speeds(self) -> DataFrame:
        return segments.segment_speed(self.segments)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return reports.daily_totals(self.mode_segments)

    @cached_property
    def trip_totals(self) -> DataFrame:
        return reports.trip_totals(self.trip_segments)

    def daily_statistics(self) -> DataFrame:
        return reports.daily_summary(self.mode_segments)

    def transportation_statistics(self) -> DataFrame:
        return reports.trip_summary(self.trip_segments)

    def transportation_modes(self) -> DataFrame:
        return reports.distinct_modes(self.intervals)
