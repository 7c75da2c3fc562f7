"""Ready-made queries over a folder of line tables.

Each function takes a session and the folder holding the ``track_points``,
``trip_labels`` and ``job_runs`` tables, and returns a lazy DataFrame.  The
report jobs write their CSV under a fresh folder in the cluster's shared
folder and return the report read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith import streaming
from tracksmith.functions import parse
from tracksmith.operators import (
    analytics,
    modes,
    places,
    profiles,
    quality,
    regions,
    segments,
    tiles,
    trips,
)
from tracksmith.plans.archive import TrackArchive
from tracksmith.session import fresh_dir, materialize
from tracksmith.sources import tables
from tracksmith.sources.tables import schema_of
from tracksmith.streaming import distance


def _archive(spark: SparkSession, tables_dir: str) -> TrackArchive:
    return TrackArchive.from_tables(spark, tables_dir)


# Readers and validation.


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).scanned_points


def scan_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).scanned_intervals


def valid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).points


def valid_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).intervals


def _quarantined(spark: SparkSession, valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Write the valid and the rejected rows side by side, and read the rejected ones back."""
    root = fresh_dir(spark, "validated")
    valid.write.parquet(f"{root}/valid")
    rejected.write.parquet(f"{root}/rejected")
    return spark.read.schema(rejected.schema).parquet(f"{root}/rejected")


def rejected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantined(spark, *quality.split_track_lines(tables.read_track_lines(spark, tables_dir)))


def rejected_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.read_label_lines(spark, tables_dir)
    return _quarantined(spark, quality.intervals_from_lines(lines), quality.rejected_intervals(lines))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return quality.ingest_audit(a.track_lines, a.label_lines)


# Trips and the interval join.


def assign_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).trips


def labelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).labelled_points


def unlabelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return trips.unlabelled_points(a.points, a.intervals, a.bin_seconds)


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return trips.label_coverage(a.points, a.groups, a.bin_seconds, a.tasks)


def inverted_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.inverted_intervals(_archive(spark, tables_dir).trips)


def interval_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.interval_conflicts(_archive(spark, tables_dir).trips)


def trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_chains(_archive(spark, tables_dir).groups)


def mode_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.mode_transitions(_archive(spark, tables_dir).groups)


# Segments and their measures.


def segments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).segments


def segment_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).segment_speeds


def trajectory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return segments.trajectory_summary(a.points, a.bin_seconds, a.tasks)


def tracking_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return segments.tracking_gaps(a.points, bin_seconds=a.bin_seconds)


def duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.duplicate_points(_archive(spark, tables_dir).points)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).daily_totals


def trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _archive(spark, tables_dir).trip_totals


# The report jobs, run end to end and read back from the CSV they wrote.


TRIP_TOTALS_SCHEMA = schema_of(
    "user_id string, label string, label_id bigint, total_distance_km double, total_duration_h double"
)


# Analyses of trips, segments and points.


def trip_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return analytics.trip_idle_time(a.trip_segments, a.groups)


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_duration_histogram(_archive(spark, tables_dir).trip_segments)


def trip_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_speeds(_archive(spark, tables_dir).trip_segments)


def trip_bounding_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_bounding_boxes(_archive(spark, tables_dir).point_groups)


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_endpoints(_archive(spark, tables_dir).point_groups)


def od_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    return analytics.od_cell_counts(a.point_groups, a.trip_segments)


def cell_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cell_activity(_archive(spark, tables_dir).points)


def approx_busiest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.busiest_cells(_archive(spark, tables_dir).points)


def approx_mode_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_mode_speed_percentiles(_archive(spark, tables_dir).trip_segments)


def mode_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.mode_speed_percentiles(_archive(spark, tables_dir).trip_segments)


def approx_users_per_mode_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_users_per_mode_month(_archive(spark, tables_dir).mode_segments)


def trip_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_sample(_archive(spark, tables_dir).trip_totals)


def implausible_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.implausible_segments(_archive(spark, tables_dir).segment_speeds)


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.report_reconciliation(_archive(spark, tables_dir).trip_segments)


def distance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distance_rollup(_archive(spark, tables_dir).mode_segments)


def monthly_mode_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_mode_share(_archive(spark, tables_dir).mode_segments)


def active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.active_days(_archive(spark, tables_dir).mode_segments)


def cumulative_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cumulative_distance(_archive(spark, tables_dir).mode_segments)


def hourly_mode_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_mode_profile(_archive(spark, tables_dir).mode_segments)


def monthly_trip_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_trip_statistics(_archive(spark, tables_dir).trip_segments)


def longest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.longest_trips(_archive(spark, tables_dir).trip_segments)


def top_users_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_users_by_distance(_archive(spark, tables_dir).mode_segments)


def trip_segment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trip_segment_gaps(_archive(spark, tables_dir).trip_segments)


def co_located_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.co_located_users(_archive(spark, tables_dir).points)


# Places.


def stay_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.stay_points(_archive(spark, tables_dir).points)


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.location_clusters(spark, places.stay_points(_archive(spark, tables_dir).points))


def user_home_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = materialize(spark, places.stay_points(_archive(spark, tables_dir).points))
    return places.user_home_places(stays, places.location_clusters(spark, stays))


# Streaming jobs, run until the available input is consumed, then read back.


def _stream_root(spark: SparkSession) -> str:
    return fresh_dir(spark, "streams")


def stream_point_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _stream_root(spark)
    lines = streaming.stream_track_lines(spark, tables_dir)
    streaming.ingest_points(lines, f"{root}/points", f"{root}/quarantine", f"{root}/checkpoint")
    return streaming.read_table(spark, f"{root}/points", streaming.POINTS_SCHEMA)


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _stream_root(spark)
    streaming.hourly_activity(streaming.stream_track_lines(spark, tables_dir), f"{root}/hourly", f"{root}/checkpoint")
    return streaming.hourly_activity_result(spark, f"{root}/hourly")


def stream_point_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _stream_root(spark)
    streaming.point_sessions(streaming.stream_track_lines(spark, tables_dir), f"{root}/sessions", f"{root}/checkpoint")
    return streaming.point_sessions_result(spark, f"{root}/sessions")


def stream_mode_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _stream_root(spark)
    streaming.mode_catalogue(streaming.stream_label_lines(spark, tables_dir), f"{root}/modes", f"{root}/checkpoint")
    return streaming.mode_catalogue_result(spark, f"{root}/modes")


def stream_late_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _stream_root(spark)
    streaming.late_points(
        streaming.stream_track_lines(spark, tables_dir), f"{root}/late", f"{root}/seen", f"{root}/checkpoint"
    )
    return streaming.read_table(spark, f"{root}/late", streaming.LATE_SCHEMA)


def stream_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live user's distance and moving time per day, after all lines of the feed have arrived."""
    root = _stream_root(spark)
    distance.keep_daily_distance(distance.stream_feed(spark, tables_dir), f"{root}/totals", f"{root}/checkpoint")
    return distance.daily_distance_result(spark, f"{root}/totals")


# Materialised tables.


# Mode inference.


def mode_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modes.mode_classifier(_archive(spark, tables_dir).trip_segments)


def unlabelled_mode_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _archive(spark, tables_dir)
    unlabelled = trips.unlabelled_points(a.points, a.intervals, a.bin_seconds)
    return modes.unlabelled_mode_inference(unlabelled, a.trip_segments, tasks=a.tasks)


# The pipeline's individual steps, each exposed over the whole tables.


def point_path_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and trajectory ids of every distinct track file path ('' where the path is not a track path)."""
    paths = tables.read_track_lines(spark, tables_dir).select("path").distinct()
    user_id, trajectory_id = parse.track_path_ids(F.col("path"))
    return paths.select("path", user_id.alias("user_id"), trajectory_id.alias("trajectory_id"))


def interval_path_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User id of every distinct label file path ('' where the path is not a label path)."""
    paths = tables.read_label_lines(spark, tables_dir).select("path").distinct()
    return paths.select("path", parse.label_path_user(F.col("path")).alias("user_id"))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of the track lines with its date (NULL when invalid)."""
    texts = tables.read_track_lines(spark, tables_dir).where(F.col("date_text").isNotNull()).select("date_text").distinct()
    return texts.select("date_text", parse.parse_date(F.col("date_text")).alias("date"))


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (date text, time text) of the track lines with its instant (NULL when invalid)."""
    texts = (
        tables.read_track_lines(spark, tables_dir)
        .where(F.col("date_text").isNotNull() & F.col("time_text").isNotNull())
        .select("date_text", "time_text")
        .distinct()
    )
    return texts.select(
        "date_text", "time_text", parse.parse_timestamp(F.col("date_text"), F.col("time_text")).alias("datetime")
    )


def next_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled point with the next point of its trip."""
    a = _archive(spark, tables_dir)
    return segments.next_points(a.point_groups, a.bin_seconds)


def moving_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive pairs of each trip whose position changes, with distance and hours."""
    return valid_measures(spark, tables_dir).drop("measures_valid")


def valid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's moving pairs flagged by whether their distance and hours are numbers."""
    return segments.measured_pairs(next_point(spark, tables_dir))


def segment_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments_query(spark, tables_dir).select(
        "user_id", "label", "label_id", "datetime", "next_datetime", "dist_part_km"
    )


def segment_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments_query(spark, tables_dir).select(
        "user_id", "label", "label_id", "datetime", "next_datetime", "time_part_h"
    )


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily statistics report as a DataFrame, in report order, without writing it."""
    return _archive(spark, tables_dir).daily_statistics()


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip statistics report as a DataFrame, in report order, without writing it."""
    return _archive(spark, tables_dir).transportation_statistics()


def distinct_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mode catalogue as a DataFrame, in binary order, without writing it."""
    return _archive(spark, tables_dir).transportation_modes()


# Tracks, map and users.


def area_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas that many people reach one after another in a day."""
    return regions.area_sequences(spark, _archive(spark, tables_dir).points)


def travel_time_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly each part of the map can be reached from its busiest spot."""
    return regions.travel_time_map(spark, _archive(spark, tables_dir).points)


def traveller_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users in five groups by how they divide their distance among transport modes."""
    return profiles.traveller_types(spark, _archive(spark, tables_dir).mode_segments)


def private_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity by hour of the week, with noise that hides each user."""
    return profiles.private_week_profile(spark, _archive(spark, tables_dir).points)


def tiled_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all valid points by map tile and report what each tile holds."""
    path = fresh_dir(spark, "tiled_archive")
    tiles.write_tiles(_archive(spark, tables_dir).points, path)
    return tiles.tile_summary(spark.read.parquet(path))
