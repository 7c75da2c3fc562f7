"""The two statistics reports and the mode catalogue, plus their intermediate totals.

Aggregations run on trip groups: a group standing for ``copies`` identical
trips contributes ``copies`` times to sums and counts, which gives exactly
the results of expanding it first.  Time is summed as whole seconds and
divided once, so totals do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.operators.sequence import explode_ids

DAILY_STATISTICS_COLUMNS = [
    "user_id",
    "label",
    "max_daily_distance_km",
    "min_daily_distance_km",
    "avg_daily_distance_km",
    "max_daily_duration_h",
    "min_daily_duration_h",
    "avg_daily_duration_h",
]

TRIP_STATISTICS_COLUMNS = [
    "user_id",
    "label",
    "number_of_trips",
    "min_trip_km",
    "max_trip_km",
    "avg_trip_km",
    "max_trip_duration_h",
    "min_trip_duration_h",
    "avg_trip_duration_h",
]


def _hours(seconds):
    return seconds / F.lit(3600.0)


def daily_seconds(trip_segs: DataFrame) -> DataFrame:
    """Per user, mode and date of a segment's first point: km and whole seconds, copies counted."""
    return trip_segs.groupBy("user_id", "label", "date").agg(
        F.sum(F.col("dist_km") * F.col("copies")).alias("daily_distance_km"),
        F.sum(F.col("secs") * F.col("copies")).alias("daily_s"),
    )


def daily_totals(trip_segs: DataFrame) -> DataFrame:
    """Distance and moving time per user, mode and day, summed over all trips of that day."""
    return daily_seconds(trip_segs).select(
        "user_id", "label", "date", "daily_distance_km", _hours(F.col("daily_s")).alias("daily_duration_h")
    )


def daily_summary(trip_segs: DataFrame) -> DataFrame:
    """Largest, smallest and mean daily distance and moving time per user and mode, in report order."""
    days = daily_seconds(trip_segs)
    return (
        days.groupBy("user_id", "label")
        .agg(
            F.max("daily_distance_km").alias("max_daily_distance_km"),
            F.min("daily_distance_km").alias("min_daily_distance_km"),
            F.avg("daily_distance_km").alias("avg_daily_distance_km"),
            _hours(F.max("daily_s")).alias("max_daily_duration_h"),
            _hours(F.min("daily_s")).alias("min_daily_duration_h"),
            (F.sum("daily_s") / (F.count(F.lit(1)) * F.lit(3600.0))).alias("avg_daily_duration_h"),
        )
        .orderBy("user_id", "label")
    )


def group_totals(trip_segs: DataFrame) -> DataFrame:
    """Per trip group: total km and whole seconds of one of its trips, with ``copies`` and ``first_id``."""
    return trip_segs.groupBy("user_id", "label", "first_id", "copies").agg(
        F.sum("dist_km").alias("total_distance_km"),
        F.sum("secs").alias("total_s"),
        F.min("date").alias("first_date"),
    )


def trip_totals(trip_segs: DataFrame) -> DataFrame:
    """Distance and moving time of each trip that has at least one segment."""
    return explode_ids(group_totals(trip_segs), "first_id", "copies", "label_id").select(
        "user_id",
        "label",
        "label_id",
        "total_distance_km",
        _hours(F.col("total_s")).alias("total_duration_h"),
    )


def trip_summary(trip_segs: DataFrame) -> DataFrame:
    """Trip count and smallest, largest and mean trip distance and moving time per user and mode."""
    g = group_totals(trip_segs)
    return (
        g.groupBy("user_id", "label")
        .agg(
            F.sum("copies").cast("long").alias("number_of_trips"),
            F.min("total_distance_km").alias("min_trip_km"),
            F.max("total_distance_km").alias("max_trip_km"),
            (F.sum(F.col("total_distance_km") * F.col("copies")) / F.sum("copies")).alias("avg_trip_km"),
            _hours(F.max("total_s")).alias("max_trip_duration_h"),
            _hours(F.min("total_s")).alias("min_trip_duration_h"),
            (F.sum(F.col("total_s") * F.col("copies")) / (F.sum("copies") * F.lit(3600.0))).alias(
                "avg_trip_duration_h"
            ),
        )
        .orderBy("user_id", "label")
    )


def distinct_modes(intervals: DataFrame) -> DataFrame:
    """Distinct mode strings of valid intervals, exactly as typed, in binary order."""
    return intervals.select("label").distinct().orderBy("label")
