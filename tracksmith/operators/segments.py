"""Moving segments: consecutive point pairs with distance and elapsed time.

A trip's points are all of its user's valid points whose time lies in the
trip's interval, and membership depends on time alone, so in the order
(datetime, latitude, longitude) a trip's points are one contiguous run of its
user's points.  A trip's consecutive pairs are therefore exactly the user's
consecutive pairs whose first point starts at or after the trip's start and
whose second point ends at or before its end.  ``moving_pairs`` computes the
user's pairs once, label-free; ``trip_segments`` assigns them to trip groups
with the same binned join as the point join.

Exact repeats of a point are adjacent in that order and form stationary
pairs, which are dropped, so nothing has to remove repeats before the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.geo import great_circle_km, seconds_between, speed_kmh, time_bin
from tracksmith.operators.sequence import deal, explode_ids, lead_across_bins
from tracksmith.operators.trips import DEFAULT_BIN_SECONDS, interval_bins, with_time_keys

SEGMENT_COLUMNS = [
    "user_id",
    "label",
    "label_id",
    "latitude",
    "longitude",
    "date",
    "datetime",
    "next_latitude",
    "next_longitude",
    "next_datetime",
    "dist_part_km",
    "time_part_h",
]

_ORDER = ["datetime", "latitude", "longitude"]


def consecutive_pairs(
    points: DataFrame,
    keys: list[str],
    bin_seconds: int = DEFAULT_BIN_SECONDS,
    extra: tuple[str, ...] = ("date",),
    tasks: int | None = None,
) -> DataFrame:
    """Points of each key paired with the next different one in (datetime, latitude, longitude) order.

    Keeps only pairs whose position changes (exact comparison) and whose
    distance is a number; adds ``dist_km`` and ``secs`` (whole seconds).
    The result keeps ``_bin``, the time bin of the first point.  ``tasks`` share the points (see ``task_count``).
    """
    binned = points.select(*keys, *extra, *_ORDER).withColumn("_bin", time_bin(F.col("datetime"), bin_seconds))
    # Shuffled before rows are packed for the window, which doubles their size.
    binned = deal(binned, tasks, *keys, "_bin")
    linked = lead_across_bins(binned, keys, "_bin", _ORDER, None, "_next")
    pairs = linked.where(F.col("_next").isNotNull()).select(
        *keys,
        "_bin",
        *extra,
        *_ORDER,
        F.col("_next.latitude").alias("next_latitude"),
        F.col("_next.longitude").alias("next_longitude"),
        F.col("_next.datetime").alias("next_datetime"),
    )
    moving = pairs.where(
        (F.col("latitude") != F.col("next_latitude")) | (F.col("longitude") != F.col("next_longitude"))
    )
    measured = moving.withColumn(
        "dist_km",
        great_circle_km(F.col("latitude"), F.col("longitude"), F.col("next_latitude"), F.col("next_longitude")),
    ).withColumn("secs", seconds_between(F.col("datetime"), F.col("next_datetime")))
    return measured.where(F.col("dist_km").isNotNull() & ~F.isnan("dist_km") & F.col("secs").isNotNull())


def next_points(point_groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Every labelled point with the next point of its trip (NULL on a trip's last point).

    Trips are ordered by (datetime, latitude, longitude); a repeated point's
    next point is its own copy (rows that tie on the order are identical).  The ``lead`` runs per (trip group, time bin)
    with bridges between bins, and copies of a group are expanded at the end.
    """
    keys = ["user_id", "first_id"]
    rows = point_groups.select("user_id", "first_id", "copies", "label", "date", *_ORDER)
    binned = rows.withColumn("_bin", time_bin(F.col("datetime"), bin_seconds))
    linked = lead_across_bins(binned, keys, "_bin", _ORDER, None, "_next")
    out = linked.select(
        "user_id",
        "label",
        "first_id",
        "copies",
        "latitude",
        "longitude",
        "date",
        "datetime",
        F.col("_next.latitude").alias("next_latitude"),
        F.col("_next.longitude").alias("next_longitude"),
        F.col("_next.datetime").alias("next_datetime"),
    )
    return explode_ids(out, "first_id", "copies", "label_id").select(
        "user_id",
        "label",
        "label_id",
        "latitude",
        "longitude",
        "date",
        "datetime",
        "next_latitude",
        "next_longitude",
        "next_datetime",
    )


def measured_pairs(next_pts: DataFrame) -> DataFrame:
    """Consecutive moving pairs of each trip with their measures, before invalid measures are dropped.

    ``measures_valid`` says whether the pair survives (distance and hours
    are numbers); the segments are exactly the rows where it is true.
    """
    moving = next_pts.where(
        F.col("next_datetime").isNotNull()
        & ((F.col("latitude") != F.col("next_latitude")) | (F.col("longitude") != F.col("next_longitude")))
    )
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("next_latitude"), F.col("next_longitude"))
    hours = seconds_between(F.col("datetime"), F.col("next_datetime")) / F.lit(3600.0)
    measured = moving.withColumn("dist_part_km", km).withColumn("time_part_h", hours)
    ok = (
        F.col("dist_part_km").isNotNull()
        & ~F.isnan("dist_part_km")
        & F.col("time_part_h").isNotNull()
        & ~F.isnan("time_part_h")
    )
    return measured.withColumn("measures_valid", ok)


def moving_pairs(points: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS, tasks: int | None = None) -> DataFrame:
    """Each user's moving consecutive point pairs, independent of any label."""
    return consecutive_pairs(points, ["user_id"], bin_seconds, tasks=tasks)


def trip_segments(pairs: DataFrame, groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Moving pairs assigned to every trip group whose interval contains both of their points.

    One row per (pair, group); ``copies`` says how many trips the group
    stands for, and ``first_id`` its first trip id when the groups are
    numbered.  The pair side arrives partitioned by (user_id, _bin) from its
    window, so the join shuffles only the interval side.
    """
    p = with_time_keys(pairs, groups, bin_seconds).alias("p")
    i = interval_bins(groups, bin_seconds).alias("i")
    ids = ["i.first_id"] if "first_id" in groups.columns else []
    return p.join(
        i,
        (F.col("p.user_id") == F.col("i.user_id"))
        & (F.col("p._bin") == F.col("i._bin"))
        & (F.col("p.datetime") >= F.col("i.start_ts"))
        & (F.col("p.next_datetime") <= F.col("i.end_ts")),
    ).select(
        "p.user_id",
        "i.label",
        *ids,
        "i.copies",
        "p.latitude",
        "p.longitude",
        "p.date",
        "p.datetime",
        "p.next_latitude",
        "p.next_longitude",
        "p.next_datetime",
        "p.dist_km",
        "p.secs",
    )


def segments(trip_segs: DataFrame) -> DataFrame:
    """One row per segment and trip id, with ``dist_part_km`` and ``time_part_h``."""
    return explode_ids(trip_segs, "first_id", "copies", "label_id").select(
        "user_id",
        "label",
        "label_id",
        "latitude",
        "longitude",
        "date",
        "datetime",
        "next_latitude",
        "next_longitude",
        "next_datetime",
        F.col("dist_km").alias("dist_part_km"),
        (F.col("secs") / F.lit(3600.0)).alias("time_part_h"),
    )


def segment_speed(segs: DataFrame) -> DataFrame:
    """Speed of every segment in km/h; NULL for zero-hour segments."""
    return segs.select(
        "user_id",
        "label",
        "label_id",
        "datetime",
        "next_datetime",
        "dist_part_km",
        "time_part_h",
        speed_kmh(F.col("dist_part_km"), F.col("time_part_h")).alias("speed_kmh"),
    )


def trajectory_summary(
    points: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Per trajectory file: valid points, time span, and moving distance and time, labels aside."""
    counts = points.groupBy("user_id", "trajectory_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )
    pairs = consecutive_pairs(points, ["user_id", "trajectory_id"], bin_seconds, extra=(), tasks=tasks)
    moving = pairs.groupBy("user_id", "trajectory_id").agg(
        F.sum("dist_km").alias("moving_km"), F.sum("secs").alias("moving_s")
    )
    return counts.join(moving, ["user_id", "trajectory_id"], "left").select(
        "user_id",
        "trajectory_id",
        "points",
        "first_time",
        "last_time",
        F.coalesce(F.col("moving_km"), F.lit(0.0)).alias("moving_km"),
        F.coalesce(F.col("moving_s") / F.lit(3600.0), F.lit(0.0)).alias("moving_h"),
    )


def tracking_gaps(points: DataFrame, min_gap_seconds: int = 300, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Stretches of more than ``min_gap_seconds`` without a fix inside one trajectory file."""
    instants = points.select("user_id", "trajectory_id", "datetime").distinct()
    binned = instants.withColumn("_bin", time_bin(F.col("datetime"), bin_seconds))
    linked = lead_across_bins(binned, ["user_id", "trajectory_id"], "_bin", ["datetime"], None, "_next")
    gaps = linked.where(F.col("_next").isNotNull()).select(
        "user_id",
        "trajectory_id",
        F.col("datetime").alias("gap_start"),
        F.col("_next.datetime").alias("gap_end"),
        seconds_between(F.col("datetime"), F.col("_next.datetime")).alias("gap_s"),
    )
    return gaps.where(F.col("gap_s") > min_gap_seconds)


def duplicate_points(points: DataFrame) -> DataFrame:
    """Points recorded two or more times in the same file, with the number of copies."""
    keys = ["user_id", "trajectory_id", "datetime", "latitude", "longitude"]
    return points.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
