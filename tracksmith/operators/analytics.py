"""Analyses on top of trips and segments: per-trip measures, time profiles, rankings, grids.

All of them start from trip segments (moving pairs per trip group) or from
points, aggregate with partial (map-side) aggregation first, and expand a
group's ``copies`` into trip ids only where a result has one row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.functions.geo import grid_cell, speed_kmh
from tracksmith.operators.reports import group_totals
from tracksmith.operators.sequence import explode_ids, lead_across_bins

# Duration bands of the trip histogram: name and lower bound in minutes, ascending.
DURATION_BANDS = [("00-05", 0), ("05-15", 5), ("15-30", 15), ("30-60", 30), ("60-120", 60), ("120+", 120)]


def _h(seconds):
    return seconds / F.lit(3600.0)


def _segment_speed(trip_segs: DataFrame):
    return speed_kmh(F.col("dist_km"), _h(F.col("secs")))


def trip_idle_time(trip_segs: DataFrame, groups: DataFrame) -> DataFrame:
    """Per trip: labelled span, moving time the reports count, and the idle time between, in hours."""
    totals = group_totals(trip_segs)
    spans = groups.select(
        "user_id", "first_id", (F.unix_seconds("end_ts") - F.unix_seconds("start_ts")).alias("span_s")
    )
    joined = totals.join(spans, ["user_id", "first_id"])
    return explode_ids(joined, "first_id", "copies", "label_id").select(
        "user_id",
        "label",
        "label_id",
        _h(F.col("span_s")).alias("span_h"),
        _h(F.col("total_s")).alias("moving_h"),
        _h(F.col("span_s") - F.col("total_s")).alias("idle_h"),
    )


def trip_duration_histogram(trip_segs: DataFrame) -> DataFrame:
    """Trips per mode in fixed moving-time bands (lower bound included)."""
    minutes = F.col("total_s") / F.lit(60.0)
    band = None
    for name, lower in reversed(DURATION_BANDS):
        cond = minutes >= lower
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (
        group_totals(trip_segs)
        .withColumn("band", band)
        .groupBy("label", "band")
        .agg(F.sum("copies").cast("long").alias("trips"))
    )


def trip_speeds(trip_segs: DataFrame) -> DataFrame:
    """Per trip: mean speed (distance over moving time) and the top speed of any of its segments."""
    per_group = trip_segs.groupBy("user_id", "label", "first_id", "copies").agg(
        F.sum("dist_km").alias("total_distance_km"),
        F.sum("secs").alias("total_s"),
        F.max(_segment_speed(trip_segs)).alias("max_segment_speed_kmh"),
    )
    return explode_ids(per_group, "first_id", "copies", "label_id").select(
        "user_id",
        "label",
        "label_id",
        "total_distance_km",
        _h(F.col("total_s")).alias("total_duration_h"),
        speed_kmh(F.col("total_distance_km"), _h(F.col("total_s"))).alias("avg_speed_kmh"),
        "max_segment_speed_kmh",
    )


def _group_points(point_groups: DataFrame) -> DataFrame:
    """Labelled points per trip group: extent, count and first/last point in (datetime, lat, lon) order."""
    pos = F.struct("datetime", "latitude", "longitude")
    return point_groups.groupBy("user_id", "label", "first_id", "copies").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.min(pos).alias("_origin"),
        F.max(pos).alias("_dest"),
    )


def trip_bounding_boxes(point_groups: DataFrame) -> DataFrame:
    """Per trip with at least one matched point: point count and extent of latitude and longitude."""
    return explode_ids(_group_points(point_groups), "first_id", "copies", "label_id").select(
        "user_id", "label", "label_id", "points", "min_lat", "max_lat", "min_lon", "max_lon"
    )


def trip_endpoints(point_groups: DataFrame) -> DataFrame:
    """Per trip with at least one matched point: time and place of its first and last point."""
    g = _group_points(point_groups)
    return explode_ids(g, "first_id", "copies", "label_id").select(
        "user_id",
        "label",
        "label_id",
        F.col("_origin.datetime").alias("origin_time"),
        F.col("_origin.latitude").alias("origin_lat"),
        F.col("_origin.longitude").alias("origin_lon"),
        F.col("_dest.datetime").alias("dest_time"),
        F.col("_dest.latitude").alias("dest_lat"),
        F.col("_dest.longitude").alias("dest_lon"),
    )


def od_cell_counts(point_groups: DataFrame, trip_segs: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Trips per mode between origin and destination grid cells, for trips with a segment."""
    ends = _group_points(point_groups).select("user_id", "first_id", "label", "copies", "_origin", "_dest")
    moving = trip_segs.select("user_id", "first_id").distinct()
    return (
        ends.join(moving, ["user_id", "first_id"], "left_semi")
        .select(
            "label",
            grid_cell(F.col("_origin.latitude"), cells_per_degree).alias("origin_lat_cell"),
            grid_cell(F.col("_origin.longitude"), cells_per_degree).alias("origin_lon_cell"),
            grid_cell(F.col("_dest.latitude"), cells_per_degree).alias("dest_lat_cell"),
            grid_cell(F.col("_dest.longitude"), cells_per_degree).alias("dest_lon_cell"),
            "copies",
        )
        .groupBy("label", "origin_lat_cell", "origin_lon_cell", "dest_lat_cell", "dest_lon_cell")
        .agg(F.sum("copies").cast("long").alias("trips"))
    )


def cell_activity(points: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Per grid cell: valid points, distinct users, first and last time seen.

    Distinct users are counted in two steps (per cell and user, then per
    cell), each with map-side combine, instead of a distinct aggregate.
    """
    per_user = (
        points.select(
            grid_cell(F.col("latitude"), cells_per_degree).alias("lat_cell"),
            grid_cell(F.col("longitude"), cells_per_degree).alias("lon_cell"),
            "user_id",
            "datetime",
        )
        .groupBy("lat_cell", "lon_cell", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("datetime").alias("lo"), F.max("datetime").alias("hi"))
    )
    return per_user.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").cast("long").alias("points"),
        F.count(F.lit(1)).alias("users"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
    )


def busiest_cells(points: DataFrame, top: int = 20, cells_per_degree: int = 100) -> DataFrame:
    """The ``top`` grid cells by valid points (ties by cell), from per-cell counts and a top-k sort."""
    counts = points.groupBy(
        grid_cell(F.col("latitude"), cells_per_degree).alias("lat_cell"),
        grid_cell(F.col("longitude"), cells_per_degree).alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("points"))
    return counts.orderBy(F.desc("points"), "lat_cell", "lon_cell").limit(top)


def approx_mode_speed_percentiles(trip_segs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of segment speed per mode, with an exact segment count.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the hot
    modes never gather in one task; its rank error is at most ``n / accuracy``.
    A group's copies are expanded (its speeds appear once per trip id).
    """
    speeds = (
        trip_segs.where(F.col("secs") != 0)
        .select("label", _segment_speed(trip_segs).alias("speed_kmh"), "copies", "first_id")
    )
    speeds = explode_ids(speeds, "first_id", "copies", "_id")
    return speeds.groupBy("label").agg(
        F.count(F.lit(1)).alias("segments"),
        F.percentile_approx("speed_kmh", [0.5, 0.9], accuracy).alias("_p"),
    ).select("label", "segments", F.col("_p")[0].alias("p50_kmh"), F.col("_p")[1].alias("p90_kmh"))


def mode_speed_percentiles(trip_segs: DataFrame, bucket_kmh: float = 0.5) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of segment speed per mode.

    Speeds are counted per value (a group's copies as weights), bucketed by
    value, and the bucket holding each target rank is found from per-bucket
    counts, a small table.  Only the rows of those few buckets are then
    ordered, so no task sorts a whole mode.
    """
    speed = _segment_speed(trip_segs)
    values = (
        trip_segs.where(F.col("secs") != 0)
        .select("label", speed.alias("v"), "copies")
        .groupBy("label", "v")
        .agg(F.sum("copies").alias("w"))
        .withColumn("bucket", F.floor(F.col("v") / F.lit(bucket_kmh)).cast("long"))
    )
    per_bucket = values.groupBy("label", "bucket").agg(F.sum("w").alias("bw"))
    w_label = Window.partitionBy("label")
    w_cum = Window.partitionBy("label").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bucket.select(
        "label",
        "bucket",
        "bw",
        F.sum("bw").over(w_cum).alias("cum"),
        F.sum("bw").over(w_label).alias("n"),
    )
    # Target ranks ceil(p * n) in exact integer arithmetic, p = 1/2 and 9/10.
    targets = cum.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(0.5).alias("p"), ((F.col("n") + 1).cast("long") / 2).cast("long").alias("rank")),
                F.struct(F.lit(0.9).alias("p"), F.expr("(9 * n + 9) div 10").alias("rank")),
            )
        ).alias("_t"),
    ).select("label", "bucket", "bw", "cum", "n", F.col("_t.p").alias("p"), F.col("_t.rank").alias("rank"))
    targets = targets.where(
        (F.col("cum") >= F.col("rank")) & (F.col("cum") - F.col("bw") < F.col("rank"))
    ).select("label", "bucket", "p", "n", (F.col("rank") - (F.col("cum") - F.col("bw"))).alias("rank_in_bucket"))
    inside = values.join(targets, ["label", "bucket"])
    w_in = Window.partitionBy("label", "p").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        inside.withColumn("c", F.sum("w").over(w_in))
        .where((F.col("c") >= F.col("rank_in_bucket")) & (F.col("c") - F.col("w") < F.col("rank_in_bucket")))
        .select("label", "n", "p", "v")
    )
    return picked.groupBy("label").agg(
        F.first("n").cast("long").alias("segments"),
        F.max(F.when(F.col("p") == 0.5, F.col("v"))).alias("p50_kmh"),
        F.max(F.when(F.col("p") == 0.9, F.col("v"))).alias("p90_kmh"),
    )


def approx_users_per_mode_month(trip_segs: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct users per mode and calendar month, by theta sketches of 2**``log_size`` entries.

    Counts below the sketch size are exact.
    """
    return (
        trip_segs.select("label", F.trunc("date", "month").alias("month"), "user_id")
        .groupBy("label", "month")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_size)).cast("long").alias("users"))
    )


def trip_sample(trip_totals: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each trip kept independently with probability ``fraction``; the same seed keeps the same trips.

    The draw is a hash of the seed and the trip's key, so it does not depend
    on partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("label_id"))
    uniform = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return trip_totals.where(uniform < F.lit(fraction))


def implausible_segments(segment_speeds: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Segments faster than any listed mode travels: a sign of bad fixes or wrong labels."""
    return segment_speeds.where(F.col("speed_kmh") > max_kmh)


def report_reconciliation(trip_segs: DataFrame) -> DataFrame:
    """Per user and mode, distance and time as summed by the daily report and by the trip report."""
    daily = (
        trip_segs.groupBy("user_id", "label", "date")
        .agg(F.sum(F.col("dist_km") * F.col("copies")).alias("km"), F.sum(F.col("secs") * F.col("copies")).alias("s"))
        .groupBy("user_id", "label")
        .agg(F.sum("km").alias("daily_km"), F.sum("s").alias("daily_s"))
    )
    trips = (
        group_totals(trip_segs)
        .groupBy("user_id", "label")
        .agg(
            F.sum(F.col("total_distance_km") * F.col("copies")).alias("trip_km"),
            F.sum(F.col("total_s") * F.col("copies")).alias("trip_s"),
        )
    )
    return daily.join(trips, ["user_id", "label"], "full_outer").select(
        "user_id",
        "label",
        "daily_km",
        "trip_km",
        _h(F.col("daily_s")).alias("daily_h"),
        _h(F.col("trip_s")).alias("trip_h"),
    )


def distance_rollup(trip_segs: DataFrame) -> DataFrame:
    """Distance, time and segment count per user and mode, per user, and in total (a rollup)."""
    rolled = trip_segs.rollup("user_id", "label").agg(
        F.sum("copies").cast("long").alias("segments"),
        F.sum(F.col("dist_km") * F.col("copies")).alias("km"),
        F.sum(F.col("secs") * F.col("copies")).alias("s"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "user_mode").when(F.col("_g") == 1, "user").otherwise("all")
    return rolled.select(level.alias("level"), "user_id", "label", "segments", "km", _h(F.col("s")).alias("hours"))


def monthly_mode_share(trip_segs: DataFrame) -> DataFrame:
    """Each mode's distance and share of the user's distance in each calendar month."""
    per_mode = (
        trip_segs.select("user_id", F.trunc("date", "month").alias("month"), "label", "dist_km", "copies")
        .groupBy("user_id", "month", "label")
        .agg(F.sum(F.col("dist_km") * F.col("copies")).alias("km"))
    )
    total = F.sum("km").over(Window.partitionBy("user_id", "month"))
    return per_mode.select("user_id", "month", "label", "km", F.when(total != 0, F.col("km") / total).alias("share"))


def _active_days(trip_segs: DataFrame) -> DataFrame:
    return trip_segs.select("user_id", "date").distinct()


def active_days(trip_segs: DataFrame) -> DataFrame:
    """Per user: days with a segment, first and last such day, and the longest run of consecutive days."""
    days = _active_days(trip_segs)
    w = Window.partitionBy("user_id").orderBy("date")
    runs = days.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("user_id", "_run").agg(F.count(F.lit(1)).alias("streak"))
    summary = days.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )
    longest = streaks.groupBy("user_id").agg(F.max("streak").alias("longest_streak"))
    return summary.join(longest, "user_id").select("user_id", "days", "first_day", "last_day", "longest_streak")


def cumulative_distance(trip_segs: DataFrame) -> DataFrame:
    """Per user and active day: the day's distance and the running total up to and including it."""
    per_day = trip_segs.groupBy("user_id", "date").agg(F.sum(F.col("dist_km") * F.col("copies")).alias("day_km"))
    w = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("user_id", "date", "day_km", F.sum("day_km").over(w).alias("running_km"))


def hourly_mode_profile(trip_segs: DataFrame) -> DataFrame:
    """Segments, distance and time per mode and UTC hour of day of the segment's start."""
    hour = F.hour(F.to_utc_timestamp(F.col("datetime"), F.current_timezone()))
    return (
        trip_segs.select("label", hour.alias("hour"), "dist_km", "secs", "copies")
        .groupBy("label", "hour")
        .agg(
            F.sum("copies").cast("long").alias("segments"),
            F.sum(F.col("dist_km") * F.col("copies")).alias("km"),
            _h(F.sum(F.col("secs") * F.col("copies"))).alias("hours"),
        )
    )


def monthly_trip_statistics(trip_segs: DataFrame) -> DataFrame:
    """The trip statistics per user, mode and month of the trip's first segment."""
    g = group_totals(trip_segs).withColumn("month", F.trunc("first_date", "month"))
    return g.groupBy("user_id", "label", "month").agg(
        F.sum("copies").cast("long").alias("number_of_trips"),
        (F.sum(F.col("total_distance_km") * F.col("copies")) / F.sum("copies")).alias("avg_trip_km"),
        F.max("total_distance_km").alias("max_trip_km"),
        (F.sum(F.col("total_s") * F.col("copies")) / (F.sum("copies") * F.lit(3600.0))).alias("avg_trip_duration_h"),
    )


def longest_trips(trip_segs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` longest trips of each mode (ties by user then trip id).

    A group's copies tie with each other, so at most ``top`` of them can rank;
    only that many are expanded.  The rank filter becomes a per-partition
    group limit before the shuffle, so a mode with many trips is cut down
    map-side.
    """
    g = group_totals(trip_segs).withColumn("_n", F.least(F.col("copies"), F.lit(top)))
    trips = explode_ids(g, "first_id", "_n", "label_id")
    w = Window.partitionBy("label").orderBy(F.desc("total_distance_km"), "user_id", "label_id")
    return (
        trips.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "label",
            F.col("rank").cast("int").alias("rank"),
            "user_id",
            "label_id",
            "total_distance_km",
            _h(F.col("total_s")).alias("total_duration_h"),
        )
    )


def top_users_by_distance(trip_segs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` users by distance in each mode (ties by user id), with their distance and time."""
    per_user = trip_segs.groupBy("label", "user_id").agg(
        F.sum(F.col("dist_km") * F.col("copies")).alias("total_km"),
        F.sum(F.col("secs") * F.col("copies")).alias("s"),
    )
    w = Window.partitionBy("label").orderBy(F.desc("total_km"), "user_id")
    return (
        per_user.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("label", F.col("rank").cast("int").alias("rank"), "user_id", "total_km", _h(F.col("s")).alias("total_h"))
    )


def co_located_users(points: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Pairs of users seen in the same small grid cell in the same minute, and how many such minutes.

    Points are first reduced to distinct (cell, minute, user), so repeated
    fixes add nothing; the pairs are those of users sharing a (cell, minute).
    """
    presence = points.select(
        grid_cell(F.col("latitude"), cells_per_degree).alias("lat_cell"),
        grid_cell(F.col("longitude"), cells_per_degree).alias("lon_cell"),
        F.date_trunc("minute", F.col("datetime")).alias("minute"),
        "user_id",
    ).distinct()
    a, b = presence.alias("a"), presence.alias("b")
    pairs = a.join(
        b,
        (F.col("a.lat_cell") == F.col("b.lat_cell"))
        & (F.col("a.lon_cell") == F.col("b.lon_cell"))
        & (F.col("a.minute") == F.col("b.minute"))
        & (F.col("a.user_id") < F.col("b.user_id")),
    )
    return pairs.groupBy(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b")).agg(
        F.count(F.lit(1)).alias("shared_minutes")
    )


__all__ = [
    "DURATION_BANDS",
    "active_days",
    "approx_mode_speed_percentiles",
    "approx_users_per_mode_month",
    "busiest_cells",
    "cell_activity",
    "co_located_users",
    "cumulative_distance",
    "distance_rollup",
    "hourly_mode_profile",
    "implausible_segments",
    "longest_trips",
    "mode_speed_percentiles",
    "monthly_mode_share",
    "monthly_trip_statistics",
    "od_cell_counts",
    "report_reconciliation",
    "top_users_by_distance",
    "trip_bounding_boxes",
    "trip_duration_histogram",
    "trip_endpoints",
    "trip_idle_time",
    "trip_sample",
    "trip_segment_gaps",
    "trip_speeds",
]


def trip_segment_gaps(trip_segs: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """Per trip: its moving segments and the longest pause between one segment's end and the next one's start.

    A pause is time inside the trip with no moving segment: a stop, a
    dropped stationary stretch or a signal loss.  Consecutive segments are
    linked with a time-binned ``lead`` per trip group, so a long trip never
    sorts in one task.  Trips with a single segment have no pause (NULL);
    among equally long pauses the earliest is reported.
    """
    keys = ["user_id", "first_id"]
    segs = trip_segs.select(
        "user_id", "first_id", "copies", "label", "datetime", "next_datetime"
    ).withColumn("_bin", F.floor(F.unix_seconds("datetime") / bin_seconds).cast("long"))
    linked = lead_across_bins(segs, keys, "_bin", ["datetime", "next_datetime"], ["label", "copies"], "_after")
    pauses = linked.select(
        "user_id",
        "first_id",
        "copies",
        "label",
        "next_datetime",
        (F.unix_seconds("_after.datetime") - F.unix_seconds("next_datetime")).alias("pause_s"),
    )
    per_group = pauses.groupBy("user_id", "label", "first_id", "copies").agg(
        F.count(F.lit(1)).alias("segments"),
        F.max("pause_s").alias("max_pause_s"),
        F.max_by("next_datetime", F.struct(F.col("pause_s"), -F.unix_seconds("next_datetime"))).alias(
            "max_pause_start"
        ),
    )
    return explode_ids(per_group, "first_id", "copies", "label_id").select(
        "user_id", "label", "label_id", "segments", "max_pause_s", "max_pause_start"
    )
