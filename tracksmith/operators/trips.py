"""Trip intervals: ids, the point-in-interval join and interval-level reports.

A *trip group* is one distinct interval ``(user_id, start_ts, end_ts, label)``
with ``copies`` (how many identical label lines it has) and ``first_id`` (the
first of the ``copies`` consecutive trip ids it owns).  Working on groups
instead of lines means a label line repeated a million times costs one row in
every join and aggregation; the copies are expanded only where a result needs
one row per trip.

The interval join has only the user as an equality key.  To keep it from
testing every point of a heavy user against every interval of that user, each
interval is exploded over the fixed time bins it covers, the join runs on
``(user_id, bin)`` and the exact range test is a residual.  A point lies in
one bin, so nothing is matched twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.geo import time_bin
from tracksmith.operators.sequence import deal, explode_ids, lead_across_bins, number_rows_by_bins, prior_max_by_bins

# Width of the time bins that partition the interval join and point windows.
DEFAULT_BIN_SECONDS = 3600
# Bins in a block, and the number from which join keys stand for blocks; no date reaches that bin.
BLOCK_BINS, FIRST_BLOCK_KEY = 4096, 1 << 40

TRIP_ID_COLUMNS = ["user_id", "label_id", "start_ts", "end_ts", "label"]


def interval_groups(intervals: DataFrame) -> DataFrame:
    """Distinct valid intervals with ``copies``, the number of identical lines, and no trip ids.

    Enough for results that never name a trip (daily totals, time profiles):
    they skip the numbering entirely.
    """
    return intervals.groupBy("user_id", "start_ts", "end_ts", "label").agg(F.count(F.lit(1)).alias("copies"))


def trip_groups(intervals: DataFrame) -> DataFrame:
    """Distinct valid intervals with ``copies`` and ``first_id``.

    Within a user, intervals ordered by start, end and label (binary order)
    take consecutive ids 1, 2, 3, ...; the ``copies`` of a repeated line take
    consecutive ids too.  Numbering runs per (user, start day) with offsets
    from the user's earlier days, so no task sorts a whole user.
    """
    groups = interval_groups(intervals)
    groups = groups.withColumn("_day", F.floor(F.unix_seconds("start_ts") / 86400).cast("long"))
    numbered = number_rows_by_bins(groups, ["user_id"], "_day", ["start_ts", "end_ts", "label"], "copies", "first_id")
    return numbered.drop("_day")


def assign_trip_ids(intervals: DataFrame) -> DataFrame:
    """Every valid interval with its trip id ``label_id``, unique within its user."""
    return explode_ids(trip_groups(intervals), "first_id", "copies", "label_id").select(*TRIP_ID_COLUMNS)


def _hours(groups: DataFrame, bin_seconds: int):
    return time_bin(F.col("start_ts"), bin_seconds), time_bin(F.col("end_ts"), bin_seconds)


def interval_bins(groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Forward intervals (start <= end) exploded over the time keys they cover, as ``_bin``.

    A key is a time bin, or a whole block of ``BLOCK_BINS`` bins inside the interval, so an interval of
    centuries takes thousands of rows instead of millions.  Each instant of an interval lies in one of its
    keys.  ``with_time_keys`` gives the other side of the join the same keys.

    Inverted intervals match no instant and explode to no rows.  (Testing the
    order inside the generator rather than with a filter keeps the optimizer
    from pushing that filter into only one branch of the trip numbering,
    which would stop the branches from sharing one scan.)
    """
    first, last = _hours(groups, bin_seconds)
    none = F.array().cast("array<bigint>")
    block, end = F.ceil(first / BLOCK_BINS).cast("long"), F.floor((last + 1) / BLOCK_BINS).cast("long")
    pieces = F.concat(
        F.when(first < block * BLOCK_BINS, F.sequence(first, block * BLOCK_BINS - 1)).otherwise(none),
        F.sequence(block + FIRST_BLOCK_KEY, end + FIRST_BLOCK_KEY - 1),
        F.when(end * BLOCK_BINS <= last, F.sequence(end * BLOCK_BINS, last)).otherwise(none),
    )
    keys = F.when(last - first >= 2 * BLOCK_BINS, pieces).otherwise(F.sequence(first, last))
    return groups.withColumn("_bin", F.explode(F.when(F.col("start_ts") <= F.col("end_ts"), keys).otherwise(none)))


def with_time_keys(rows: DataFrame, groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """``rows`` with a time bin ``_bin`` ready to be joined with ``interval_bins(groups)`` on it.

    Rows also need the key of their block when some interval has whole blocks, which is looked up here.
    Then each row appears once for either key, and matches each interval under one of them only.
    """
    first, last = _hours(groups, bin_seconds)
    if groups.where(last - first >= 2 * BLOCK_BINS).select("start_ts").isEmpty():
        return rows
    block = F.floor(F.col("_bin") / BLOCK_BINS).cast("long") + FIRST_BLOCK_KEY
    return rows.withColumn("_bin", F.explode(F.array("_bin", block)))


def point_group_matches(
    points: DataFrame, groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Each valid point paired with every trip group of its user whose interval contains its time.

    Bounds are inclusive.  One row per (point row, group); ``copies`` says how
    many trip ids the group stands for.  ``tasks`` share the points when they are too many for fewer.
    """
    p = points.withColumn("_bin", time_bin(F.col("datetime"), bin_seconds))
    p = with_time_keys(p, groups, bin_seconds)
    p = (deal(p, tasks, "user_id", "_bin") if tasks else p).alias("p")
    i = interval_bins(groups, bin_seconds).alias("i")
    return p.join(
        i,
        (F.col("p.user_id") == F.col("i.user_id"))
        & (F.col("p._bin") == F.col("i._bin"))
        & F.col("p.datetime").between(F.col("i.start_ts"), F.col("i.end_ts")),
    ).select(
        "p.user_id",
        "p.trajectory_id",
        "p.date",
        "p.datetime",
        "p.latitude",
        "p.longitude",
        "i.first_id",
        "i.copies",
        "i.start_ts",
        "i.end_ts",
        "i.label",
    )


def labelled_points(
    points: DataFrame, groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Each valid point paired with every trip interval of its user that contains its time.

    Bounds are inclusive; a point in k intervals (overlapping, touching or
    repeated) gives k rows, and a repeated point joins once per copy.
    """
    joined = point_group_matches(points, groups, bin_seconds, tasks)
    return explode_ids(joined, "first_id", "copies", "label_id").select(
        "user_id",
        "trajectory_id",
        "date",
        "datetime",
        "latitude",
        "longitude",
        "label_id",
        "start_ts",
        "end_ts",
        "label",
    )


def _point_instants(points: DataFrame, bin_seconds: int, tasks: int | None) -> DataFrame:
    """Valid points pre-aggregated to (user, instant) with their row count ``n``, dealt to ``tasks`` by user and bin."""
    binned = points.select("user_id", "datetime", time_bin(F.col("datetime"), bin_seconds).alias("_bin"))
    return deal(binned, tasks, "user_id", "_bin").groupBy("user_id", "_bin", "datetime").agg(F.count(F.lit(1)).alias("n"))


def unlabelled_points(points: DataFrame, intervals: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Valid points inside no valid interval of their user (the rows the reports lose)."""
    spans = interval_bins(intervals.select("user_id", "start_ts", "end_ts").distinct(), bin_seconds).alias("i")
    hour = time_bin(F.col("datetime"), bin_seconds)
    block = F.floor(hour / BLOCK_BINS).cast("long") + FIRST_BLOCK_KEY
    keys = [hour] if with_time_keys(spans, intervals, bin_seconds) is spans else [hour, block]
    for key in keys:  # a row stays only when no interval holds it under either key
        points = points.withColumn("_bin", key).alias("p").join(
            spans,
            (F.col("p.user_id") == F.col("i.user_id"))
            & (F.col("p._bin") == F.col("i._bin"))
            & F.col("p.datetime").between(F.col("i.start_ts"), F.col("i.end_ts")),
            "left_anti",
        )
    return points.select("user_id", "trajectory_id", "date", "datetime", "latitude", "longitude")


def label_coverage(
    points: DataFrame, groups: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Per user: valid points, how many lie in at least one interval and in two or more, and the share."""
    inst = with_time_keys(_point_instants(points, bin_seconds, tasks), groups, bin_seconds).alias("p")
    i = interval_bins(groups, bin_seconds).alias("i")
    matched = inst.join(
        i,
        (F.col("p.user_id") == F.col("i.user_id"))
        & (F.col("p._bin") == F.col("i._bin"))
        & F.col("p.datetime").between(F.col("i.start_ts"), F.col("i.end_ts")),
        "left",
    ).select("p.user_id", "p.datetime", "p.n", "i.copies")
    hits = (
        deal(matched, tasks, "user_id", "datetime")
        .groupBy("user_id", "datetime", "n")
        .agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("k"))
    )
    per_user = hits.groupBy("user_id").agg(
        F.sum("n").alias("points"),
        F.sum(F.when(F.col("k") >= 1, F.col("n")).otherwise(0)).alias("covered"),
        F.sum(F.when(F.col("k") >= 2, F.col("n")).otherwise(0)).alias("multiple"),
    )
    return per_user.select(
        "user_id",
        F.col("points").cast("long"),
        F.col("covered").cast("long"),
        F.col("multiple").cast("long"),
        (F.col("covered") / F.col("points")).alias("share"),
    )


def inverted_intervals(trips: DataFrame) -> DataFrame:
    """Trips whose start is after their end: valid, named, but never matching a point."""
    return trips.where(F.col("start_ts") > F.col("end_ts")).select(*TRIP_ID_COLUMNS)


def interval_conflicts(trips: DataFrame, bin_seconds: int = 86400) -> DataFrame:
    """Pairs of forward trips of one user that share time, with their kind.

    ``duplicate``: same start, end and label; ``touching``: they share one
    instant only; ``overlapping``: otherwise.  The self-join runs on
    (user, time key) and finds each pair where its overlap begins, so it
    appears once.
    """
    fwd = trips.where(F.col("start_ts") <= F.col("end_ts"))
    # Of two trips that share time, the later one starts inside the earlier one.
    starts = with_time_keys(fwd.withColumn("_bin", time_bin(F.col("start_ts"), bin_seconds)), fwd, bin_seconds)
    later = starts.alias("l").join(
        interval_bins(fwd, bin_seconds).alias("e"),
        (F.col("l.user_id") == F.col("e.user_id"))
        & (F.col("l._bin") == F.col("e._bin"))
        & F.col("l.start_ts").between(F.col("e.start_ts"), F.col("e.end_ts"))
        & ((F.col("e.start_ts") < F.col("l.start_ts")) | (F.col("e.label_id") < F.col("l.label_id")))
        & (F.col("e.label_id") != F.col("l.label_id")),
    )
    first = F.col("e.label_id") < F.col("l.label_id")
    trip = [F.struct(*(f"{side}.{c}" for c in TRIP_ID_COLUMNS)) for side in ("e", "l")]
    pairs = later.select(
        F.when(first, trip[0]).otherwise(trip[1]).alias("a"), F.when(first, trip[1]).otherwise(trip[0]).alias("b")
    )
    kind = (
        F.when(
            (F.col("a.start_ts") == F.col("b.start_ts"))
            & (F.col("a.end_ts") == F.col("b.end_ts"))
            & (F.col("a.label") == F.col("b.label")),
            F.lit("duplicate"),
        )
        .when(
            (F.col("a.end_ts") == F.col("b.start_ts")) | (F.col("b.end_ts") == F.col("a.start_ts")),
            F.lit("touching"),
        )
        .otherwise(F.lit("overlapping"))
    )
    return pairs.select(
        F.col("a.user_id").alias("user_id"),
        F.col("a.label_id").alias("label_id_a"),
        F.col("b.label_id").alias("label_id_b"),
        F.col("a.label").alias("label_a"),
        F.col("b.label").alias("label_b"),
        kind.alias("kind"),
    )


def trip_chains(groups: DataFrame) -> DataFrame:
    """Merge each user's same-mode forward intervals that overlap or touch into chains.

    Gaps and islands: ordered by start, a row opens a new chain when it starts
    after every earlier row of the same user and mode has ended.  The running
    maximum of earlier ends and the running count of chain openings are taken
    per (user, mode, start day) and offset by earlier days, so no task orders
    a whole user.  Repeated lines are one group row here and count ``copies``
    trips.
    """
    keys, order = ["user_id", "label"], ["start_ts", "end_ts"]
    fwd = groups.where(F.col("start_ts") <= F.col("end_ts")).withColumn(
        "_day", F.floor(F.unix_seconds("start_ts") / 86400).cast("long")
    )
    ended = prior_max_by_bins(fwd, keys, "_day", order, "end_ts", "_prev_end")
    flagged = ended.withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("start_ts") > F.col("_prev_end")), 1).otherwise(0)
    )
    numbered = number_rows_by_bins(flagged, keys, "_day", order, "_new", "_opened_before")
    chained = numbered.withColumn("_chain", F.col("_opened_before") - 1 + F.col("_new"))
    return chained.groupBy("user_id", "label", "_chain").agg(
        F.min("start_ts").alias("chain_start"),
        F.max("end_ts").alias("chain_end"),
        F.sum("copies").cast("long").alias("trips"),
    ).select("user_id", "label", "chain_start", "chain_end", "trips")


def mode_transitions(groups: DataFrame) -> DataFrame:
    """How often one mode follows another in each user's forward trip sequence.

    Trips are ordered by start, end and id.  The ``copies`` of a repeated line
    follow each other (``copies - 1`` self transitions); distinct groups are
    linked with a day-binned ``lead`` so no task sorts a whole user.
    """
    fwd = groups.where(F.col("start_ts") <= F.col("end_ts")).withColumn(
        "_day", F.floor(F.unix_seconds("start_ts") / 86400).cast("long")
    )
    linked = lead_across_bins(fwd, ["user_id"], "_day", ["start_ts", "end_ts", "first_id"], ["label"], "_next")
    between = linked.where(F.col("_next").isNotNull()).select(
        F.col("label").alias("from_label"), F.col("_next.label").alias("to_label"), F.lit(1).cast("long").alias("n")
    )
    within = fwd.where(F.col("copies") > 1).select(
        F.col("label").alias("from_label"), F.col("label").alias("to_label"), (F.col("copies") - 1).alias("n")
    )
    return (
        between.unionByName(within)
        .groupBy("from_label", "to_label")
        .agg(F.sum("n").cast("long").alias("transitions"))
    )
