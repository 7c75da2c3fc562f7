"""Labels that span centuries, long chains of links, and counts that must be exact when small."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracksmith.operators import analytics, trips
from tracksmith.operators.components import connected_components



def _points(spark, times):
    rows = [("1", "t", t, 1.0, 2.0) for t in times]
    df = spark.createDataFrame(rows, "user_id string, trajectory_id string, t string, latitude double, longitude double")
    return df.select(
        "user_id", "trajectory_id", F.col("t").cast("date").alias("date"), F.col("t").cast("timestamp").alias("datetime"),
        "latitude", "longitude",
    )


def _labels(spark, spans):
    df = spark.createDataFrame([("1", *s) for s in spans], "user_id string, a string, b string, label string")
    return df.select("user_id", F.col("a").cast("timestamp").alias("start_ts"), F.col("b").cast("timestamp").alias("end_ts"), "label")


def test_a_label_of_millennia_holds_exactly_the_points_inside(spark):
    times = ["1900-01-01 00:00:00", "2019-03-01 08:00:00", "2019-03-01 09:30:00", "2020-12-31 23:59:59"]
    labels = _labels(
        spark,
        [
            ("0001-01-01 00:00:00", "9999-12-31 00:00:00", "walk"),
            ("2019-01-01 00:00:00", "2020-12-31 23:59:58", "bus"),
            ("2019-03-01 09:00:00", "2019-03-01 10:00:00", "car"),
        ],
    )
    points = _points(spark, times)
    found = trips.labelled_points(points, trips.trip_groups(labels))
    got = sorted(map(tuple, found.select(F.col("datetime").cast("string"), "label").collect()))
    assert got == sorted(
        [(t, "walk") for t in times] + [(t, "bus") for t in times[1:3]] + [(times[2], "car")]
    )
    assert trips.unlabelled_points(points, labels).count() == 0
    assert trips.unlabelled_points(points, labels.where("label = 'bus'")).count() == 2
    cover = trips.label_coverage(points, trips.trip_groups(labels)).first()
    assert (cover["points"], cover["covered"], cover["multiple"]) == (4, 4, 2)
    kinds = trips.interval_conflicts(trips.assign_trip_ids(labels)).collect()
    assert len(kinds) == 3 and {r["kind"] for r in kinds} == {"overlapping"}


def test_a_long_chain_is_one_component(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    extra = spark.createDataFrame([(900, 901), (950, 950)], "a long, b long")
    found = connected_components(spark, links.union(extra), "a", "b")
    assert {(r["component"], r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 501), (900, 2), (950, 1)}


def test_small_user_counts_are_exact(spark):
    rows = spark.range(400 * 19).select(
        F.concat(F.lit("m"), F.col("id") % 400).alias("label"),
        F.to_date(F.lit("2020-01-05")).alias("date"),
        F.col("id").cast("string").alias("user_id"),
    )
    assert {r["users"] for r in analytics.approx_users_per_mode_month(rows).collect()} == {19}
