"""What one task or one merge has to hold does not grow with the archive."""

from __future__ import annotations

import os

import pytest
from lines import label_line, label_path, point_line, track_path
from pyspark.sql import functions as F

from tracksmith.operators import modes, segments, sequence, tiles, trips
from tracksmith.plans import queries
from tracksmith.plans.archive import TrackArchive
from tracksmith.sources.tables import LABEL_LINE_SCHEMA, TRACK_LINE_SCHEMA
from tracksmith.streaming import jobs


def _archive(spark, users=1):
    """Three days of fixes of each user, one every five minutes, and a trip on each of these days."""
    points = [
        point_line(track_path(f"{u:03}", "1"), 40 + d / 10 + h / 100 + m / 10000, 116 + u, f"2020-01-0{d}", f"{h:02}:{m:02}:00")
        for u in range(users) for d in (1, 2, 3) for h in range(24) for m in range(0, 60, 5)
    ]
    labels = [
        label_line(label_path(f"{u:03}"), f"2020/01/0{d} 08:00:00", f"2020/01/0{d} 09:30:00", ["walk", "bus"][u % 2])
        for u in range(users) for d in (1, 2, 3)
    ]
    return TrackArchive(spark.createDataFrame(points, TRACK_LINE_SCHEMA), spark.createDataFrame(labels, LABEL_LINE_SCHEMA))


def _largest_share(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_share_the_points_they_sort(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 10)
    archive = _archive(spark)
    assert archive.tasks == 87  # 864 lines
    assert archive.pairs.count() == 863 and _largest_share(archive.pairs) < 100


@pytest.mark.parametrize("name", ["trajectory_summary", "label_coverage", "labelled_points", "late_points"])
def test_steps_over_all_points_are_dealt_by_the_number_of_lines(spark, monkeypatch, capsys, name):
    monkeypatch.setattr(sequence, "TASK_ROWS", 10)
    a = _archive(spark)
    arrived = F.struct(F.lit(0).alias("file_time"), F.lit("f").alias("file"), F.unix_seconds("datetime").alias("row"))
    build = {
        "trajectory_summary": lambda: segments.trajectory_summary(a.points, tasks=a.tasks),
        "label_coverage": lambda: trips.label_coverage(a.points, a.groups, tasks=a.tasks),
        "labelled_points": lambda: a.labelled_points,
        "late_points": lambda: jobs._prior_max_by_arrival(a.points.withColumn("_arrival", arrived), a.tasks),
    }
    result = build[name]()
    assert result.count() == {"trajectory_summary": 1, "label_coverage": 1, "labelled_points": 57, "late_points": 864}[name]
    capsys.readouterr()
    result.explain()
    assert ", 87), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_examples_are_computed_once(spark, capsys):
    predicted = modes.mode_classifier(_archive(spark, users=8).trip_segments)
    assert predicted.count() in (6, 9)
    capsys.readouterr()
    predicted.explain()
    assert "Window" not in capsys.readouterr().out  # learning does not go back to the points


def _tile(latitude, longitude, places, most):
    """The tile of a place, by halving the map until it holds few enough of ``places``."""
    name, south, north, west, east = "t", -90.0, 90.0, -180.0, 180.0
    while len(places) > most and len(name) <= tiles.LEVELS:
        middle, centre = (south + north) / 2, (west + east) / 2
        up, right = latitude >= middle, longitude >= centre
        places = [p for p in places if (p[0] >= middle) == up and (p[1] >= centre) == right]
        south, north = (middle, north) if up else (south, middle)
        west, east = (centre, east) if right else (west, centre)
        name += str(2 * up + right)
    return name


def test_tiles_of_every_size_are_written_in_small_shares(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sequence, "TASK_ROWS", 10)
    places = [(40 + k + i % 20 / 2**k, 116 + i % 7 / 2**k) for k in (1, 8, 9, 10, 11, 12, 20) for i in range(60)]
    rows = [(y, x, i) for i, (y, x) in enumerate(places)]
    points = spark.createDataFrame(rows, "latitude double, longitude double, second long").select(
        "latitude", "longitude", F.timestamp_seconds("second").alias("datetime")
    )
    want = [_tile(y, x, places, 5) for y, x in places]
    assert {len(t) for t in want} >= {15, 16, 17, 18, 21}
    got = tiles.with_tiles(points, 5).orderBy("datetime").collect()
    assert [r.tile for r in got] == want
    path = str(tmp_path / "tiles")
    tiles.write_tiles(points, path, 5)
    written = spark.read.parquet(path)
    assert [r.tile for r in written.orderBy("datetime").collect()] == want
    assert written.select(F.input_file_name()).distinct().count() > 20


@pytest.mark.parametrize(
    "name",
    [
        "daily_summary",
        "daily_totals",
        "monthly_mode_share",
        "report_reconciliation",
        "top_users_by_distance",
        "distance_rollup",
        "trip_totals",
        "longest_trips",
        "monthly_trip_statistics",
    ],
)
def test_reports_deal_the_points_by_the_number_of_lines(spark, monkeypatch, capsys, name):
    monkeypatch.setattr(sequence, "TASK_ROWS", 10)
    archive = _archive(spark)
    monkeypatch.setattr(queries, "_archive", lambda *_: archive)
    getattr(queries, name)(spark, "").explain()
    assert ", 87), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_reports_keep_their_order_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    users = [r.user_id for r in _archive(spark, users=12).daily_statistics().collect()]
    assert users == [f"{u:03}" for u in range(12)]
