"""Streaming jobs across arrivals and restarts; partitioned tables rewritten in place."""

from __future__ import annotations

import os
from lines import label_line, label_path, point_line, track_path

from tracksmith import streaming
from tracksmith.sources.tables import LABEL_LINE_SCHEMA, TRACK_LINE_SCHEMA


def _drop_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.tmp"))
    part = [f for f in os.listdir(os.path.join(folder, f"{name}.tmp")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, f"{name}.tmp", part), os.path.join(folder, name))


def test_ingest_survives_restarts_without_duplicates(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    f = track_path("001", "1")
    first = [point_line(f, 0, i, "2020-01-01", f"10:00:{i:02d}") for i in range(5)] + [point_line(f, 999, 0, "2020-01-01", "10:01:00")]
    second = [point_line(f, 0, i, "2020-01-01", f"10:02:{i:02d}") for i in range(3)]
    _drop_file(spark, src, "track_points-1.parquet", first, TRACK_LINE_SCHEMA)

    def run():
        lines = streaming.stream_track_lines(spark, src)
        streaming.ingest_points(lines, f"{out}/points", f"{out}/quarantine", f"{out}/checkpoint")
        return streaming.read_table(spark, f"{out}/points", streaming.POINTS_SCHEMA)

    assert run().count() == 5
    assert run().count() == 5
    _drop_file(spark, src, "track_points-2.parquet", second, TRACK_LINE_SCHEMA)
    assert run().count() == 8
    rejected = streaming.read_table(spark, f"{out}/quarantine", streaming.QUARANTINE_SCHEMA).collect()
    assert [r.reason for r in rejected] == ["out_of_range"]


def test_hourly_activity_counts_late_lines(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    f = track_path("001", "1")
    _drop_file(spark, src, "track_points-1.parquet", [point_line(f, 0, 0, "2020-01-02", "10:00:00")], TRACK_LINE_SCHEMA)

    def run():
        streaming.hourly_activity(streaming.stream_track_lines(spark, src), f"{out}/hourly", f"{out}/checkpoint")
        return sorted(tuple(r) for r in streaming.hourly_activity_result(spark, f"{out}/hourly").collect())

    assert len(run()) == 1
    # A line for an old hour arrives a day late, and another for the same hour as before.
    _drop_file(
        spark,
        src,
        "track_points-2.parquet",
        [point_line(f, 0, 1, "2020-01-01", "10:00:00"), point_line(f, 0, 2, "2020-01-02", "10:30:00")],
        TRACK_LINE_SCHEMA,
    )
    rows = run()
    assert [r[2] for r in rows] == [1, 2]


def test_sessions_merge_when_a_late_point_bridges_them(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    f = track_path("001", "1")
    _drop_file(
        spark,
        src,
        "track_points-1.parquet",
        [point_line(f, 0, 0, "2020-01-01", "10:00:00"), point_line(f, 0, 0, "2020-01-01", "10:50:00")],
        TRACK_LINE_SCHEMA,
    )

    def run():
        streaming.point_sessions(streaming.stream_track_lines(spark, src), f"{out}/sessions", f"{out}/checkpoint")
        return streaming.point_sessions_result(spark, f"{out}/sessions").collect()

    assert len(run()) == 2
    _drop_file(spark, src, "track_points-2.parquet", [point_line(f, 0, 0, "2020-01-01", "10:25:00")], TRACK_LINE_SCHEMA)
    rows = run()
    assert len(rows) == 1 and rows[0].points == 3


def test_mode_catalogue_stream(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    a = label_path("001")
    _drop_file(
        spark, src, "trip_labels-1.parquet", [label_line(a, "2020/01/02 10:00:00", "2020/01/02 11:00:00", "walk")], LABEL_LINE_SCHEMA
    )
    streaming.mode_catalogue(streaming.stream_label_lines(spark, src), f"{out}/modes", f"{out}/checkpoint")
    _drop_file(
        spark,
        src,
        "trip_labels-2.parquet",
        [label_line(a, "2020/01/01 10:00:00", "2020/01/01 11:00:00", "walk"), label_line(a, "2020/01/01 10:00:00", "2020/01/01 11:00:00", "Walk")],
        LABEL_LINE_SCHEMA,
    )
    streaming.mode_catalogue(streaming.stream_label_lines(spark, src), f"{out}/modes", f"{out}/checkpoint")
    rows = sorted((r.label, r.first_seen.day) for r in streaming.mode_catalogue_result(spark, f"{out}/modes").collect())
    assert rows == [("Walk", 1), ("walk", 1)]


def test_late_points_are_set_aside(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(src)
    f = track_path("001", "1")
    _drop_file(
        spark,
        src,
        "track_points-1.parquet",
        [point_line(f, 0, 0, "2020-01-01", "10:00:00"), point_line(f, 0, 0, "2020-01-01", "15:00:00"), point_line(f, 0, 0, "2020-01-01", "14:30:00")],
        TRACK_LINE_SCHEMA,
    )
    streaming.late_points(streaming.stream_track_lines(spark, src), f"{out}/late", f"{out}/seen", f"{out}/checkpoint")
    _drop_file(spark, src, "track_points-2.parquet", [point_line(f, 0, 0, "2020-01-01", "09:00:00")], TRACK_LINE_SCHEMA)
    streaming.late_points(streaming.stream_track_lines(spark, src), f"{out}/late", f"{out}/seen", f"{out}/checkpoint")
    late = streaming.read_table(spark, f"{out}/late", streaming.LATE_SCHEMA).collect()
    assert sorted(r.datetime.hour for r in late) == [9]
