"""A hand-worked archive whose every expected value follows from the rules, not from a run.

Valid points lie on the equator, so one degree of longitude is U km.  The
rows exercise inclusive bounds, touching and inverted trips, a bridged
invalid point, a segment over midnight, a trip across two files, one-point
and stationary trips, users without labels or without points.
"""

from __future__ import annotations

import math

import pytest
from lines import header_line, label_line, label_path, point_line, preamble_lines, track_path, write_tables

from tracksmith.plans import queries as Q
from tracksmith.plans.archive import TrackArchive

U = 6371.0 * math.pi / 180.0


def _points():
    f1, f2, g1 = track_path("001", "1"), track_path("001", "2"), track_path("002", "1")
    rows = preamble_lines(f1) + preamble_lines(f2) + preamble_lines(g1)
    rows += [
        point_line(f1, 0, 9, "2020-01-01", "09:59:59"),
        point_line(f1, 0, 0, "2020-01-01", "10:00:00"),
        point_line(f1, 0, 1, "2020-01-01", "10:30:00"),
        point_line(f1, 0, 1, "2020-01-01", "11:00:00"),
        point_line(f1, 400, 2, "2020-01-01", "11:30:00"),
        point_line(f1, 0, 3, "2020-01-01", "12:00:00", altitude="-777.0e"),
        point_line(f1, 0, 4, "2020-01-01", "13:00:00", extra="1"),
        point_line(f1, 0, 10, "2020-01-01", "23:30:00"),
        point_line(f1, 0, 12, "2020-01-02", "00:30:00"),
        point_line(f2, 0, 13, "2020-01-02", "01:00:00"),
        point_line(f2, 0, 20, "2020-01-03", "08:30:00"),
        point_line(f2, 0, 30, "2020-01-04", "08:10:00"),
        point_line(f2, 0, 30, "2020-01-04", "08:20:00"),
        point_line(g1, 0, 5, "2020-01-01", "10:15:00"),
    ]
    return rows


def _labels():
    a, c = label_path("001"), label_path("003")
    return [
        header_line(a),
        label_line(a, "2020/01/01 10:00:00", "2020/01/01 12:00:00", "walk"),
        label_line(a, "2020/01/01 12:00:00", "2020/01/01 13:00:00", "walk"),
        label_line(a, "2020/01/01 23:00:00", "2020/01/02 02:00:00", "train"),
        label_line(a, "2020/01/03 08:00:00", "2020/01/03 09:00:00", "bus"),
        label_line(a, "2020/01/04 08:00:00", "2020/01/04 09:00:00", "car"),
        label_line(a, "2020/01/05 09:00:00", "2020/01/05 08:00:00", "boat"),
        label_line(a, "2020/01/06 08:00:00", "2020/01/06 09:00:00", ""),
        header_line(c),
        label_line(c, "2020/01/01 10:00:00", "2020/01/01 12:00:00", "bike"),
    ]


@pytest.fixture(scope="module")
def fixture_dir(spark):
    return write_tables(spark, _points(), _labels())


def test_stage_counts(spark, fixture_dir):
    a = TrackArchive.from_tables(spark, fixture_dir)
    assert a.points.count() == 13
    assert a.intervals.count() == 7
    assert a.labelled_points.count() == 12
    assert a.segments.count() == 5


def test_segments_follow_the_rules(spark, fixture_dir):
    segs = Q.segments_query(spark, fixture_dir).collect()
    got = sorted((r.label, r.label_id, r.date.day, round(r.dist_part_km / U, 6), r.time_part_h) for r in segs)
    assert got == [
        ("train", 3, 1, 2.0, 1.0),
        ("train", 3, 2, 1.0, 0.5),
        ("walk", 1, 1, 1.0, 0.5),
        ("walk", 1, 1, 2.0, 1.0),
        ("walk", 2, 1, 1.0, 1.0),
    ]


@pytest.mark.parametrize("bin_seconds", [60, 3600, 86400, 7 * 86400])
def test_results_do_not_depend_on_the_bin_width(spark, fixture_dir, bin_seconds):
    a = TrackArchive.from_tables(spark, fixture_dir, bin_seconds=bin_seconds)
    rows = sorted(tuple(r) for r in a.transportation_statistics().collect())
    base = sorted(tuple(r) for r in TrackArchive.from_tables(spark, fixture_dir).transportation_statistics().collect())
    assert rows == base
    assert a.labelled_points.count() == 12


def test_same_second_different_place_is_a_zero_hour_segment(spark, tmp_path):
    f = track_path("001", "1")
    rows = [point_line(f, 0, 0, "2020-01-01", "10:00:00"), point_line(f, 0, 1, "2020-01-01", "10:00:00")]
    a = label_path("001")
    labels = [label_line(a, "2020/01/01 09:00:00", "2020/01/01 11:00:00", "walk")]
    folder = write_tables(spark, rows, labels, str(tmp_path))
    speeds = Q.segment_speed(spark, folder).collect()
    assert len(speeds) == 1 and speeds[0].time_part_h == 0.0 and speeds[0].speed_kmh is None
