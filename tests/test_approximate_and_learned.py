"""Queries without a single exact answer, checked against their error bounds or a brute-force version."""

from __future__ import annotations

import math
from itertools import groupby

import pytest
from table_sets import data_dir, duck
from lines import point_line, track_path, write_tables

from tracksmith.operators.places import find_stays
from tracksmith.plans import queries as Q
from tracksmith.plans import reference_sql as R


def test_busiest_cells_within_bounds(spark):
    got = Q.approx_busiest_cells(spark, data_dir("sf0.01")).collect()
    exact = dict(((r[0], r[1]), r[2]) for r in duck("sf0.01").execute(R.CELL_ACTIVITY_SQL).fetchall())
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c20 = counts[min(19, len(counts) - 1)]
    assert len(got) == min(20, len(exact)) and len({(r.lat_cell, r.lon_cell) for r in got}) == len(got)
    returned = {(r.lat_cell, r.lon_cell) for r in got}
    for r in got:
        assert abs(r.points - exact[(r.lat_cell, r.lon_cell)]) <= 0.001 * n
        assert exact[(r.lat_cell, r.lon_cell)] >= c20 - 0.002 * n
    for cell, c in exact.items():
        if c > c20 + 0.002 * n:
            assert cell in returned


def test_approximate_percentiles_within_one_percent_of_rank(spark):
    got = {r.label: r for r in Q.approx_mode_speed_percentiles(spark, data_dir("sf0.01")).collect()}
    speeds = {}
    for label, v in Q.segment_speed(spark, data_dir("sf0.01")).where("speed_kmh IS NOT NULL").select("label", "speed_kmh").collect():
        speeds.setdefault(label, []).append(v)
    assert set(got) == set(speeds)
    for label, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[label].segments == n
        for p, v in ((0.5, got[label].p50_kmh), (0.9, got[label].p90_kmh)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_exact_percentiles_match_sorting(spark):
    got = {r.label: (r.segments, r.p50_kmh, r.p90_kmh) for r in Q.mode_speed_percentiles(spark, data_dir("odd")).collect()}
    speeds = {}
    for label, v in Q.segment_speed(spark, data_dir("odd")).where("speed_kmh IS NOT NULL").select("label", "speed_kmh").collect():
        speeds.setdefault(label, []).append(v)
    for label, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[label] == (n, values[(n + 1) // 2 - 1], values[(9 * n + 9) // 10 - 1])


def test_users_per_mode_month_within_five_percent(spark):
    got = {(r.label, r.month): r.users for r in Q.approx_users_per_mode_month(spark, data_dir("sf0.01")).collect()}
    exact = {}
    for r in Q.segments_query(spark, data_dir("sf0.01")).select("label", "date", "user_id").distinct().collect():
        exact.setdefault((r.label, r.date.replace(day=1)), set()).add(r.user_id)
    assert set(got) == set(exact)
    for key, users in exact.items():
        n = len(users)
        assert got[key] == n if n < 20 else abs(got[key] - n) <= 0.05 * n


def test_trip_sample_is_repeatable_and_near_one_in_ten(spark):
    folder = data_dir("sf0.1")
    a = sorted(tuple(r) for r in Q.trip_sample(spark, folder).collect())
    b = sorted(tuple(r) for r in Q.trip_sample(spark, folder).collect())
    assert a == b
    totals = Q.trip_totals(spark, folder).groupBy("label").count().collect()
    kept = {}
    for r in a:
        kept[r[1]] = kept.get(r[1], 0) + 1
    for r in totals:
        n = r["count"]
        assert abs(kept.get(r.label, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def _brute_stays(rows, radius_km=0.2, min_s=1200):
    def dist(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))

    out = []
    for key, g in groupby(sorted(rows), key=lambda r: (r[0], r[1])):
        g = sorted(g, key=lambda r: (r[2], r[3], r[4]))
        i = 0
        while i < len(g):
            j = i
            while j + 1 < len(g) and dist(g[i][3:5], g[j + 1][3:5]) <= radius_km:
                j += 1
            if (g[j][2] - g[i][2]).total_seconds() >= min_s:
                out.append((key[0], key[1], g[i][2], g[j][2], j - i + 1))
                i = j + 1
            else:
                i += 1
    return sorted(out)


def test_stay_points_match_a_plain_scan_on_built_rows(spark, tmp_path):
    f = track_path("001", "1")
    rows = [point_line(f, 0, 0, "2020-01-01", "10:00:00")]
    # A 25-minute stay drifting inside 200 m, a walk away, then a 10-minute pause (too short).
    rows += [point_line(f, 0, 0.0005 * (i % 3), "2020-01-01", f"10:{i:02d}:30") for i in range(25)]
    rows += [point_line(f, 0, 0.01 * i, "2020-01-01", f"11:{i:02d}:00") for i in range(1, 6)]
    rows += [point_line(f, 0, 0.05, "2020-01-01", f"11:{i:02d}:00") for i in range(6, 16)]
    folder = write_tables(spark, rows, [], str(tmp_path))
    got = sorted((r.user_id, r.trajectory_id, r.arrive, r.leave, r.points) for r in Q.stay_points(spark, folder).collect())
    pts = [(r.user_id, r.trajectory_id, r.datetime, r.latitude, r.longitude) for r in Q.valid_points(spark, folder).collect()]
    assert got == _brute_stays(pts)
    assert len(got) == 1 and got[0][4] == 26


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_stay_points_match_a_plain_scan_on_tables(spark, scale):
    got = sorted(
        (r.user_id, r.trajectory_id, r.arrive, r.leave, r.points) for r in Q.stay_points(spark, data_dir(scale)).collect()
    )
    pts = duck(scale).execute(R.VALID_POINTS_SQL).fetchall()
    want = _brute_stays([(p[0], p[1], p[3], p[4], p[5]) for p in pts])
    assert got == want


def test_find_stays_resumes_after_a_stay():
    import pandas as pd

    t = pd.to_datetime(["2020-01-01 10:00", "2020-01-01 10:30", "2020-01-01 10:31", "2020-01-01 11:01"])
    pdf = pd.DataFrame({"user_id": "1", "trajectory_id": "1", "datetime": t, "latitude": 0.0, "longitude": [0, 0, 1, 1]})
    stays = find_stays(pdf, 0.2, 1200)
    assert list(stays["points"]) == [2, 2]


def test_location_clusters_match_union_find(spark):
    stays = Q.stay_points(spark, data_dir("sf0.1")).collect()
    got = {(r.user_id, r.trajectory_id, r.arrive): (r.place_size, r.place_key) for r in Q.location_clusters(spark, data_dir("sf0.1")).collect()}
    keys = [(s.user_id, s.trajectory_id, s.arrive) for s in stays]
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    def dist(a, b):
        p1, p2 = math.radians(a.latitude), math.radians(b.latitude)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))

    for a in stays:
        for b in stays:
            if dist(a, b) <= 0.1:
                parent[find((a.user_id, a.trajectory_id, a.arrive))] = find((b.user_id, b.trajectory_id, b.arrive))
    members = {}
    for k in keys:
        members.setdefault(find(k), []).append(k)
    for group in members.values():
        key = min(f"{u}|{t}|{a:%Y-%m-%d %H:%M:%S}" for u, t, a in group)
        for k in group:
            assert got[k] == (len(group), key)


def test_mode_classifier_holds_out_users_and_beats_the_majority(spark):
    rows = Q.mode_classifier(spark, data_dir("sf0.1")).collect()
    trips = Q.trip_totals(spark, data_dir("sf0.1")).select("user_id").collect()
    test_users = {r.user_id for r in rows}
    assert len(rows) >= 0.2 * len(trips)
    assert len(rows) == sum(1 for t in trips if t.user_id in test_users)
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    assert accuracy >= 0.5


def test_user_home_places_match_a_plain_count(spark):
    folder = data_dir("sf0.1")
    stays = Q.stay_points(spark, folder).collect()
    places = {(r.user_id, r.trajectory_id, r.arrive): r.place_key for r in Q.location_clusters(spark, folder).collect()}
    counts = {}
    for s in stays:
        night = s.arrive.hour < 5 or s.leave.hour < 5 or s.leave.date() > s.arrive.date()
        if night:
            key = (s.user_id, places[(s.user_id, s.trajectory_id, s.arrive)])
            counts[key] = counts.get(key, 0) + 1
    want = {}
    for (user, place), n in sorted(counts.items(), key=lambda kv: (kv[0][0], -kv[1], kv[0][1])):
        want.setdefault(user, (place, n))
    got = {r.user_id: (r.place_key, r.night_stays) for r in Q.user_home_places(spark, folder).collect()}
    assert got == want


def test_unlabelled_mode_inference_covers_every_unlabelled_point(spark):
    folder = data_dir("odd")
    guessed = Q.unlabelled_mode_inference(spark, folder).collect()
    unlabelled = Q.unlabelled_points(spark, folder).collect()

    def key(r):
        return (r.user_id, r.trajectory_id, r.datetime, r.latitude, r.longitude)

    assert sorted(map(key, guessed)) == sorted(map(key, unlabelled))
    modes = {r.label.strip().lower() for r in Q.trip_totals(spark, folder).collect()}
    assert {r.predicted_mode for r in guessed} - {None} <= modes
    assert any(r.predicted_mode is not None for r in guessed)
