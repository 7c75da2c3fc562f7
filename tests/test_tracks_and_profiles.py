"""Repaired, thinned and timed tracks, users' profiles, batches of requests and the live feed, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from lines import header_line, label_line, label_path, point_line, track_path, write_tables
from table_sets import data_dir

from tracksmith.operators import profiles
from tracksmith.plans import queries as Q
from tracksmith.plans.archive import TrackArchive
from tracksmith.session import fresh_dir
from tracksmith.streaming import distance

POINTS = "user_id string, trajectory_id string, date date, datetime timestamp, latitude double, longitude double"
START = dt.datetime(2020, 3, 1, 8, 0)


def wander(seed: int, n: int, user: str = "1", file: str = "10") -> list:
    """A made-up track with a few impossible fixes, repeated rows, and fixes that share a time."""
    draw = random.Random(seed)
    rows, t, lat, lon = [], START + dt.timedelta(days=seed), 10.0, 179.999
    for _ in range(n):
        t += dt.timedelta(seconds=draw.choice([0, 1, 5, 30, 60, 600]))
        lat, lon = lat + draw.uniform(-3e-4, 3e-4), lon + draw.uniform(-3e-4, 5e-4)
        far = draw.random() < 0.08
        rows.append((user, file, t.date(), t, draw.uniform(-80, 80) if far else lat, draw.uniform(-180, 180) if far else (lon + 180) % 360 - 180))
    return rows + rows[: n // 10]


def fixes_of(rows: list) -> dict:
    tracks_of = defaultdict(set)
    for user, file, _, *fix in rows:
        tracks_of[user, file].add(tuple(fix))
    return {key: sorted(fixes) for key, fixes in tracks_of.items()}


def thinned(fixes: list, metres: float) -> list:
    """Plain recursion on the farthest point."""
    scale = math.cos(math.radians(fixes[0][1]))

    def between(a: int, b: int) -> list:
        at = [(111195 * f[2] * scale, 111195 * f[1]) for f in fixes]
        (ax, ay), (bx, by) = at[a], at[b]
        square = (bx - ax) ** 2 + (by - ay) ** 2
        off = []
        for x, y in at[a + 1 : b]:
            share = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / square)) if square else 0
            off.append(math.hypot(x - ax - share * (bx - ax), y - ay - share * (by - ay)))
        if not off or max(off) <= metres:
            return []
        far = a + 1 + off.index(max(off))
        return [*between(a, far), far, *between(far, b)]

    return [fixes[i] for i in dict.fromkeys([0, *between(0, len(fixes) - 1), len(fixes) - 1])]


def inertia(profiles_of: np.ndarray, k: int = 5, starts: int = 60) -> float:
    """The smallest sum of squares that many plain searches find."""
    best = math.inf
    for seed in range(starts):
        centres = profiles_of[np.random.default_rng(seed).choice(len(profiles_of), k, replace=False)]
        for _ in range(60):
            near = ((profiles_of[:, None] - centres[None]) ** 2).sum(2).argmin(1)
            centres = np.array([profiles_of[near == c].mean(0) if (near == c).any() else centres[c] for c in range(k)])
        best = min(best, ((profiles_of[:, None] - centres[None]) ** 2).sum(2).min(1).sum())
    return best


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1", "odd"])
def test_traveller_types_are_near_the_best_grouping(spark, scale):
    shares = {r["user_id"]: r["shares"] for r in profiles.mode_shares(TrackArchive.from_tables(spark, data_dir(scale)).mode_segments).collect()}
    modes = sorted({m for s in shares.values() for m in s})
    profile = {u: np.array([s.get(m, 0.0) for m in modes]) for u, s in shares.items()}
    got = {r["user_id"]: (r["type"], r["distance"]) for r in Q.traveller_types(spark, data_dir(scale)).collect()}
    assert got.keys() == profile.keys()
    centres = {t: np.mean([profile[u] for u in got if got[u][0] == t], 0) for t in {t for t, _ in got.values()}}
    different = {tuple(p.round(9)) for p in profile.values()}
    assert len(centres) == min(5, len(different)) and set(centres) <= set(range(1, 6))
    for user, (kind, off) in got.items():
        assert off == pytest.approx(np.linalg.norm(profile[user] - centres[kind]), abs=1e-6)
        assert off <= min(np.linalg.norm(profile[user] - c) for c in centres.values()) + 0.001
    if len(different) > 5:
        assert sum(off**2 for _, off in got.values()) <= 1.2 * inertia(np.array(list(profile.values()))) + 0.001


def test_week_profile_is_exact_but_for_its_noise(spark):
    points = TrackArchive.from_tables(spark, data_dir("sf0.01")).points
    rows, weights = points.select("user_id", "datetime").collect(), defaultdict(float)
    total = defaultdict(int)
    for user, _ in rows:
        total[user] += 1
    for user, t in rows:
        weights[t.isoweekday(), t.hour] += 1 / total[user]
    runs_of = [{(r["weekday"], r["hour"]): r["activity"] for r in profiles.private_week_profile(spark, points).collect()} for _ in range(2)]
    assert len(runs_of[0]) == 168 and runs_of[0] != runs_of[1]
    off = [activity[k] - weights[k] for activity in runs_of for k in activity]
    assert 0.6 < np.abs(off).mean() < 1.4 and abs(np.mean(off)) < 0.6


def lines_of_two_folders(spark) -> str:
    tracks_of, labels = [], []
    for root, user in (("/archive/a/Data", "1"), ("/archive/ab/Data", "2")):
        path = track_path(user, "20200301080000", root)
        tracks_of += [point_line(path, 10 + i / 1000, 20, "2020-03-01", f"08:{i:02d}:00") for i in range(30)]
        labels += [header_line(label_path(user, root)), label_line(label_path(user, root), "2020/03/01 08:00:00", "2020/03/01 09:00:00", "wa\nlk")]
    return write_tables(spark, tracks_of, labels)


def test_live_distance_does_not_depend_on_the_order_of_arrival(spark):
    """Lines come in several files, some twice; the stream is stopped and started again after each."""
    feed = spark.read.parquet(os.path.join(data_dir("sf0.001"), "track_feed.parquet")).orderBy("received_at").collect()
    want = {(r["user_id"], r["date"]): (r["km"], r["moving_h"]) for r in Q.stream_daily_distance(spark, data_dir("sf0.001")).collect()}
    random.Random(1).shuffle(feed)
    root = fresh_dir(spark, "live")
    for i in range(4):
        rows = feed[i::4] + feed[:50]
        spark.createDataFrame(rows, distance.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        distance.keep_daily_distance(distance.stream_feed(spark, f"{root}/feed", glob=None), f"{root}/totals", f"{root}/checkpoint")
    got = {(r["user_id"], r["date"]): (r["km"], r["moving_h"]) for r in distance.daily_distance_result(spark, f"{root}/totals").collect()}
    assert got.keys() == want.keys() and len(want) > 5
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
