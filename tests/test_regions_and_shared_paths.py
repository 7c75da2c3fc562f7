"""Area sequences, travel times and trips along one path, against plain versions on made-up tracks."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from tracksmith.operators import regions

POINTS = "user_id string, trajectory_id string, date date, datetime timestamp, latitude double, longitude double"
GROUPS = "user_id string, first_id long, copies long, datetime timestamp, latitude double, longitude double"
START = dt.datetime(2020, 3, 1, 8, 0)


def cell(row, per_degree: int) -> tuple[int, int]:
    return math.floor(row[4] * per_degree), math.floor(row[5] * per_degree)


def walks(users: int, days: int, step: float, seed: int) -> list:
    """Random walks on both sides of the equator and meridian, with pauses, repeats and shared times."""
    draw, rows = random.Random(seed), []
    for user in range(users):
        for day in range(days):
            t, lat, lon = START + dt.timedelta(days=day), draw.uniform(-step, step), draw.uniform(-step, step)
            for _ in range(draw.randint(1, 40)):
                rows.append((str(user), str(day), t.date(), t, lat, lon))
                t += dt.timedelta(seconds=draw.choice([0, 5, 60, 900]))
                lat, lon = lat + draw.choice([0, step, -step]), lon + draw.choice([0, step])
    return rows + rows[::7]


def test_area_sequences_equal_all_subsequences(spark):
    rows = walks(12, 3, 0.03, 1)
    users, days = defaultdict(set), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0], r[3:])):
        days[row[0], row[2]].append(cell(row, 20))
    for (user, _), areas in days.items():
        order = list(dict.fromkeys(areas))
        for n in range(2, len(order) + 1):
            for chosen in combinations(order, n):
                users[chosen].add(user)
    want = {(">".join(f"{a}:{b}" for a, b in p), len(p), len(u)) for p, u in users.items() if len(u) >= 3}
    got = [tuple(r) for r in regions.area_sequences(spark, spark.createDataFrame(rows, POINTS)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and max(r[1] for r in got) >= 3


def plain_travel_times(rows: list) -> dict:
    seconds = defaultdict(list)
    for _, track in groupby(sorted(set(rows), key=lambda r: (r[:2], r[3:])), key=lambda r: r[:2]):
        visits = [(c, next(fixes)[3]) for c, fixes in groupby(track, key=lambda r: cell(r, 100))]
        for (a, begun), (b, reached) in zip(visits, visits[1:]):
            if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1:
                seconds[a, b].append((reached - begun).total_seconds())
    counts = Counter(cell(r, 100) for r in rows)
    start = min(counts, key=lambda c: (-counts[c], c))
    best, queue = {}, [(0.0, start)]
    while queue:
        time, at = heapq.heappop(queue)
        if at not in best:
            best[at] = time
            for (a, b), moves in seconds.items():
                if a == at:
                    heapq.heappush(queue, (time + sum(moves) / len(moves), b))
    return {c: time / 60 for c, time in best.items()}


@pytest.mark.parametrize("width", [128, 3])
def test_travel_times_equal_a_plain_search(spark, monkeypatch, width):
    """Also when the ways cross many tiles, and come back to tiles searched before."""
    monkeypatch.setattr(regions, "TILE_CELLS", width)
    rows = walks(10, 4, 0.009, 2)
    want = plain_travel_times(rows)
    got = {(r[0], r[1]): r[2] for r in regions.travel_time_map(spark, spark.createDataFrame(rows, POINTS)).collect()}
    assert got.keys() == want.keys() and len(want) > 30
    assert all(got[c] == pytest.approx(want[c]) for c in want)


def plain_gap(a: list, b: list) -> float:
    """Every step looked at, on great-circle distances in metres."""
    def metres(p, q):
        (la, oa), (lb, ob) = (map(math.radians, x) for x in (p, q))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(h))

    gap: dict = {}
    for i, p in enumerate(a):
        for j, q in enumerate(b):
            before = [gap[x] for x in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x in gap]
            gap[i, j] = max(metres(p, q), min(before, default=0.0))
    return gap[len(a) - 1, len(b) - 1]
