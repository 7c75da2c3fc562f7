"""The bin-split window helpers agree with plain whole-key windows, whatever the bin width."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracksmith.operators.segments import consecutive_pairs
from tracksmith.operators.sequence import explode_ids, lead_across_bins, number_rows_by_bins, prior_max_by_bins


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    # One heavy key holds most rows; times repeat so ties and empty bins occur.
    return [(rnd.choice(["hot"] * 6 + ["a", "b", "c"]), rnd.randrange(0, 5000), rnd.randrange(0, 4), rnd.randrange(1, 4)) for _ in range(n)]


@pytest.mark.parametrize("width", [1, 37, 1000, 10**6])
def test_lead_across_bins_matches_a_sort(spark, width):
    rows = sorted(set((k, t, v) for k, t, v, _ in _rows(1)))
    df = spark.createDataFrame(rows, "k string, t long, v long").withColumn("_bin", F.floor(F.col("t") / width))
    got = {
        (r.k, r.t, r.v): (None if r._next is None else (r._next.t, r._next.v, r._next.w))
        for r in lead_across_bins(df.withColumn("w", F.col("v") * 10), ["k"], "_bin", ["t", "v"]).collect()
    }
    pdf = pd.DataFrame(rows, columns=["k", "t", "v"]).sort_values(["k", "t", "v"])
    for _, g in pdf.groupby("k"):
        recs = list(g.itertuples(index=False))
        for i, r in enumerate(recs):
            want = None if i + 1 == len(recs) else (recs[i + 1].t, recs[i + 1].v, recs[i + 1].v * 10)
            assert got[(r.k, r.t, r.v)] == want


@pytest.mark.parametrize("width", [1, 37, 1000, 10**6])
def test_numbering_and_prior_max_match_running_totals(spark, width):
    rows = sorted(set((k, t, v, w) for k, t, v, w in _rows(2)), key=lambda r: (r[0], r[1], r[2], r[3]))
    df = spark.createDataFrame(rows, "k string, t long, v long, w long").withColumn("_bin", F.floor(F.col("t") / width))
    numbered = number_rows_by_bins(df, ["k"], "_bin", ["t", "v", "w"], "w", "first")
    maxed = prior_max_by_bins(df, ["k"], "_bin", ["t", "v", "w"], "v", "prior")
    got_first = {(r.k, r.t, r.v, r.w): r.first for r in numbered.collect()}
    got_prior = {(r.k, r.t, r.v, r.w): r.prior for r in maxed.collect()}
    totals, highest = {}, {}
    for k, t, v, w in rows:
        assert got_first[(k, t, v, w)] == totals.get(k, 0) + 1
        assert got_prior[(k, t, v, w)] == highest.get(k)
        totals[k] = totals.get(k, 0) + w
        highest[k] = v if highest.get(k) is None else max(highest[k], v)


def test_explode_ids_builds_every_id_once(spark):
    df = spark.createDataFrame([("x", 1, 1), ("y", 5, 70000), ("z", 100, 3)], "k string, first long, n long")
    ids = explode_ids(df, "first", "n", "id").groupBy("k").agg(F.count("*").alias("c"), F.min("id"), F.max("id"))
    got = {r.k: tuple(r)[1:] for r in ids.collect()}
    assert got == {"x": (1, 1, 1), "y": (70000, 5, 70004), "z": (3, 100, 102)}


def test_repeated_points_leave_pairs_as_they_are_without_an_aggregation(spark, capsys):
    at = [dt.datetime(2021, 1, 1, 0, 59, 58) + dt.timedelta(seconds=s) for s in (0, 0, 0, 1, 3, 3)]
    rows = [("1", t, 10.0 + i // 3, 20.0) for i, t in enumerate(at)]
    points = spark.createDataFrame(rows, "user_id string, datetime timestamp, latitude double, longitude double")
    pairs = consecutive_pairs(points, ["user_id"], extra=())
    assert sorted((r["latitude"], r["next_latitude"], r["secs"]) for r in pairs.collect()) == [(10.0, 11.0, 1)]
    capsys.readouterr()
    pairs.explain()
    assert "HashAggregate" not in capsys.readouterr().out  # would hold a task's points a second time
