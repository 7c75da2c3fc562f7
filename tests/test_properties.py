"""Properties of the results that hold whatever the data: partition counts and the two reports' totals."""

from __future__ import annotations

import math

import pytest
from table_sets import data_dir

from tracksmith.plans import queries as Q


@pytest.mark.parametrize("partitions", ["1", "3", "31"])
def test_results_do_not_depend_on_partition_count(spark, partitions):
    folder = data_dir("odd")
    base = sorted(tuple(r) for r in Q.trip_summary(spark, folder).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(tuple(r) for r in Q.trip_summary(spark, folder).collect())
        ids = sorted(tuple(r) for r in Q.assign_trip_ids(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[:3] for r in got] == [r[:3] for r in base]
    for a, b in zip(got, base):
        assert all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[3:], b[3:]))
    assert ids == sorted(tuple(r) for r in Q.assign_trip_ids(spark, folder).collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_daily_and_trip_reports_account_for_the_same_movement(spark, scale):
    rows = Q.report_reconciliation(spark, data_dir(scale)).collect()
    assert rows
    for r in rows:
        assert math.isclose(r.daily_km, r.trip_km, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.daily_h, r.trip_h, rel_tol=1e-12)


def test_trip_ids_are_consecutive_per_user(spark):
    rows = Q.assign_trip_ids(spark, data_dir("odd")).collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r.label_id)
    for ids in per_user.values():
        assert sorted(ids) == list(range(1, len(ids) + 1))
