"""Column functions: strict parsing of text fields and the distance and time measures."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tracksmith.functions import (
    grid_cell,
    great_circle_km,
    haversine_km,
    label_path_user,
    parse_date,
    parse_label_time,
    parse_number,
    parse_timestamp,
    seconds_between,
    speed_kmh,
    time_bin,
    track_path_ids,
)


def test_parsing_is_strict(spark):
    rows = [
        ("2019-01-01", "10:00:00", "2019/01/01 10:00:00", " 30.5"),
        ("2019-01-01\n", "10:00:00\n", "2019/01/01 10:00:00\n", "4O.12x"),
        ("2019-02-30", "24:00:00", "2019/02/29 10:00:00", "NaN"),
        ("2020-02-29", "23:59:59", "2020/02/29 23:59:59", ""),
        ("2019-1-05", "1:00:00", "2019-01-01 10:00:00", "1e2"),
    ]
    df = spark.createDataFrame(rows, "d string, t string, l string, n string")
    got = df.select(
        parse_date(F.col("d")), parse_timestamp(F.col("d"), F.col("t")), parse_label_time(F.col("l")), parse_number(F.col("n"))
    ).collect()
    assert got[0][:3] == (dt.date(2019, 1, 1), dt.datetime(2019, 1, 1, 10), dt.datetime(2019, 1, 1, 10)) and got[0][3] == 30.5
    assert got[1][:4] == (None, None, None, None)
    assert got[2][:3] == (None, None, None) and math.isnan(got[2][3])
    assert got[3][:3] == (dt.date(2020, 2, 29), dt.datetime(2020, 2, 29, 23, 59, 59), dt.datetime(2020, 2, 29, 23, 59, 59))
    assert got[3][3] is None
    assert got[4][:4] == (None, None, None, 100.0)


def test_java_literals_are_not_numbers(spark):
    texts = ["39.9d", "12f", "12.D ", "0x1p3", "39.9", "-1.5E3 ", None]
    got = spark.createDataFrame([(t,) for t in texts], "n string").select(parse_number(F.col("n")).alias("n")).collect()
    assert [row["n"] for row in got] == [None, None, None, None, 39.9, -1500.0, None]


def test_path_ids(spark):
    paths = [
        "/a/Data/0200/Trajectory/20190301081512.plt",
        "file:///a/upload-03/Data/153/Trajectory/1.plt",
        "/a/Data/abc/Trajectory/1.plt",
        "/a/Data/153/trajectory/1.plt",
        "/a/Data/153/Trajectory/1.plt.bak",
        "/a/Data/0200/labels.txt",
        "/a/Data/0200/Labels.txt",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    u, t = track_path_ids(F.col("p"))
    got = [tuple(r) for r in df.select(u, t, label_path_user(F.col("p"))).collect()]
    assert got == [
        ("0200", "20190301081512", ""),
        ("153", "1", ""),
        ("", "", ""),
        ("", "", ""),
        ("", "", ""),
        ("", "", "0200"),
        ("", "", ""),
    ]


def test_measures(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0, dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 10, 30))],
        "a double, b double, c double, d double, s timestamp, e timestamp",
    )
    r = df.select(
        great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"),
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("hkm"),
        seconds_between(F.col("s"), F.col("e")).alias("secs"),
        speed_kmh(F.lit(10.0), F.lit(0.0)).alias("v0"),
        speed_kmh(F.lit(10.0), F.lit(0.5)).alias("v"),
        time_bin(F.col("s"), 3600).alias("bin"),
        grid_cell(F.lit(-0.001), 100).alias("cell"),
    ).first()
    u = 6371.0 * math.pi / 180
    assert math.isclose(r.km, u) and math.isclose(r.hkm, u)
    assert r.secs == 1800 and r.v0 is None and r.v == 20.0
    assert r.bin == int(dt.datetime(2020, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp()) // 3600
    assert r.cell == -1
