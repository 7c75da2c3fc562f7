"""Stay points and the places they form.

A stay point is a stretch of one trajectory file where the user stayed within
a radius of an anchor fix for at least a minimum time.  Finding them is a
greedy scan along each file's fixes in time order, so it runs per file with
``applyInPandas`` (Arrow batches, vectorised distance checks); Spark groups
and distributes the files.

Places are the connected components of stay points linked when they lie
within a distance of each other.  Candidate links come from a self-join on a
3-D grid of Earth-centred coordinates (no longitude wrap or polar squeeze),
followed by an exact great-circle test.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tracksmith.functions.geo import EARTH_RADIUS_KM, haversine_km
from tracksmith.operators.components import connected_components
from tracksmith.session import materialize

# The per-file stay scan runs in Python workers.  Its functions travel with
# the task by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAY_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("trajectory_id", StringType()),
        StructField("arrive", TimestampType()),
        StructField("leave", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("points", LongType()),
    ]
)


def _haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp, dl = p2 - p1, np.radians(lon2) - np.radians(lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def find_stays(pdf: pd.DataFrame, radius_km: float, min_seconds: float) -> pd.DataFrame:
    """Greedy stay detection over one file's fixes (any order in, sorted here).

    From fix i, take the longest run i..j whose fixes all lie within
    ``radius_km`` of fix i; when it lasts at least ``min_seconds`` it is a
    stay and the scan resumes after j, otherwise at i + 1.
    """
    pdf = pdf.sort_values(["datetime", "latitude", "longitude"], kind="mergesort").reset_index(drop=True)
    n = len(pdf)
    lat = pdf["latitude"].to_numpy(dtype=float)
    lon = pdf["longitude"].to_numpy(dtype=float)
    secs = pdf["datetime"].to_numpy(dtype="datetime64[ns]").astype("int64") / 1e9
    rows = []
    i = 0
    while i < n:
        j = i
        step = 64
        while j + 1 < n:
            hi = min(n, j + 1 + step)
            d = _haversine_km(lat[i], lon[i], lat[j + 1 : hi], lon[j + 1 : hi])
            outside = np.nonzero(d > radius_km)[0]
            if outside.size:
                j = j + outside[0]
                break
            j = hi - 1
            step *= 2
        if secs[j] - secs[i] >= min_seconds:
            rows.append((i, j))
            i = j + 1
        else:
            i += 1
    if not rows:
        return pd.DataFrame(
            {
                "user_id": pd.Series(dtype=object),
                "trajectory_id": pd.Series(dtype=object),
                "arrive": pd.Series(dtype="datetime64[ns]"),
                "leave": pd.Series(dtype="datetime64[ns]"),
                "latitude": pd.Series(dtype=float),
                "longitude": pd.Series(dtype=float),
                "points": pd.Series(dtype="int64"),
            }
        )
    out = []
    for a, b in rows:
        out.append(
            (
                pdf["user_id"].iat[a],
                pdf["trajectory_id"].iat[a],
                pdf["datetime"].iat[a],
                pdf["datetime"].iat[b],
                float(lat[a : b + 1].mean()),
                float(lon[a : b + 1].mean()),
                int(b - a + 1),
            )
        )
    return pd.DataFrame(out, columns=[f.name for f in STAY_SCHEMA.fields])


def stay_points(points: DataFrame, radius_m: float = 200.0, min_minutes: float = 20.0) -> DataFrame:
    """Stays of at least ``min_minutes`` within ``radius_m`` of their first fix, per trajectory file."""
    radius_km, min_seconds = radius_m / 1000.0, min_minutes * 60.0

    def per_file(pdf: pd.DataFrame) -> pd.DataFrame:
        return find_stays(pdf, radius_km, min_seconds)

    return (
        points.select("user_id", "trajectory_id", "datetime", "latitude", "longitude")
        .groupBy("user_id", "trajectory_id")
        .applyInPandas(per_file, STAY_SCHEMA)
    )


def _ecef_cells(df: DataFrame, cell_km: float) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lon)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lon)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(lat)
    return df.withColumns(
        {
            "_cx": F.floor(x / cell_km).cast("long"),
            "_cy": F.floor(y / cell_km).cast("long"),
            "_cz": F.floor(z / cell_km).cast("long"),
        }
    )


def location_clusters(spark: SparkSession, stays: DataFrame, link_m: float = 100.0) -> DataFrame:
    """Each stay point with the place it belongs to: stays within ``link_m`` of each other, directly or
    through a chain, form one place.  ``place_key`` is the smallest member key
    ``user_id|trajectory_id|arrive`` and ``place_size`` the number of members."""
    link_km = link_m / 1000.0
    key = F.concat_ws("|", F.col("user_id"), F.col("trajectory_id"), F.date_format("arrive", "yyyy-MM-dd HH:mm:ss"))
    keyed = materialize(
        spark, stays.select("user_id", "trajectory_id", "arrive", "latitude", "longitude", key.alias("id"))
    )
    homes = _ecef_cells(keyed, link_km)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probes = (
        homes.select("id", "latitude", "longitude", "_cx", "_cy", "_cz")
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_dz", F.explode(offsets))
        .select(
            F.col("id").alias("src"),
            F.col("latitude").alias("lat_a"),
            F.col("longitude").alias("lon_a"),
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cz") + F.col("_dz")).alias("_cz"),
        )
    )
    targets = homes.select(
        F.col("id").alias("dst"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"), "_cx", "_cy", "_cz"
    )
    edges = (
        probes.join(targets, ["_cx", "_cy", "_cz"])
        .where(F.col("src") < F.col("dst"))
        .where(haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")) <= link_km)
        .select("src", "dst")
    )
    linked = connected_components(spark, edges, "src", "dst").withColumnRenamed("node", "id")
    labels = keyed.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("place_size"))
    return (
        keyed.join(labels, "id")
        .join(sizes, "label")
        .select("user_id", "trajectory_id", "arrive", "place_size", F.col("label").alias("place_key"))
    )


def _utc(ts):
    return F.to_utc_timestamp(ts, F.current_timezone())


def user_home_places(stays: DataFrame, places: DataFrame, night_end_hour: int = 5) -> DataFrame:
    """Per user, the place holding most of their night stays: stays overlapping 00:00 to ``night_end_hour`` UTC.

    A stay overlaps a night when it starts or ends before ``night_end_hour``
    or runs past midnight.  Ties go to the smaller place key.  The ranking is
    over one row per (user, place), a table far smaller than the stays.
    """
    arrive, leave = _utc(F.col("arrive")), _utc(F.col("leave"))
    night = stays.where(
        (F.hour(arrive) < night_end_hour) | (F.hour(leave) < night_end_hour) | (F.to_date(leave) > F.to_date(arrive))
    )
    per_place = (
        night.join(places.select("user_id", "trajectory_id", "arrive", "place_key"), ["user_id", "trajectory_id", "arrive"])
        .groupBy("user_id", "place_key")
        .agg(
            F.count(F.lit(1)).alias("night_stays"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
        )
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("night_stays"), "place_key")
    return (
        per_place.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("user_id", "place_key", "night_stays", "latitude", "longitude")
    )
