"""Distance per user and day, kept current while track lines arrive late, twice and out of order.

Every trajectory keeps its distinct fixes as state.  When lines arrive, its days are totalled again, so a late
fix between two others replaces their pair by two new ones.  Each batch writes the new totals of the
trajectories it touched into a folder of its own, and the latest totals of each trajectory count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, StructType, TimestampType

from tracksmith.functions.geo import EARTH_RADIUS_KM
from tracksmith.operators.quality import split_track_lines
from tracksmith.sources.tables import TRACK_LINE_SCHEMA
from tracksmith.streaming.jobs import run_batches, stream_lines, write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need NumPy and pandas, not this package

FEED_SCHEMA = StructType([*TRACK_LINE_SCHEMA.fields, StructField("received_at", TimestampType())])
TOTALS = "user_id string, trajectory_id string, fixes long, days array<struct<date: date, km: double, seconds: long>>"
DAY = 86_400


def distinct_fixes(fixes: np.ndarray) -> np.ndarray:
    """Rows of (seconds, latitude, longitude) in order, each once."""
    return np.unique(fixes, axis=0)


def daily_distance(fixes: np.ndarray) -> list[tuple[int, float, int]]:
    """(day number, km, moving seconds) of ordered distinct fixes; a pair belongs to the day of its first fix."""
    moved = (fixes[1:, 1:] != fixes[:-1, 1:]).any(1)
    a, b = fixes[:-1][moved], fixes[1:][moved]
    lat_a, lat_b = np.radians(a[:, 1]), np.radians(b[:, 1])
    cosine = np.sin(lat_a) * np.sin(lat_b) + np.cos(lat_a) * np.cos(lat_b) * np.cos(np.radians(a[:, 2]) - np.radians(b[:, 2]))
    valid = cosine <= 1  # rounding can push the cosine of a tiny step past 1; such a pair has no distance
    km = np.arccos(np.minimum(cosine, 1.0)) * EARTH_RADIUS_KM
    days, place = np.unique((a[valid, 0] // DAY).astype(np.int64), return_inverse=True)
    kms = np.bincount(place, km[valid], len(days))
    seconds = np.bincount(place, (b[:, 0] - a[:, 0])[valid], len(days))
    return list(zip(days.tolist(), kms.tolist(), seconds.astype(np.int64).tolist(), strict=True))


def _update(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = [np.frombuffer(state.get[0], np.float64).reshape(-1, 3)] if state.exists else []
    for rows in arrived:
        seconds = rows["datetime"].to_numpy("datetime64[s]").astype(np.int64)
        known.append(np.column_stack([seconds, rows["latitude"], rows["longitude"]]).astype(np.float64))
    fixes = distinct_fixes(np.concatenate(known))
    state.update((fixes.tobytes(),))
    epoch = pd.Timestamp(0)
    days = [{"date": (epoch + pd.Timedelta(days=day)).date(), "km": km, "seconds": s} for day, km, s in daily_distance(fixes)]
    yield pd.DataFrame({"user_id": [key[0]], "trajectory_id": [key[1]], "fixes": [len(fixes)], "days": [days]})


def stream_feed(spark: SparkSession, source_dir: str, glob: str | None = "track_feed*.parquet", **kw) -> DataFrame:
    """Lines of live trackers, with the time each arrived, as a stream."""
    return stream_lines(spark, source_dir, FEED_SCHEMA, glob, **kw)


def keep_daily_distance(feed: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Read what has arrived in ``feed`` and bring the totals in ``out_dir`` up to date.

    Progress and state lie in ``checkpoint``; a batch that is repeated after a stop replaces its own output.
    The state holds 24 bytes for each distinct fix, because a line may arrive however late.
    """
    points = split_track_lines(feed)[0]
    totals = points.groupBy("user_id", "trajectory_id").applyInPandasWithState(
        _update, TOTALS, "fixes binary", "update", GroupStateTimeout.NoTimeout
    )
    return run_batches(totals, checkpoint, lambda batch, n: write_batch(batch, out_dir, n), mode="update")


def daily_distance_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """(user_id, date, km, moving_h) by the latest totals of every trajectory."""
    latest = (
        spark.read.schema(TOTALS)
        .parquet(f"{out_dir}/*")
        .groupBy("user_id", "trajectory_id")
        .agg(F.max_by("days", "fixes").alias("days"))
    )
    return (
        latest.select("user_id", F.explode("days").alias("day"))
        .groupBy("user_id", F.col("day.date").alias("date"))
        .agg(F.sum("day.km").alias("km"), (F.sum("day.seconds") / 3600).alias("moving_h"))
    )
