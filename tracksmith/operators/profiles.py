"""What users have in common: types of travellers, and when in the week people are on record."""

from __future__ import annotations

from secrets import SystemRandom

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.session import materialize

STARTS = 6  # searches for types from different starting points; the best one counts


def mode_shares(trip_segs: DataFrame) -> DataFrame:
    """(user_id, shares): the share of each user's km by mode, as a map; modes in lower case without outer white space."""
    mode = F.lower(F.regexp_replace("label", r"^\s+|\s+$", ""))
    by_mode = trip_segs.groupBy("user_id", mode.alias("mode")).agg(F.sum(F.col("dist_km") * F.col("copies")).alias("km")).where("km > 0")
    totals = by_mode.groupBy("user_id").agg(F.sum("km").alias("total"), F.map_from_entries(F.collect_list(F.struct("mode", "km"))).alias("kms"))
    return totals.select("user_id", F.transform_values("kms", lambda _, km: km / F.col("total")).alias("shares"))


def traveller_types(spark: SparkSession, trip_segs: DataFrame, types: int = 5) -> DataFrame:
    """Users in ``types`` groups by their shares of modes, each with the distance to its group's mean.

    Equal shares, to nine digits, are one profile with a weight, so equal users share a type.  With no more
    profiles than types every profile is a type of its own.
    """
    shares = mode_shares(trip_segs)
    modes = [row["mode"] for row in shares.select(F.explode(F.map_keys("shares")).alias("mode")).distinct().orderBy("mode").collect()]
    if not modes:
        return shares.select("user_id", F.lit(1).alias("type"), F.lit(0.0).alias("distance"))
    profile = F.transform(F.array(*map(F.lit, modes)), lambda m: F.round(F.coalesce(F.col("shares")[m], F.lit(0.0)), 9))
    users = materialize(spark, shares.select("user_id", profile.alias("profile")))
    profiles = materialize(spark, users.groupBy("profile").agg(F.count("*").cast("double").alias("users")))
    n = profiles.count()
    if n <= types:
        rows = profiles.orderBy("profile").collect()
        typed = spark.createDataFrame([(r["profile"], i) for i, r in enumerate(rows, 1)], "profile array<double>, type int")
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile")).cache()
        search = KMeans(k=types, weightCol="users", maxIter=100, tol=1e-9)
        found = [search.copy({search.seed: seed}).fit(vectors) for seed in range(STARTS)]
        best = min(found, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
        typed = best.transform(vectors).select("profile", (F.col("prediction") + 1).alias("type"))
    typed = users.join(typed, "profile")
    means = [F.avg(F.get("profile", F.lit(i))) for i in range(len(modes))]
    centres = typed.groupBy("type").agg(F.array(*means).alias("centre"))
    off = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    return typed.join(centres, "type").select("user_id", "type", F.sqrt(off).alias("distance"))


def private_week_profile(spark: SparkSession, points: DataFrame, budget: float = 1.0) -> DataFrame:
    """Activity in each hour of the week (UTC), with Laplace noise that hides whether any user is in the data.

    Each user spreads a weight of 1 over the hours by their share of points, so leaving a user out changes all
    hours together by 1 at most, and noise of scale 1 / ``budget`` gives differential privacy with that budget.
    The noise comes from the operating system's random source and is drawn anew for each call.
    """
    utc = F.to_utc_timestamp("datetime", F.current_timezone())
    counted = points.groupBy("user_id", (F.weekday(utc) + 1).alias("weekday"), F.hour(utc).alias("hour")).count()
    totals = counted.groupBy("user_id").agg(F.sum("count").alias("total"))
    exact = counted.join(totals, "user_id").groupBy("weekday", "hour").agg(F.sum(F.col("count") / F.col("total")).alias("exact"))
    draw = SystemRandom()
    noise = [(d, h, (draw.expovariate(1.0) - draw.expovariate(1.0)) / budget) for d in range(1, 8) for h in range(24)]
    hours = spark.createDataFrame(noise, "weekday int, hour int, noise double")
    return hours.join(exact, ["weekday", "hour"], "left").select(
        "weekday", "hour", (F.coalesce("exact", F.lit(0.0)) + F.col("noise")).alias("activity")
    )
