"""Transport-mode inference from movement, with Spark ML.

A trip is described by features of its moving segments only (never its
label, id or user): distance, moving time, mean, median, 90th-percentile and
top speed, speed spread, share of slow segments and segment count.  A random
forest learns the mode (label lower-cased and trimmed) on the trips of some
users and predicts it for the trips of the others, so no user is seen on
both sides.  Features are aggregates with map-side combine; training and
prediction run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.functions.geo import speed_kmh
from tracksmith.operators.segments import consecutive_pairs
from tracksmith.operators.sequence import explode_ids
from tracksmith.session import materialize

FEATURES = [
    "km",
    "hours",
    "avg_kmh",
    "p50_kmh",
    "p90_kmh",
    "max_kmh",
    "sd_kmh",
    "slow_share",
    "segments",
]


def movement_features(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Movement features per unit (``keys``) from its moving pairs (``dist_km``, ``secs``, ``copies`` optional)."""
    speed = speed_kmh(F.col("dist_km"), F.col("secs") / F.lit(3600.0))
    agg = pairs.withColumn("_v", speed).groupBy(*keys).agg(
        F.sum("dist_km").alias("km"),
        (F.sum("secs") / F.lit(3600.0)).alias("hours"),
        F.percentile_approx("_v", [0.5, 0.9], 1000).alias("_p"),
        F.max("_v").alias("max_kmh"),
        F.stddev_pop("_v").alias("sd_kmh"),
        F.avg(F.when(F.col("_v") < 5, 1.0).otherwise(0.0)).alias("slow_share"),
        F.count(F.lit(1)).cast("double").alias("segments"),
    )
    out = agg.select(
        *keys,
        "km",
        "hours",
        F.coalesce(speed_kmh(F.col("km"), F.col("hours")), F.lit(0.0)).alias("avg_kmh"),
        F.coalesce(F.col("_p")[0], F.lit(0.0)).alias("p50_kmh"),
        F.coalesce(F.col("_p")[1], F.lit(0.0)).alias("p90_kmh"),
        F.coalesce(F.col("max_kmh"), F.lit(0.0)).alias("max_kmh"),
        F.coalesce(F.col("sd_kmh"), F.lit(0.0)).alias("sd_kmh"),
        "slow_share",
        "segments",
    )
    return out


def trip_examples(trip_segs: DataFrame) -> DataFrame:
    """One row per trip with a segment: user, trip id, target mode and features.

    Learning reads the examples many times, so store them first.
    """
    feats = movement_features(trip_segs, ["user_id", "label", "first_id", "copies"])
    trips = explode_ids(feats, "first_id", "copies", "label_id")
    return trips.select(
        "user_id", "label_id", F.lower(F.trim(F.col("label"))).alias("label"), *FEATURES
    )


def split_users(examples: DataFrame, test_share: float = 0.25, seed: int = 7) -> DataFrame:
    """Mark each user's trips as test or training (``is_test``), whole users at a time.

    Users are taken in a seeded hash order; they go to the test side until it
    holds at least ``test_share`` of all trips.  The ordering runs over one
    row per user, a table far smaller than the trips.
    """
    per_user = examples.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    order = F.xxhash64(F.lit(seed), F.col("user_id"))
    w = Window.orderBy(order, "user_id").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_user.select(
        "user_id",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("_before"),
        F.sum("n").over(Window.partitionBy()).alias("_total"),
    )
    sides = ranked.select("user_id", (F.col("_before") < F.col("_total") * F.lit(test_share)).alias("is_test"))
    return examples.join(sides, "user_id")


def fit_mode_model(train: DataFrame, trees: int = 60, depth: int = 8, seed: int = 7) -> PipelineModel:
    """A random forest from features to the mode label."""
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_x", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="_x", labelCol="_y", predictionCol="_yhat", numTrees=trees, maxDepth=depth, seed=seed
    )
    fitted = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    back = IndexToString(inputCol="_yhat", outputCol="predicted", labels=fitted.stages[0].labels)
    return PipelineModel(stages=[fitted.stages[1], fitted.stages[2], back])


def mode_classifier(trip_segs: DataFrame, test_share: float = 0.25) -> DataFrame:
    """Predicted mode for every trip of the held-out users: user, trip id, true label, predicted label."""
    examples = materialize(trip_segs.sparkSession, split_users(trip_examples(trip_segs), test_share))
    model = fit_mode_model(examples.where(~F.col("is_test")))
    return model.transform(examples.where(F.col("is_test"))).select("user_id", "label_id", "label", "predicted")


def unlabelled_mode_inference(
    unlabelled: DataFrame, trip_segs: DataFrame, max_gap_s: int = 300, tasks: int | None = None
) -> DataFrame:
    """Guess the mode of valid points outside every labelled trip.

    The unlabelled points of each trajectory file are cut into pieces at
    pauses longer than ``max_gap_s``; each piece is described like a trip and
    classified by a forest trained on all labelled trips.  Every unlabelled
    point gets its piece's predicted mode (pieces without a moving pair get
    none).
    """
    model = fit_mode_model(materialize(trip_segs.sparkSession, trip_examples(trip_segs)))
    w = Window.partitionBy("user_id", "trajectory_id").orderBy("datetime")
    gap = F.unix_seconds("datetime") - F.unix_seconds(F.lag("datetime").over(w))
    pieces = unlabelled.withColumn("_new", F.when(gap.isNull() | (gap > max_gap_s), 1).otherwise(0)).withColumn(
        "piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    pairs = consecutive_pairs(pieces, ["user_id", "trajectory_id", "piece"], extra=(), tasks=tasks)
    feats = movement_features(pairs, ["user_id", "trajectory_id", "piece"])
    guessed = model.transform(feats).select("user_id", "trajectory_id", "piece", F.col("predicted").alias("predicted_mode"))
    return pieces.join(guessed, ["user_id", "trajectory_id", "piece"], "left").select(
        "user_id", "trajectory_id", "datetime", "latitude", "longitude", "piece", "predicted_mode"
    )
