"""Segmentation of aircraft into usage profiles by activity, speed and altitude."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, stddev_pop, when

from skyledger.functions.columns import all_not_null
from skyledger.functions.flying import count_observations, indicator, is_airborne
from skyledger.models.training import (
    SEED,
    feature_vector,
    repartition_deterministically,
)
from skyledger.operators.ranking import filter_by_min_size
from skyledger.scratch import materialize_with_metrics

PROFILE_FEATURES = ["observations", "airborne_share", "mean_speed", "mean_altitude"]

# A standard deviation at or below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def segment_aircraft_by_usage(
    facts: DataFrame,
    aircraft: DataFrame,
    num_segments: int = 5,
    min_observations: int = 5,
    num_runs: int = 3,
) -> DataFrame:
    """Return each aircraft's usage profile and k-means ``segment`` from the lowest-cost of ``num_runs`` seeded runs.

    Clustering uses standardized features, with the observation count log-transformed first.
    """
    usage = facts.groupBy("aircraft_key").agg(
        count_observations(),
        avg(indicator(is_airborne())).alias("airborne_share"),
        avg(when(is_airborne(), col("ground_speed"))).alias("mean_speed"),
        avg(when(is_airborne(), col("altitude"))).alias("mean_altitude"),
    )
    features = {
        name: log(name) if name == "observations" else col(name)
        for name in PROFILE_FEATURES
    }
    profiles, metrics = materialize_with_metrics(
        filter_by_min_size(usage, min_observations)
        .filter(all_not_null(*PROFILE_FEATURES))
        .join(aircraft, "aircraft_key")
        .select("icao24", *PROFILE_FEATURES),
        aircraft=count("*"),
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{f"{name}_spread": stddev_pop(feature) for name, feature in features.items()},
    )
    if not metrics["aircraft"] or all(
        metrics[f"{name}_spread"] <= _MIN_STDDEV for name in PROFILE_FEATURES
    ):
        return profiles.withColumn("segment", lit(0))

    scaled = [
        _standardize(features[name], metrics[f"{name}_mean"], metrics[f"{name}_spread"])
        for name in PROFILE_FEATURES
    ]
    features_df = profiles.withColumn("features", feature_vector(scaled))
    train_df = repartition_deterministically(
        features_df, metrics["aircraft"], "icao24"
    ).persist()
    try:
        kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
        models = [
            kmeans.fit(train_df, {kmeans.seed: SEED + run}) for run in range(num_runs)
        ]
    finally:
        train_df.unpersist()
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / metrics["aircraft"], 6),
    )
    return best_model.transform(features_df).drop("features")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the aircraft count and mean feature values for each segment."""
    means = [avg(name).alias(name) for name in PROFILE_FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("aircraft"), *means)


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    """Return the z-score, rounded so that floating-point summation order cannot affect the clustering."""
    return F.round((feature - mean) / stddev, 6) if stddev > _MIN_STDDEV else lit(0.0)
