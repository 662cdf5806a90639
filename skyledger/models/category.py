"""Category classification from flight behaviour, for aircraft that are missing from the registry."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, substring

from skyledger.functions.columns import all_not_null
from skyledger.functions.flying import (
    count_observations,
    is_airborne,
    plausible_altitude,
    plausible_speed,
)
from skyledger.functions.rounding import repeatable_mean
from skyledger.models.training import (
    SEED,
    feature_vector,
    repartition_deterministically,
)
from skyledger.operators.ranking import filter_by_min_size
from skyledger.plans.star import with_registration
from skyledger.scratch import materialize_with_metrics

# Registered aircraft whose address ends in one of these are held out from training.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")

# Speed thresholds in metres per second. The fraction of observations below each one is a feature.
SPEED_STEPS = (10, 20, 30, 40, 50, 60, 80, 150)

_UNKNOWN = -1.0


def infer_category(
    facts: DataFrame,
    aircraft: DataFrame,
    registry: DataFrame,
    min_observations: int = 5,
) -> DataFrame:
    """Train a random forest and return ``predicted_category`` for holdout and unregistered aircraft.

    Only aircraft with at least ``min_observations`` airborne observations are included, with one feature row each.
    """
    speed = plausible_speed()
    altitude = plausible_altitude()
    features = [
        *[
            agg_func(column)
            for column in (speed, altitude)
            for agg_func in (repeatable_mean, F.max)
        ],
        *[avg((speed < threshold).cast("int")) for threshold in SPEED_STEPS],
    ]
    vector = feature_vector([coalesce(feature, lit(_UNKNOWN)) for feature in features])
    airborne_features = (
        facts.filter(is_airborne())
        .groupBy("aircraft_key")
        .agg(count_observations(), vector.alias("features"))
    )
    is_train = all_not_null("category") & ~substring("icao24", -1, 1).isin(
        *HOLDOUT_SUFFIXES
    )
    enriched = filter_by_min_size(airborne_features, min_observations).join(
        with_registration(aircraft, registry), "aircraft_key"
    )
    features_df, metrics = materialize_with_metrics(
        enriched.select("icao24", "category", "features"), examples=count_if(is_train)
    )

    inference_df = features_df.filter(~is_train)
    if metrics["examples"]:
        indexer = StringIndexer(inputCol="category", outputCol="label")
        forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=SEED)
        train_df = repartition_deterministically(
            features_df.filter(is_train), metrics["examples"], "icao24"
        )
        indexer_model, forest_model = (
            Pipeline(stages=[indexer, forest]).fit(train_df).stages
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=indexer_model.labels,
        )
        # Copy the model to drop its training summary, which for binary classification references the session
        # and cannot be serialized to tasks.
        predictions = label_converter.transform(
            forest_model.copy().transform(inference_df)
        )
    else:
        predictions = inference_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    return predictions.select(
        "icao24", col("category").alias("registry_category"), "predicted_category"
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count holdout aircraft by true and predicted category."""
    holdout = predictions.filter(all_not_null("registry_category"))
    return holdout.groupBy("registry_category", "predicted_category").agg(
        count("*").alias("aircraft")
    )
