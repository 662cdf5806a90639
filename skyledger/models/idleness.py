"""Prediction of which aircraft will have no airborne observations in the coming week."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    try_divide,
    when,
)

from skyledger.functions.columns import null_to_zero
from skyledger.functions.times import DAYS_PER_WEEK
from skyledger.models.training import (
    day_number,
    feature_vector,
    repartition_deterministically,
)
from skyledger.operators.timeline import preceding_window
from skyledger.plans.star import aggregate_aircraft_activity
from skyledger.scratch import materialize_with_metrics

PROBABILITY_DECIMALS = 4


def predict_idle_week(
    facts: DataFrame, aircraft: DataFrame, training_weeks: int | None = 4
) -> DataFrame:
    """Return the final week's ``idle_probability`` and ``was_idle`` label for each aircraft seen before that week.

    A logistic regression is trained on features as of the start of each of the preceding ``training_weeks`` weeks, or
    of all preceding weeks if it is None. Features cover the full history up to that point. No data from the final
    week leaks into the features or the training labels.
    """
    daily_activity, day_bounds = materialize_with_metrics(
        aggregate_aircraft_activity(facts, day_number().alias("day"))
        .join(aircraft, "aircraft_key")
        .select("icao24", "day", "airborne"),
        first_day=null_to_zero(F.min("day")),
        last_day=null_to_zero(F.max("day")),
    )
    holdout_start = day_bounds["last_day"] - DAYS_PER_WEEK + 1
    if training_weeks is None:
        training_weeks = (
            max(0, holdout_start - day_bounds["first_day"]) // DAYS_PER_WEEK
        )
    is_train = col("week") < holdout_start
    features_df, metrics = materialize_with_metrics(
        _build_history_features(
            daily_activity,
            [
                holdout_start - DAYS_PER_WEEK * offset
                for offset in range(training_weeks + 1)
            ],
        ),
        examples=count_if(is_train),
        idle=count_if(is_train & col("was_idle")),
    )

    if 0 < metrics["idle"] < metrics["examples"]:
        train_df = repartition_deterministically(
            features_df.filter(is_train), metrics["examples"], "icao24", "week"
        )
        probability = _fit(train_df)
    else:
        probability = lit((metrics["idle"] + 1) / (metrics["examples"] + 2))
    rounded = F.round(probability, PROBABILITY_DECIMALS)
    return features_df.filter(~is_train).select(
        "icao24", "was_idle", rounded.alias("idle_probability")
    )


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that an idle aircraft scores above an active one, with ties counted as half.

    Probabilities are rounded, so the unpartitioned window processes at most 10,001 rows.
    """
    score_counts = predictions.groupBy("idle_probability").agg(
        count_if("was_idle").alias("idle"), count_if(~col("was_idle")).alias("active")
    )
    active_below = null_to_zero(
        F.sum("active").over(preceding_window(Window.orderBy("idle_probability")))
    )
    concordant_counts = score_counts.withColumn(
        "wins", col("idle") * (active_below + col("active") / 2)
    )
    auc = try_divide(F.sum("wins"), F.sum("idle") * F.sum("active"))
    return concordant_counts.agg(
        F.sum("idle").alias("idle"),
        F.sum("active").alias("active"),
        auc.alias("area_under_curve"),
    )


def _build_history_features(
    daily_activity: DataFrame, week_starts: list[int]
) -> DataFrame:
    """Build point-in-time features per aircraft as of each week's start, with that week's ``was_idle`` label."""
    days_ago = col("week") - col("day")
    flew = col("airborne") > 0
    flew_earlier = flew & (days_ago > 0)
    return (
        daily_activity.withColumn("week", explode(lit(week_starts)))
        .filter(days_ago > -DAYS_PER_WEEK)
        .groupBy("icao24", "week")
        .agg(
            (~bool_or(flew & (days_ago <= 0))).alias("was_idle"),
            F.max(days_ago).alias("days_known"),
            coalesce(F.min(when(flew_earlier, days_ago)), F.max(days_ago)).alias(
                "days_since_flight"
            ),
            count_if(flew_earlier).alias("days_flown"),
            *[
                count_if(flew_earlier & (days_ago <= days)).alias(f"days_flown_{days}")
                for days in (7, 14, 28)
            ],
            null_to_zero(F.sum(when(flew_earlier, col("airborne")))).alias("airborne"),
        )
        .filter(col("days_known") > 0)
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Weights are rounded so that the result does not depend on task completion order.
    """
    features = [
        log1p(name)
        for name in train_df.columns
        if name not in ("icao24", "week", "was_idle")
    ]
    label = col("was_idle").cast("double")
    labelled = train_df.select(
        feature_vector(features).alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled)
    weights = model.coefficients.toArray().round(4).tolist()
    weighted_features = [
        weight * feature for weight, feature in zip(weights, features, strict=True)
    ]
    return 1 / (1 + exp(-sum(weighted_features, lit(round(model.intercept, 4)))))
