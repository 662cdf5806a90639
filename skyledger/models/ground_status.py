"""Grounded/airborne classification, used to impute the missing flags that bias all utilization metrics downward."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, isnull, log2, signum, when

from skyledger.functions.columns import all_not_null, null_to_zero
from skyledger.functions.flying import count_grounded, count_observations
from skyledger.models.training import day_number, final_week_start
from skyledger.operators.peers import PEER_GROUP, PeerGroups

_READING_PEER_GROUPS = PeerGroups(
    [["speed_band", "altitude_band"], ["altitude_band"], ["speed_band"]],
    minimum_size=10,
)

# Fallback when training data is insufficient: an aircraft below both thresholds is probably on the ground.
TAXI_SPEED = 30.0
FIELD_ALTITUDE = 150.0


def infer_ground_status(facts: DataFrame) -> DataFrame:
    """Estimate the on-ground probability for facts in the final week and all facts with a null ``on_ground`` flag.

    The estimate is the smoothed grounded rate of earlier facts in the same speed and altitude bands, with nulls in a
    separate band. Training is a single aggregation into a few hundred counts, so it is exact and deterministic.
    """
    in_final_week = day_number() >= final_week_start(facts)
    banded = facts.withColumns(
        {
            "speed_band": _log_scale_band("ground_speed"),
            "altitude_band": _log_scale_band("altitude"),
        }
    )
    train_df = banded.filter(~in_final_week & all_not_null("on_ground"))
    counts = train_df.groupBy("speed_band", "altitude_band").agg(
        count_observations(), count_grounded()
    )
    smoothed_rate = (F.sum("grounded") + 0.5) / (F.sum("observations") + 1)
    by_peer_group = _READING_PEER_GROUPS.memberships(counts).groupBy(*PEER_GROUP)
    grounded_rates = by_peer_group.agg(
        F.sum("observations").alias("size"), smoothed_rate.alias("share")
    )
    is_slow_and_low = (null_to_zero("ground_speed") < TAXI_SPEED) & (
        null_to_zero("altitude") < FIELD_ALTITUDE
    )
    probability = coalesce("share", when(is_slow_and_low, 0.9).otherwise(0.1))
    return _READING_PEER_GROUPS.attach(
        banded.filter(in_final_week | isnull("on_ground")), grounded_rates
    ).select(
        "observation_key",
        "on_ground",
        probability.alias("ground_probability"),
        (probability >= 0.5).alias("predicted_ground"),
    )


def hit_rates(predictions: DataFrame) -> DataFrame:
    """Compute per-class recall over the labelled facts in the final week."""
    correct = (col("predicted_ground") == col("on_ground")).cast("int")
    by_class = predictions.filter(all_not_null("on_ground")).groupBy("on_ground")
    return by_class.agg(count_observations(), avg(correct).alias("hit_rate"))


def _log_scale_band(col_name: str) -> Column:
    """Bin values on a log scale with two bands per doubling: narrow at taxi values and wide at cruise values."""
    return signum(col_name) * floor(2 * log2(1 + F.abs(col_name)))
