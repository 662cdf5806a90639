"""Imputation of missing barometric altitude from geometric altitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rint

from skyledger.functions.columns import all_not_null, null_to_zero
from skyledger.functions.flying import is_airborne
from skyledger.functions.times import snapshot_date
from skyledger.operators.dedup import deduplicate_by_origin
from skyledger.operators.peers import PEER_GROUP, PeerGroups
from skyledger.operators.ranking import compute_exact_percentiles
from skyledger.schemas import ARRIVAL_ORDER
from skyledger.scratch import materialize

HOLD_OUT_EVERY = 5
LAYER_M = 1000

_ALTITUDE_PEER_GROUPS = PeerGroups(
    [["snapshot_date", "layer"], ["layer"]], minimum_size=15
)


def fill_missing_altitude(staged: DataFrame) -> DataFrame:
    """Return ``predicted_altitude`` for airborne states that lack a barometric altitude or are held out.

    The offset between the two altitudes depends on height and the day's weather, so the prediction adds the median
    offset for the same layer and date, falling back to that layer across all dates. Medians are robust to outliers.
    """
    airborne = staged.filter(is_airborne() & all_not_null("geo_altitude"))
    layer = floor(col("geo_altitude") / LAYER_M).alias("layer")
    states = materialize(
        deduplicate_by_origin(
            airborne, snapshot_date(), "baro_altitude", "geo_altitude"
        )
    ).select("*", layer)
    is_training = all_not_null("baro_altitude") & (col("line_no") % HOLD_OUT_EVERY != 0)
    training = states.filter(is_training).withColumn(
        "difference", rint(col("baro_altitude") - col("geo_altitude"))
    )
    medians = compute_exact_percentiles(
        _ALTITUDE_PEER_GROUPS.memberships(training),
        PEER_GROUP,
        "difference",
        {"correction": 50},
    )
    predicted = col("geo_altitude") + null_to_zero("correction")
    return _ALTITUDE_PEER_GROUPS.attach(states.filter(~is_training), medians).select(
        *ARRIVAL_ORDER,
        "baro_altitude",
        predicted.alias("predicted_altitude"),
        "geo_altitude"
    )


def held_out_errors(predictions: DataFrame) -> DataFrame:
    """Return the held-out median absolute error, in whole metres, of the model and the ``geo_altitude`` baseline."""
    estimates = predictions.unpivot(
        ["baro_altitude"], ["predicted_altitude", "geo_altitude"], "estimate", "metres"
    )
    errors = estimates.withColumn(
        "error", rint(F.abs(col("metres") - col("baro_altitude")))
    )
    medians = compute_exact_percentiles(
        errors, ["estimate"], "error", {"median_error_m": 50}
    )
    return medians.withColumnRenamed("size", "held_out")
