"""One-week forecast of hourly airborne traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from skyledger.functions.columns import null_to_zero
from skyledger.functions.flying import is_airborne
from skyledger.functions.times import HOUR, local_hour, local_weekday, period_start
from skyledger.models.training import day_number, final_week_start
from skyledger.scratch import materialize

HALF_LIFE_DAYS = 56

# Prior strength, in hours of history, that shrinks each seasonal estimate towards the coarser one.
_PRIOR_HOURS = 2.0


def hourly_traffic(facts: DataFrame) -> DataFrame:
    """Return the snapshot count and mean distinct airborne aircraft per snapshot for each UTC hour with data."""
    airborne_key = when(is_airborne(), col("aircraft_key"))
    snapshot_traffic = facts.groupBy("snapshot_ts").agg(
        count_distinct(airborne_key).alias("traffic")
    )
    by_hour = snapshot_traffic.groupBy(
        period_start("snapshot_ts", HOUR).alias("hour_start")
    )
    return by_hour.agg(count("*").alias("snapshots"), avg("traffic").alias("actual"))


def forecast_traffic(facts: DataFrame) -> DataFrame:
    """Return an hourly ``forecast`` for the final week from earlier hours, with their unweighted mean as ``baseline``.

    Seasonality is multiplicative and uses local time: the overall level is scaled by hour-of-day, day-of-week and
    hour-of-week factors, in that order. Recent weeks are weighted more heavily, and factors with little history are
    shrunk towards 1. Hours without snapshots are treated as missing, not zero.
    """
    hourly = materialize(hourly_traffic(facts)).withColumn(
        "snapshot_ts", col("hour_start")
    )
    age_days = final_week_start(hourly) - day_number()
    weight = when(age_days > 0, F.pow(0.5, age_days / HALF_LIFE_DAYS) + 1e-6)
    time_features = {
        "hour": local_hour("hour_start"),
        "weekday": local_weekday("hour_start"),
    }
    hourly = hourly.withColumns({"weight": weight, **time_features})
    level, baseline = (
        hourly.filter(age_days > 0)
        .agg(_weighted_sum("actual") / F.sum("weight"), avg("actual"))
        .first()
    )

    hourly = hourly.withColumn("forecast", lit(level).cast("double"))
    prior = _PRIOR_HOURS * (level or 1.0)
    for season_keys in (["hour"], ["weekday"], ["weekday", "hour"]):
        factor = (null_to_zero(_weighted_sum("actual")) + prior) / (
            null_to_zero(_weighted_sum("forecast")) + prior
        )
        factors = materialize(hourly.groupBy(*season_keys).agg(factor.alias("factor")))
        hourly = (
            hourly.join(factors, season_keys)
            .withColumn("forecast", col("forecast") * col("factor"))
            .drop("factor")
        )
    return hourly.filter(age_days <= 0).select(
        "hour_start",
        "snapshots",
        "actual",
        F.round("forecast", 6).alias("forecast"),
        lit(baseline).cast("double").alias("baseline"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the constant baseline."""
    errors = [
        avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(count("*").alias("hours"), *errors)


def _weighted_sum(col_name: str) -> Column:
    """Return the weighted sum over the training period. Final-week hours have a null weight and are excluded."""
    return F.sum(col("weight") * col(col_name))
