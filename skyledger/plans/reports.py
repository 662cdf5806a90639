"""The five standard fleet reports.

The aircraft, country and carrier reports only use additive metrics from :func:`aggregate_metrics`. They therefore
accept either raw facts or a pre-aggregated :func:`summary`, which lets several reports share one scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from skyledger.functions.callsigns import callsign_prefix
from skyledger.functions.columns import ColumnOrName, all_not_null, sum_columns
from skyledger.functions.flying import (
    HOME_COUNTRY,
    band_order,
    count_airborne,
    count_grounded,
    count_observations,
    indicator,
    is_airborne,
    is_grounded,
    utilization_pct,
)
from skyledger.functions.rounding import mean_of_sums, mean_parts, rounded_mean
from skyledger.operators.frames import scalar_aggregate
from skyledger.operators.ranking import filter_by_min_size, ranking_order, get_top_k
from skyledger.plans.star import aggregate_aircraft_activity
from skyledger.scratch import materialize

_ALTITUDE_METRICS = (
    "altitude_billions",
    "altitude_units",
    "altitude_millionths",
    "altitudes",
)
_PER_FACT_EXPRESSIONS = {
    "prefix": callsign_prefix,
    "band_order": lambda: when(is_airborne(), band_order("altitude")),
    "observations": lambda: lit(1),
    "airborne": lambda: indicator(is_airborne()),
    "grounded": lambda: indicator(is_grounded()),
}


def aggregate_metrics(
    facts: DataFrame, group_cols: list[str], *metrics: str
) -> DataFrame:
    """Sum ``metrics`` by ``group_cols``, from either raw facts or a pre-aggregated summary."""
    if "observations" not in facts.columns:
        facts = facts.withColumns(
            {
                name: _PER_FACT_EXPRESSIONS[name]()
                for name in (*group_cols, *metrics)
                if name in _PER_FACT_EXPRESSIONS
            }
        )
        if set(metrics) & set(_ALTITUDE_METRICS):
            facts = facts.withColumns(
                dict(zip(_ALTITUDE_METRICS, mean_parts("altitude")))
            )
    return facts.groupBy(group_cols).agg(*sum_columns(*metrics))


def summary(facts: DataFrame, *metrics: str) -> DataFrame:
    """Materialize :func:`aggregate_metrics` at the finest report grain: aircraft, callsign prefix and altitude band."""
    return materialize(
        aggregate_metrics(
            facts,
            ["aircraft_key", "prefix", "band_order"],
            "observations",
            "airborne",
            *metrics
        )
    )


def global_volume(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return a single row with the aircraft, observation and snapshot counts."""
    totals = facts.agg(
        count_observations(), count_distinct("snapshot_ts").alias("snapshots")
    )
    return totals.select(
        scalar_aggregate(aircraft, count("*")).alias("aircraft"),
        "observations",
        "snapshots",
    )


def get_most_observed_aircraft(
    facts: DataFrame, aircraft: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` aircraft by observation count, with their grounded count and mean altitude."""
    per_aircraft = aggregate_metrics(
        facts, ["aircraft_key"], "observations", "grounded", *_ALTITUDE_METRICS
    )
    per_aircraft = per_aircraft.withColumn(
        "avg_altitude", mean_of_sums(*_ALTITUDE_METRICS)
    ).drop(*_ALTITUDE_METRICS)
    return get_top_k(
        aircraft.join(per_aircraft, "aircraft_key").drop("aircraft_key"),
        k,
        tie_break="icao24",
    )


def compute_traffic_by_country(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Count ``aircraft``, ``observations`` and ``airborne`` by the aircraft dimension's country, including null."""
    per_aircraft = aggregate_metrics(
        facts, ["aircraft_key"], "observations", "airborne"
    )
    by_country = per_aircraft.join(aircraft, "aircraft_key").groupBy("origin_country")
    return by_country.agg(
        count("*").alias("aircraft"), *sum_columns("observations", "airborne")
    )


def utilization_by_country(
    facts: DataFrame,
    aircraft: DataFrame,
    min_observations: int = 5,
    count_aircraft: bool = False,
) -> DataFrame:
    """Return the airborne percentage of each country with at least ``min_observations``, busiest country first."""
    countries = filter_by_min_size(
        compute_traffic_by_country(facts, aircraft), min_observations
    )
    report = countries if count_aircraft else countries.drop("aircraft")
    return report.select("*", utilization_pct()).orderBy(
        *ranking_order("observations", "origin_country")
    )


def compute_traffic_by_snapshot(facts: DataFrame) -> DataFrame:
    """Compute the total, airborne and grounded observation counts and the mean ground speed per snapshot."""
    return facts.groupBy("snapshot_ts").agg(
        count_observations(),
        count_airborne(),
        count_grounded(),
        rounded_mean("ground_speed").alias("avg_speed"),
    )


def snapshot_evolution(facts: DataFrame) -> DataFrame:
    """Return :func:`compute_traffic_by_snapshot` ordered by snapshot time."""
    return compute_traffic_by_snapshot(facts).orderBy("snapshot_ts")


def filter_domestic_callsigns(
    df: DataFrame, callsign_col: str = "callsign", country: str = HOME_COUNTRY
) -> DataFrame:
    """Keep the rows for aircraft from ``country`` that have a non-null callsign."""
    return df.filter((col("origin_country") == country) & all_not_null(callsign_col))


def aggregate_carrier_aircraft(
    facts: DataFrame,
    aircraft: DataFrame,
    *group_cols: ColumnOrName,
    country: str = HOME_COUNTRY
) -> DataFrame:
    """Aggregate the activity of the country's aircraft by aircraft, callsign ``prefix`` and ``group_cols``."""
    per_prefix = aggregate_aircraft_activity(
        facts, callsign_prefix().alias("prefix"), *group_cols
    )
    return filter_domestic_callsigns(
        per_prefix.join(aircraft, "aircraft_key"), "prefix", country
    )


def compute_traffic_by_carrier(
    facts: DataFrame, aircraft: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Count ``observations`` and distinct ``aircraft`` for each callsign prefix used by the country's aircraft."""
    per_aircraft_prefix = aggregate_metrics(
        facts, ["aircraft_key", "prefix"], "observations"
    )
    by_prefix = filter_domestic_callsigns(
        per_aircraft_prefix.join(aircraft, "aircraft_key"), "prefix", country
    ).groupBy("prefix")
    return by_prefix.agg(*sum_columns("observations"), count("*").alias("aircraft"))


def get_busiest_carriers(
    facts: DataFrame,
    aircraft: DataFrame,
    k: int = 15,
    min_observations: int = 2,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return the ``k`` busiest callsign prefixes among those with at least ``min_observations``."""
    return get_top_k(
        filter_by_min_size(
            compute_traffic_by_carrier(facts, aircraft, country), min_observations
        ),
        k,
        tie_break="prefix",
    )


def build_standard_reports(
    facts: DataFrame, aircraft: DataFrame
) -> dict[str, DataFrame]:
    """Build all five reports, keyed by name, from two scans of the facts: one by snapshot and one by aircraft."""
    per_snapshot = materialize(compute_traffic_by_snapshot(facts))
    aircraft_summary = summary(facts, "grounded", *_ALTITUDE_METRICS)
    totals = per_snapshot.agg(
        *sum_columns("observations"), count("snapshot_ts").alias("snapshots")
    )
    return {
        "global_volume": totals.select(
            scalar_aggregate(aircraft, count("*")).alias("aircraft"), "*"
        ),
        "most_observed_aircraft": get_most_observed_aircraft(
            aircraft_summary, aircraft
        ),
        "utilization_by_country": utilization_by_country(aircraft_summary, aircraft),
        "snapshot_evolution": per_snapshot.orderBy("snapshot_ts"),
        "carrier_activity": get_busiest_carriers(aircraft_summary, aircraft),
    }
