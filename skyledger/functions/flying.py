"""Flight status, utilization and altitude bands.

``on_ground`` is a nullable boolean. A null flag is neither airborne nor grounded, but still counts as an observation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column, null_to_false
from skyledger.functions.rounding import percent

HOME_COUNTRY = "Canada"

# Plausible limits for civil aircraft: ground speed in metres per second, altitude in metres.
MAX_PLAUSIBLE_SPEED = 400.0
PLAUSIBLE_ALTITUDES = (-500.0, 16000.0)

# Altitude band edges (in metres) and labels. Lower edges are exclusive and upper edges inclusive.
BAND_EDGES = (0, 1000, 3000, 6000, 9000, 12000, 20000)
BAND_LABELS = ("0-1k", "1-3k", "3-6k", "6-9k", "9-12k", "12k+")


def is_airborne(on_ground: ColumnOrName = "on_ground") -> Column:
    return ~as_column(on_ground)


def is_grounded(on_ground: ColumnOrName = "on_ground") -> Column:
    return as_column(on_ground)


def plausible_speed() -> Column:
    """Return ``ground_speed``, or null if it is outside the plausible range."""
    return when(
        col("ground_speed").between(0, MAX_PLAUSIBLE_SPEED), col("ground_speed")
    )


def plausible_altitude() -> Column:
    """Return ``altitude``, or null if it is outside the plausible range."""
    return when(col("altitude").between(*PLAUSIBLE_ALTITUDES), col("altitude"))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return null_to_false(condition).cast("int")


def flight_status() -> Column:
    return (
        when(is_airborne(), "airborne")
        .when(is_grounded(), "grounded")
        .otherwise("unknown")
    )


def count_observations() -> Column:
    return count("*").alias("observations")


def count_airborne() -> Column:
    return count_if(is_airborne()).alias("airborne")


def count_grounded() -> Column:
    return count_if(is_grounded()).alias("grounded")


def utilization_pct() -> Column:
    """Return ``airborne`` as a percentage of ``observations``. The result is not time-weighted."""
    return percent("airborne", "observations").alias("utilization_pct")


def band_order(altitude: ColumnOrName) -> Column:
    """Return the 1-based index of the altitude band, or null if the altitude is outside all bands."""
    altitude = as_column(altitude)
    order = when(altitude <= BAND_EDGES[0], None)
    for index, upper_edge in enumerate(BAND_EDGES[1:], start=1):
        order = order.when(altitude <= upper_edge, index)
    return order


def altitude_band(altitude: ColumnOrName) -> Column:
    """Return the altitude band label, or null if the altitude is outside all bands."""
    return try_element_at(lit(list(BAND_LABELS)), band_order(altitude))


def explode_altitude_bands() -> Column:
    """Return a generator expression that emits one (``band_order``, ``band``) row per band."""
    bands = enumerate(BAND_LABELS, start=1)
    return inline(
        array(
            *[
                struct(lit(n).alias("band_order"), lit(label).alias("band"))
                for n, label in bands
            ]
        )
    )
