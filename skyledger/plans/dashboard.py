"""Dashboard KPIs and chart series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from skyledger.functions.callsigns import airline_name
from skyledger.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    sum_columns,
)
from skyledger.functions.flying import (
    explode_altitude_bands,
    is_airborne,
    utilization_pct,
)
from skyledger.functions.times import SERIES_LABEL_FORMAT, format_utc_timestamp
from skyledger.operators.frames import scalar_aggregate, union_by_name
from skyledger.operators.numbering import number_rows
from skyledger.operators.ranking import get_top_k
from skyledger.plans.reports import (
    summary,
    aggregate_metrics,
    compute_traffic_by_carrier,
    compute_traffic_by_country,
    compute_traffic_by_snapshot,
)

HEADLINE_METRICS = ("aircraft", "observations", "utilization_pct", "snapshots")
POINTS_PER_PAGE = 10_000


def get_top_countries(facts: DataFrame, aircraft: DataFrame, k: int = 8) -> DataFrame:
    """Return the top ``k`` countries by observation count."""
    countries = compute_traffic_by_country(facts, aircraft).select(
        "origin_country", "observations"
    )
    return get_top_k(countries, k, tie_break="origin_country")


def with_airline_names(carriers: DataFrame) -> DataFrame:
    return carriers.withColumn("name", airline_name("prefix"))


def get_top_carriers(facts: DataFrame, aircraft: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` domestic carrier prefixes by observation count, with their airline names."""
    carriers = with_airline_names(compute_traffic_by_carrier(facts, aircraft))
    return get_top_k(
        carriers.select("prefix", "name", "observations"), k, tie_break="prefix"
    )


def compute_overall_utilization(per_snapshot: DataFrame) -> DataFrame:
    """Aggregate totals across all snapshots. Utilization is a ratio of sums, not a mean of per-snapshot rates."""
    totals = per_snapshot.agg(
        count("*").alias("snapshots"), *sum_columns("observations", "airborne")
    )
    return totals.select("*", utilization_pct())


def get_airborne_altitudes(facts: DataFrame) -> DataFrame:
    """Return the airborne observations with a non-null altitude."""
    return facts.filter(is_airborne() & all_not_null("altitude"))


def altitude_histogram(facts: DataFrame) -> DataFrame:
    """Count airborne observations per altitude band, in band order. Empty bands have a count of 0."""
    counts = aggregate_metrics(facts, ["band_order"], "observations")
    bands = facts.sparkSession.range(1, numPartitions=1).select(
        explode_altitude_bands()
    )
    return (
        bands.join(counts, "band_order", "left")
        .fillna(0, "observations")
        .orderBy("band_order")
    )


def build_dashboard_points(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Build all dashboard data points as ``series``, ``ordinal``, ``label`` and ``value``, in two fact table scans."""
    fact_summary = summary(facts)
    per_snapshot = number_rows(
        compute_traffic_by_snapshot(facts).drop("avg_speed"), "ordinal", ["snapshot_ts"]
    ).rows
    totals = compute_overall_utilization(per_snapshot).withColumn(
        "aircraft", scalar_aggregate(aircraft, count("*"))
    )
    kpi_points = [
        _point_struct("kpi", lit(n), lit(name), name)
        for n, name in enumerate(HEADLINE_METRICS, start=1)
    ]
    labelled = per_snapshot.withColumn(
        "label", format_utc_timestamp("snapshot_ts", SERIES_LABEL_FORMAT)
    )
    sources = [
        (totals, kpi_points),
        (
            labelled,
            [
                _point_struct(status, "ordinal", "label", status)
                for status in ("airborne", "grounded")
            ],
        ),
        (
            get_top_countries(fact_summary, aircraft),
            [_point_struct("countries", "ordinal", "origin_country", "observations")],
        ),
        (
            get_top_carriers(fact_summary, aircraft),
            [_point_struct("carriers", "ordinal", "name", "observations")],
        ),
        (
            altitude_histogram(fact_summary),
            [_point_struct("altitudes", "band_order", "band", "observations")],
        ),
    ]
    return union_by_name(df.select(inline(array(*points))) for df, points in sources)


def paginate_series(
    points: DataFrame, points_per_page: int = POINTS_PER_PAGE
) -> DataFrame:
    """Collect each series into the parallel ``labels`` and ``values`` arrays that charts expect.

    Time series grow with the history, so each series is paginated. ``first_ordinal`` marks the start of each page.
    """
    page_index = floor((col("ordinal") - 1) / points_per_page)
    sorted_points = sort_array(collect_list(struct("ordinal", "label", "value")))
    pages = points.groupBy("series", page_index).agg(
        F.min("ordinal").alias("first_ordinal"), sorted_points.alias("points")
    )
    array_cols = [
        col("points.label").alias("labels"),
        col("points.value").alias("values"),
    ]
    return pages.select("series", "first_ordinal", *array_cols)


def explode_series_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per data point. This is the inverse of :func:`paginate_series`."""
    points = pages.select(
        "series", "first_ordinal", posexplode(arrays_zip("labels", "values"))
    )
    return points.select(
        "series",
        (col("first_ordinal") + col("pos")).alias("ordinal"),
        col("col.labels").alias("label"),
        col("col.values").alias("value"),
    )


def _point_struct(
    series: str, ordinal: ColumnOrName, label: ColumnOrName, value: ColumnOrName
) -> Column:
    return struct(
        lit(series).alias("series"),
        as_column(ordinal).cast("long").alias("ordinal"),
        as_column(label).alias("label"),
        as_column(value).cast("double").alias("value"),
    )
