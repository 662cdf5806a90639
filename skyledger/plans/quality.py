"""Data quality reports for the feed: profiles, malformed and late files, stale positions and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnull,
    length,
    lit,
    nullif,
    row_number,
    size,
    struct,
    timestamp_micros,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField

from skyledger.functions.columns import all_not_null
from skyledger.functions.flying import (
    count_airborne,
    count_grounded,
    count_observations,
)
from skyledger.functions.times import (
    first_and_last_seen,
    period_number,
    seconds_between,
    snapshot_date,
)
from skyledger.operators.dedup import deduplicate_by_origin
from skyledger.operators.frames import create_local_dataframe
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.numbering import with_preceding_max
from skyledger.operators.ranking import ranking_order
from skyledger.operators.timeline import TimeSlicer
from skyledger.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    STATE_SCHEMA,
    TEXT,
    VECTOR_SCHEMA,
    schema,
)
from skyledger.scratch import materialize
from skyledger.sources.snapshots import SNAPSHOT_FILES, parse_snapshots, vector_count


def profile_batches(staged: DataFrame) -> DataFrame:
    """Count each file's rows, distinct aircraft, and grounded, airborne and unknown-status rows."""
    return (
        deduplicate_by_origin(staged, "icao24", "snapshot_ts", "on_ground")
        .groupBy("source_file")
        .agg(
            F.max("snapshot_ts").alias("snapshot_ts"),
            count("*").alias("row_count"),
            lit(len(STATE_SCHEMA)).alias("column_count"),
            count_distinct("icao24").alias("aircraft"),
            count_grounded(),
            count_airborne(),
            count_if(isnull("on_ground")).alias("no_status"),
        )
    )


def count_batch_countries(staged: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by observation count in each file."""
    deduplicated = deduplicate_by_origin(
        staged.filter(all_not_null("origin_country")), "origin_country"
    )
    counts = deduplicated.groupBy("source_file", "origin_country").agg(
        count_observations()
    )
    rank_window = Window.partitionBy("source_file").orderBy(
        *ranking_order("observations", "origin_country")
    )
    ordinal = row_number().over(rank_window).alias("ordinal")
    ranked = counts.select("source_file", ordinal, "origin_country", "observations")
    return ranked.filter(col("ordinal") <= k)


def audit_landing_files(documents: DataFrame) -> DataFrame:
    """Report each landing file's status and, for valid files, malformed vector counts and any file they duplicate."""
    status = when(SNAPSHOT_FILES.match(), col("status")).otherwise("stray")
    metrics = {
        "time": col("time"),
        "vectors": vector_count(),
        "short_vectors": size(
            F.filter("states", lambda vector: size(vector) < len(VECTOR_SCHEMA))
        ),
        "long_vectors": size(
            F.filter("states", lambda vector: size(vector) > len(VECTOR_SCHEMA))
        ),
        "no_address": size(F.filter("states", lambda vector: isnull(get(vector, 0)))),
    }
    metric_cols = [
        when(status == "ok", metric).cast("long").alias(name)
        for name, metric in metrics.items()
    ]
    files = materialize(
        parse_snapshots(documents).select(
            "file_name", status.alias("status"), *metric_cols
        )
    )
    grouped_by_time = files.filter(all_not_null("time")).groupBy("time")
    per_snapshot = grouped_by_time.agg(
        F.min("file_name").alias("original"), count("*").alias("files")
    )
    with_original = lookup_join(
        files,
        materialize_with_size(per_snapshot.filter(col("files") > 1).drop("files")),
        ["time"],
        "left",
    )
    return with_original.withColumn("replay_of", nullif("original", "file_name")).drop(
        "time", "original"
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of every state column in one scan.

    For text columns, min and max are string lengths.
    """
    value_cols = ("text", "whole", "real")
    unpivoted = staged.select(
        inline(
            array(
                *[
                    _to_typed_value(index, field)
                    for index, field in enumerate(STATE_SCHEMA)
                ]
            )
        )
    )
    value_counts = unpivoted.groupBy("place", *value_cols).count()
    numeric_value = coalesce(length("text"), "whole", "real").cast("double")
    stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(numeric_value.isNull(), col("count"))).alias("null_count"),
        count(numeric_value).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    columns = create_local_dataframe(
        staged.sparkSession,
        enumerate(STATE_SCHEMA.names),
        schema(place=LONG, column_name=TEXT),
    )
    return (
        columns.join(stats, "place", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("place")
    )


def _to_typed_value(column_index: int, field: StructField) -> Column:
    """Build a struct with the column index and the value in whichever of three typed fields stores it losslessly."""
    value = unix_seconds(field.name) if field.dataType == TIMESTAMP else col(field.name)
    target_type = field.dataType if field.dataType in (TEXT, DOUBLE) else LONG
    field_types = {"text": TEXT, "whole": LONG, "real": DOUBLE}
    typed_cols = [
        (value if data_type == target_type else lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    ]
    return struct(lit(column_index).alias("place"), *typed_cols)


def find_country_conflicts(staged: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Find countries reported by known aircraft that differ from the country recorded at first load."""
    reported = (
        deduplicate_by_origin(
            staged.filter(all_not_null("icao24", "origin_country")),
            "icao24",
            "origin_country",
            "snapshot_ts",
        )
        .groupBy("icao24", col("origin_country").alias("reported_country"))
        .agg(count("*").alias("reports"), *first_and_last_seen())
        .withColumn("all_reports", F.sum("reports").over(Window.partitionBy("icao24")))
    )
    return (
        reported.join(
            aircraft.withColumnRenamed("origin_country", "recorded_country"), "icao24"
        )
        .filter(~col("reported_country").eqNullSafe(col("recorded_country")))
        .select(
            "icao24",
            "reported_country",
            "recorded_country",
            "reports",
            "all_reports",
            "first_seen",
            "last_seen",
        )
    )


def find_late_arrivals(staged: DataFrame) -> DataFrame:
    """Find files that arrived after a newer snapshot, with their lateness in seconds."""
    files = (
        staged.filter(all_not_null("snapshot_ts"))
        .groupBy("source_file")
        .agg(
            F.max("snapshot_ts").alias("snapshot_ts"),
            count_distinct("line_no").alias("row_count"),
        )
    )
    return (
        with_preceding_max(
            files, "source_file", unix_micros("snapshot_ts"), "newest_before"
        )
        .withColumn("newest_before", timestamp_micros("newest_before"))
        .withColumn("late_seconds", seconds_between("snapshot_ts", "newest_before"))
        .filter(col("late_seconds") > 0)
        .select(
            "source_file", "snapshot_ts", "newest_before", "late_seconds", "row_count"
        )
    )


def compute_signal_freshness(
    staged: DataFrame, stale_after_seconds: int = 15
) -> DataFrame:
    """Summarize position age at snapshot time, in seconds, by day and position source."""
    age = try_subtract(unix_seconds("snapshot_ts"), "time_position")
    return (
        deduplicate_by_origin(
            staged.filter(all_not_null("snapshot_ts")),
            snapshot_date(),
            "position_source",
            age.alias("age"),
        )
        .groupBy("snapshot_date", "position_source")
        .agg(
            count("*").alias("states"),
            count_if(isnull("age")).alias("no_position_time"),
            count_if(col("age") > stale_after_seconds).alias("stale"),
            count_if(col("age") < 0).alias("future"),
            avg("age").alias("mean_age"),
            F.max("age").alias("max_age"),
        )
    )


def find_collection_gaps(facts: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Find outages between snapshots and count the aircraft seen just before, just after, and at both times."""
    # A gap over the threshold cannot fit inside one time bucket, so only each bucket's first and last snapshot matter.
    time_buckets = facts.groupBy(period_number("snapshot_ts", threshold_seconds)).agg(
        F.min("snapshot_ts").alias("snapshot_ts"),
        F.max("snapshot_ts").alias("last_poll"),
        lit(0).alias("feed"),
    )
    slicer = TimeSlicer("feed")
    is_gap = seconds_between("previous.last_poll", "snapshot_ts") > threshold_seconds
    gaps = slicer.steps_where(
        slicer.lay_out(time_buckets), ["last_poll"], is_gap
    ).select(
        col("previous.last_poll").alias("gap_start"),
        col("snapshot_ts").alias("gap_end"),
    )
    gap_boundaries = materialize(
        gaps.withColumn("snapshot_ts", explode(array("gap_start", "gap_end")))
    )
    presence = (
        lookup_join(
            facts.select("snapshot_ts", "aircraft_key"), gap_boundaries, ["snapshot_ts"]
        )
        .groupBy("gap_start", "gap_end", "aircraft_key")
        .agg(
            bool_or(col("snapshot_ts") == col("gap_start")).alias("before"),
            bool_or(col("snapshot_ts") == col("gap_end")).alias("after"),
        )
    )
    return presence.groupBy("gap_start", "gap_end").agg(
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        count_if("before").alias("aircraft_before"),
        count_if("after").alias("aircraft_after"),
        count_if(col("before") & col("after")).alias("aircraft_both"),
    )
