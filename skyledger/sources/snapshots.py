"""Raw snapshots: one JSON document per poll, ``{"time": epoch seconds, "states": [vector, ...]}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    size,
    when,
)

from skyledger.functions.columns import null_to_false
from skyledger.sources.files import (
    FileNamePattern,
    find_latest_file,
    read_documents,
    require_files,
)

SNAPSHOT_FILES = FileNamePattern("etats_", ".json")

# A state vector has mixed types, so its elements are read as strings and later cast by position.
STATES_TYPE = "array<array<string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_snapshots(
    spark: SparkSession, landing_path: str, latest_only: bool = False
) -> DataFrame:
    """Read and parse the snapshots in a landing folder, or only the latest file. Fails if there is no snapshot file."""
    if latest_only:
        return parse_snapshots(
            read_documents(
                spark,
                landing_path,
                find_latest_file(spark, landing_path, SNAPSHOT_FILES),
            )
        )
    require_files(spark, landing_path, SNAPSHOT_FILES)
    return parse_snapshots(read_documents(spark, landing_path, SNAPSHOT_FILES))


def parse_snapshots(documents_df: DataFrame) -> DataFrame:
    """Add ``time``, ``states`` and a ``status`` to each document.

    The status is the first match among ``unreadable`` (not one complete JSON object), ``no_time`` (no integer
    time), ``bad_states`` (not an array of arrays), ``empty`` (no vectors) and ``ok``. ``states`` is null unless it
    is an array of arrays in a readable document.
    """
    # The JSON parser ignores trailing content. Wrap the body in an array to detect truncation or trailing data.
    wrapped_json = from_json(
        concat(lit("["), "body", lit(",{}]")),
        "array<struct<time: long>>",
        _STRICT_JSON_OPTIONS,
    )
    content = from_json(
        "body",
        f"states {STATES_TYPE}, _misfit string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misfit"},
    )
    parsed_df = documents_df.withColumns({"enclosed": wrapped_json, "content": content})

    document = get("enclosed", 0)
    states = col("content.states")
    is_readable = null_to_false((size("enclosed") == 2) & document.isNotNull())
    has_malformed_states = col("content._misfit").isNotNull() | null_to_false(
        exists(states, isnull)
    )
    status = (
        when(~is_readable, "unreadable")
        .when(document["time"].isNull(), "no_time")
        .when(has_malformed_states, "bad_states")
        .when(size(states) > 0, "ok")
        .otherwise("empty")
    )
    return parsed_df.select(
        *documents_df.columns,
        status.alias("status"),
        when(is_readable, document["time"]).alias("time"),
        when(is_readable & ~has_malformed_states, states).alias("states"),
    )


def is_valid_snapshot() -> Column:
    """Return a predicate matching valid parsed snapshots, including those with no aircraft."""
    return col("status").isin("ok", "empty")


def vector_count(states_col: str = "states") -> Column:
    return coalesce(array_size(states_col), lit(0)).cast("long")
