"""Explicit schemas for the feed and the warehouse. Types are never inferred: ICAO addresses can look like numbers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of a raw state vector, in positional order. ``sensors`` is a list, stored as a JSON string.
VECTOR_SCHEMA = schema(
    icao24=TEXT,
    callsign=TEXT,
    origin_country=TEXT,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    ground_speed=DOUBLE,
    heading=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=TEXT,
    geo_altitude=DOUBLE,
    squawk=TEXT,
    spi=BOOLEAN,
    position_source=INT,
)
UNUSED_VECTOR_FIELDS = ("sensors", "squawk", "spi")

STATE_SCHEMA = schema(
    StructType(
        [field for field in VECTOR_SCHEMA if field.name not in UNUSED_VECTOR_FIELDS]
    ),
    snapshot_ts=TIMESTAMP,
)

# Row-level lineage. Sorting by these two columns gives arrival order.
LINEAGE_SCHEMA = schema(source_file=TEXT, line_no=LONG)
ARRIVAL_ORDER = LINEAGE_SCHEMA.names

STAGED_STATE_SCHEMA = schema(STATE_SCHEMA, LINEAGE_SCHEMA)
DOCUMENT_SCHEMA = schema(file_name=TEXT, body=TEXT)
REGISTRY_LINE_SCHEMA = schema(extract_date=DATE, line_no=LONG, raw_line=BinaryType())
IDENTIFIER_PAIR_SCHEMA = schema(pair_id=LONG, icao24=TEXT, mark=TEXT)

AIRCRAFT_SCHEMA = schema(aircraft_key=LONG, icao24=TEXT, origin_country=TEXT)
READINGS_SCHEMA = schema(
    callsign=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=DOUBLE,
    ground_speed=DOUBLE,
    on_ground=BOOLEAN,
)
FACT_SCHEMA = schema(
    schema(observation_key=LONG, aircraft_key=LONG, snapshot_ts=TIMESTAMP),
    READINGS_SCHEMA,
)
REGISTRY_SCHEMA = schema(
    icao24=TEXT, mark=TEXT, manufacturer=TEXT, model=TEXT, category=TEXT
)

# Maximum string lengths, in characters, that the warehouse accepts.
STATE_TEXT_LIMITS = {"icao24": 10, "callsign": 20, "origin_country": 100}
REGISTRY_TEXT_LIMITS = {"mark": 10, "manufacturer": 60, "model": 80, "category": 60}
