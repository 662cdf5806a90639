"""Builders for small test inputs. All aircraft, flights and files are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

# 2025-11-01 00:00:00 UTC, the day before daylight saving time ends in the monitored area.
MIDNIGHT_EPOCH_SECONDS = 1761955200
SECONDS_PER_DAY = 86400

TABLE_SCHEMAS = {
    "raw_snapshots": schemas.DOCUMENT_SCHEMA,
    "state_exports": schemas.DOCUMENT_SCHEMA,
    "staged_states": schemas.STAGED_STATE_SCHEMA,
    "dim_aircraft": schemas.AIRCRAFT_SCHEMA,
    "fact_observation": schemas.FACT_SCHEMA,
    "dim_registry": schemas.REGISTRY_SCHEMA,
    "registry_lines": schemas.REGISTRY_LINE_SCHEMA,
    "identifier_pairs": schemas.IDENTIFIER_PAIR_SCHEMA,
}


def timestamp_at(offset_seconds: int) -> datetime:
    """Return the UTC timestamp ``offset_seconds`` after ``MIDNIGHT_EPOCH_SECONDS``."""
    return datetime.fromtimestamp(MIDNIGHT_EPOCH_SECONDS + offset_seconds, UTC)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [
        tuple(record.values())
        for record in collect_records(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def state(
    icao24: str | None,
    offset_seconds: int | None,
    source_file: str = "a",
    line_no: int = 1,
    **fields,
) -> dict:
    snapshot_ts = None if offset_seconds is None else timestamp_at(offset_seconds)
    return {
        "icao24": icao24,
        "snapshot_ts": snapshot_ts,
        "source_file": source_file,
        "line_no": line_no,
        **fields,
    }


def make_fact(
    aircraft_key: int, offset_seconds: int, on_ground: bool | None = False, **fields
) -> dict:
    return {
        "aircraft_key": aircraft_key,
        "snapshot_ts": timestamp_at(offset_seconds),
        "on_ground": on_ground,
        **fields,
    }


def with_observation_keys(facts: Iterable[dict]) -> list[dict]:
    """Assign sequential observation keys to the facts in input order."""
    return [{"observation_key": key, **row} for key, row in enumerate(facts, start=1)]


def make_state_vector(icao24: str | None, **fields) -> list:
    return [
        {"icao24": icao24, **fields}.get(name) for name in schemas.VECTOR_SCHEMA.names
    ]


def make_snapshot_json(offset_seconds: int, *vectors: list) -> str:
    return json.dumps(
        {"time": MIDNIGHT_EPOCH_SECONDS + offset_seconds, "states": list(vectors)}
    )


def make_export_line(icao24: str, offset_seconds: int, **fields) -> str:
    record = {"icao24": icao24, "snapshot_ts": timestamp_at(offset_seconds), **fields}
    return ",".join(str(record.get(name, "")) for name in schemas.STATE_SCHEMA.names)


def make_export_csv(*lines: str, ending: str = "\n") -> str:
    return "".join(
        line + ending for line in (",".join(schemas.STATE_SCHEMA.names), *lines)
    )
