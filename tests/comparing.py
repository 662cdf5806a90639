"""Helpers for comparing Spark and DuckDB results over the same tables."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.building import TABLE_SCHEMAS


def open_tables(data_dir: str):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET timezone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return open_tables(data_dir).sql(sql).fetchall()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns first, so rounding errors do not affect the order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    normalized_columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is None, round(row[i], 6) if isinstance(row[i], float) else row[i])
            for i in sort_indices
        ]

    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns)), key=sort_key
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(actual_df.toArrow(), pa.table(open_tables(data_dir).sql(sql)))


def _normalize_type(arrow_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
