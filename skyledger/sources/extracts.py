"""Extracts of the civil aircraft registry: headerless Latin-1 CSV."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, from_csv, lit

from skyledger.sources.exports import QUOTE_OPTIONS
from skyledger.sources.files import read_lines

# Zero-based positions of the fields to extract.
FIELD_POSITIONS = {"mark": 0, "manufacturer": 3, "model": 4, "category": 10}


def read_extract(
    spark: SparkSession, path: str, extract_date: datetime.date | None = None
) -> DataFrame:
    """Read an extract file as ``extract_date``, ``line_no`` and ``raw_line``. The date defaults to today (UTC)."""
    date_col = lit(extract_date or datetime.datetime.now(datetime.UTC).date())
    return read_lines(spark, path).select(
        date_col.alias("extract_date"), "line_no", "raw_line"
    )


def parse_extract_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``FIELD_POSITIONS`` fields as strings. Empty and missing fields are null; extra fields are ignored."""
    csv_schema = ", ".join(
        f"field_{position} string"
        for position in range(max(FIELD_POSITIONS.values()) + 1)
    )
    parsed_df = lines_df.withColumn(
        "fields", from_csv(decode("raw_line", "ISO-8859-1"), csv_schema, QUOTE_OPTIONS)
    )
    fields = [
        col(f"fields.field_{position}").alias(name)
        for name, position in FIELD_POSITIONS.items()
    ]
    return parsed_df.select("extract_date", "line_no", *fields)
