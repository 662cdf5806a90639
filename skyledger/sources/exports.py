"""CSV exports of cleaned states: a header, one line per state, double-quote quoting and an empty field for null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, length, when
from pyspark.sql.types import StructType

from skyledger.functions.parsing import parse_as
from skyledger.schemas import STATE_SCHEMA
from skyledger.sources.files import FileNamePattern

EXPORT_FILES = FileNamePattern("etats_", ".csv")

QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

_CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse export lines into typed columns by position, skipping headers and empty lines.

    Returns the state columns, ``source_file`` and a ``line_no`` that counts from the line after the header.
    Unparseable fields are null. A line with the wrong number of fields has a ``reason`` and its raw text in ``record``.
    """
    line = col("raw_line").cast("string")
    csv_schema = ", ".join(f"{name} string" for name in [*STATE_SCHEMA.names, "misfit"])
    parsed_df = lines_df.filter(
        (col("line_no") > 1) & (length("raw_line") > 0)
    ).withColumn(
        "fields",
        from_csv(
            line, csv_schema, {**QUOTE_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
        ),
    )
    return parsed_df.select(
        *[
            parse_as(col("fields")[field.name], field.dataType).alias(field.name)
            for field in STATE_SCHEMA
        ],
        col("file_name").alias("source_file"),
        (col("line_no") - 1).alias("line_no"),
        when(col("fields.misfit").isNotNull(), "field_count").alias("reason"),
        col("fields.misfit").alias("record"),
    )


def write_states_csv(states_df: DataFrame, folder: str) -> None:
    """Write states to ``folder/states``, overwriting any existing export."""
    writer = states_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(f"{folder}/states", mode="overwrite")


def read_states_csv(
    spark: SparkSession, folder: str, schema: StructType = STATE_SCHEMA
) -> DataFrame:
    """Read back exactly what :func:`write_states_csv` wrote. Fails on mismatched headers or malformed lines."""
    # With a null sentinel that never occurs in the data, empty fields stay null but quoted empty strings are preserved.
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue="\0null\0", multiLine=True, enforceSchema=False
    )
    return reader.csv(f"{folder}/states", schema, mode="FAILFAST")
