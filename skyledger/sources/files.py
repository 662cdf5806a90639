"""Readers for folders of input files.

Two formats are supported. A path ending in ``.parquet`` is a *packed* folder: a table with one row of
``file_name`` and ``body`` per file, which avoids the overhead of millions of small files. Any other path is a
folder of regular files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    substring_index,
)

from skyledger import filesystem
from skyledger.functions.columns import null_to_zero
from skyledger.operators.frames import repartition_if_narrow
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.timeline import preceding_window
from skyledger.schemas import DOCUMENT_SCHEMA
from skyledger.scratch import materialize
from skyledger.sources.folders import TASK_BYTES, list_folder, read_listed

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class FileNamePattern:
    """A case-sensitive file name pattern, defined by a prefix and a suffix."""

    prefix: str = ""
    suffix: str = ""

    @property
    def glob(self) -> str:
        return f"{self.prefix}*{self.suffix}"

    def match(self) -> Column:
        return col("file_name").startswith(self.prefix) & col("file_name").endswith(
            self.suffix
        )


class ExactFileName(FileNamePattern):
    """A pattern that matches only the file whose name equals ``prefix``."""

    @property
    def glob(self) -> str:
        return self.prefix

    def match(self) -> Column:
        return col("file_name") == self.prefix


ANY_FILE = FileNamePattern()


def is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def require_files(
    spark: SparkSession, location: str, pattern: FileNamePattern = ANY_FILE
) -> DataFrame:
    """Return each matching ``file_name`` without reading file contents. Raises ``FileNotFoundError`` if none match."""
    if filesystem.exists(spark, location):
        file_names_df = _select_matching_files(spark, location, pattern).select(
            "file_name"
        )
        if not file_names_df.isEmpty():
            return file_names_df
    raise FileNotFoundError(f"No file named {pattern.glob} in {location}")


def find_latest_file(
    spark: SparkSession, location: str, pattern: FileNamePattern
) -> ExactFileName:
    """Return the matching file whose name sorts last. Names reflect arrival time, not event time."""
    return ExactFileName(
        require_files(spark, location, pattern).agg(F.max("file_name")).first()[0]
    )


def read_documents(
    spark: SparkSession,
    location: str,
    pattern: FileNamePattern = ANY_FILE,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read each matching file as one row of ``file_name`` and ``body``. Files listed in ``skip`` are not read."""
    files_df = _select_matching_files(spark, location, pattern, skip)
    return (
        repartition_if_narrow(files_df, "file_name")
        if is_parquet_path(location)
        else _as_documents(read_listed(files_df, location))
    )


def stream_documents(
    spark: SparkSession, location: str, pattern: FileNamePattern
) -> DataFrame:
    """Streaming :func:`read_documents`. A micro-batch has all pending files except those in :func:`find_empty_documents`."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if is_parquet_path(location):
        return reader.schema(DOCUMENT_SCHEMA).parquet(location).filter(pattern.match())
    files_df = reader.load(
        location, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=pattern.glob
    )
    return _as_documents(
        files_df.withColumn("file_name", substring_index("path", "/", -1))
    )


def find_empty_documents(
    spark: SparkSession, location: str, pattern: FileNamePattern
) -> DataFrame:
    """Return the zero-byte regular files, for which Spark's streaming source emits no rows."""
    return (
        _select_matching_files(spark, location, pattern)
        .filter(col("size") == 0)
        .select("file_name", lit("").alias("body"))
    )


def read_lines(
    spark: SparkSession,
    location: str,
    pattern: FileNamePattern = ANY_FILE,
    skip: DataFrame | None = None,
    block_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read LF- or CRLF-delimited lines as ``file_name``, 1-based ``line_no`` and binary ``raw_line``.

    Files whose ``file_name`` is in ``skip`` are not read. Large regular files are split across tasks.
    """
    if is_parquet_path(location):
        lines_df = read_documents(spark, location, pattern, skip).select(
            "file_name", posexplode(split("body", "\r?\n"))
        )
        line_no = (col("pos") + 1).cast("long")
        return lines_df.select(
            "file_name",
            line_no.alias("line_no"),
            col("col").cast("binary").alias("raw_line"),
        )

    # Latin-1 maps bytes to characters one to one, so lines can be split regardless of the file's encoding.
    text = regexp_replace(decode("content", "ISO-8859-1"), r"\r?\n?\z", "")
    content_df = read_listed(
        _select_matching_files(spark, location, pattern, skip), location, block_bytes
    ).filter(length("content") > 0)
    split_df = content_df.select(
        "file_name", "block", split(text, "\r?\n").alias("lines")
    )
    blocks_df = materialize(split_df.withColumn("count", size("lines")))
    line_offset = null_to_zero(
        F.sum("count").over(
            preceding_window(Window.partitionBy("file_name").orderBy("block"))
        )
    )
    offset_lookup = materialize_with_size(
        blocks_df.select("file_name", "block", line_offset.alias("before"))
    )
    lines_df = lookup_join(blocks_df, offset_lookup, ["file_name", "block"]).select(
        "file_name", "before", posexplode("lines")
    )
    line_no = col("before") + col("pos") + 1
    return lines_df.select(
        "file_name",
        line_no.alias("line_no"),
        encode("col", "ISO-8859-1").alias("raw_line"),
    )


def _select_matching_files(
    spark: SparkSession,
    location: str,
    pattern: FileNamePattern,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Filter a packed folder, or a regular folder's listing, to files that match ``pattern`` and are not in ``skip``."""
    is_packed = is_parquet_path(location)
    all_files_df = (
        spark.read.schema(DOCUMENT_SCHEMA).parquet(location)
        if is_packed
        else list_folder(spark, location)
    )
    files_df = all_files_df.filter(pattern.match())
    if skip is None:
        return files_df
    new_files_df = files_df.join(skip.select("file_name"), "file_name", "left_anti")
    if not is_packed:
        return new_files_df
    # Compute the range of new file names first, so that predicate pushdown can skip the row groups of old files.
    return new_files_df.filter(
        col("file_name").between(
            *new_files_df.agg(F.min("file_name"), F.max("file_name")).first()
        )
    )


def _as_documents(files_df: DataFrame) -> DataFrame:
    return files_df.select("file_name", col("content").cast("string").alias("body"))
