"""List and read a folder of regular files on the executors.

Spark's built-in file readers list folders on the driver, skip empty files, and cannot select files based on another
table. Here the listing is a DataFrame, so it can be joined before any file is opened. Files are accessed
through PyArrow, which supports local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import itertools
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from skyledger import filesystem
from skyledger.functions.columns import null_to_zero
from skyledger.scratch import materialize_with_metrics

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_BYTES = 32 << 20

_FILE_OPEN_COST_BYTES = 64 << 10
_FILE_NAMES_PER_BATCH = 10_000
_BATCH_BYTES = 4 << 20
_LOOKAHEAD_BYTES = 1 << 16


def list_folder(spark: SparkSession, location: str) -> DataFrame:
    """List the ``file_name``, ``path`` and ``size`` of each file in a folder (non-recursive), or of a single file.

    Following Spark's convention, names that start with a dot or an underscore are skipped.
    """
    uri = _resolve_uri(spark, location)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = fs.FileSystem.from_uri(uri)
        root_info = arrow_fs.get_file_info(path)
        entries = (
            [root_info]
            if root_info.is_file
            else arrow_fs.get_file_info(fs.FileSelector(path))
        )
        files = (
            entry
            for entry in entries
            if entry.is_file and not entry.base_name.startswith((".", "_"))
        )
        while batch := list(itertools.islice(files, _FILE_NAMES_PER_BATCH)):
            rows = [
                {"file_name": file.base_name, "path": file.path, "size": file.size}
                for file in batch
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_name string, path string, size long"
    )


def read_listed(
    files_df: DataFrame, location: str, block_bytes: int | None = None
) -> DataFrame:
    """Read only the files in a :func:`list_folder` listing, as ``file_name``, ``block`` and ``content``.

    Each file is one block, or is split at line boundaries into blocks of about ``block_bytes`` for parallel reads.
    """
    spark = files_df.sparkSession
    uri = _resolve_uri(files_df.sparkSession, location)
    block_size = lit(block_bytes) if block_bytes else col("size") + 1
    blocks_df = files_df.withColumn(
        "block", explode(sequence(lit(0), col("size"), block_size))
    )
    blocks_df = blocks_df.withColumn("stop", least(col("block") + block_size, "size"))
    cost_bytes = col("stop") - col("block") + _FILE_OPEN_COST_BYTES
    blocks_df, metrics = materialize_with_metrics(
        blocks_df, cost=null_to_zero(F.sum(cost_bytes))
    )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, _ = fs.FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            with arrow_fs.open_input_file(row["path"]) as file:
                start, stop = (
                    _find_line_start(file, row[boundary], row["size"])
                    for boundary in ("block", "stop")
                )
                content = file.read_at(stop - start, start)
            buffer.append(
                {
                    "file_name": row["file_name"],
                    "block": row["block"],
                    "content": content,
                }
            )
            if (buffered_bytes := buffered_bytes + len(content)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    min_partitions = min(
        spark.sparkContext.defaultParallelism, metrics["cost"] // _FILE_OPEN_COST_BYTES
    )
    partitioned_df = blocks_df.repartition(
        max(min_partitions, metrics["cost"] // TASK_BYTES + 1), "file_name", "block"
    )
    return partitioned_df.mapInArrow(
        read_blocks, "file_name string, block long, content binary"
    )


def _resolve_uri(spark: SparkSession, location: str) -> str:
    if not filesystem.exists(spark, location):
        raise FileNotFoundError(f"There is no {location}")
    scheme, _, rest = filesystem.qualify_path(spark, location).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _find_line_start(file: pa.NativeFile, offset: int, file_size: int) -> int:
    """Return the byte offset of the first line starting at or after ``offset``, or ``file_size`` if there is none."""
    while 0 < offset < file_size:
        newline_index = file.read_at(_LOOKAHEAD_BYTES, offset - 1).find(b"\n")
        if newline_index >= 0:
            return min(offset + newline_index, file_size)
        offset += _LOOKAHEAD_BYTES
    return min(offset, file_size)
