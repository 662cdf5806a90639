"""Apply vectorized functions to a column in size-bounded chunks, broadcasting the model once."""

import ctypes
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_SIZE = 1 << 19
CHUNK_ROWS = 4096
MODEL_BYTES = 128 << 20
PARTIAL_SUMS = 8

T = TypeVar("T")


def share(spark: SparkSession, model: T) -> Callable[[], T]:
    """Check a model's serialized size, broadcast it, and return a function that tasks call to load it."""
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MODEL_BYTES:
        raise ValueError(
            f"The model takes {len(serialized)} bytes; at most {MODEL_BYTES} are broadcast"
        )
    broadcast = spark.sparkContext.broadcast(serialized)
    return lambda: pickle.loads(broadcast.value)


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or list elements. Values are never split; a larger one gets its own chunk."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop_by_size = int(
            np.searchsorted(
                end_offsets, size + (end_offsets[start - 1] if start else 0), "right"
            )
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def release_unused_memory() -> None:
    """Release unused pages from Arrow's memory pool and the system allocator (used by NumPy) to the OS.

    Both would otherwise retain their peak allocation, and Spark reuses Python workers across jobs.
    """
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(ctypes.c_size_t(0))


def add_batch_columns(
    rows: DataFrame,
    column: str,
    batch_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``batch_fn`` must return in order for each chunk of ``column``.

    Only ``column`` is serialized to Python, and a downstream filter on the new columns does not recompute them.
    """
    output_schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(output_schema))
    load_batch_fn = share(rows.sparkSession, batch_fn)

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fn = load_batch_fn()
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_size):
                results = zip(fn(batch[chunk]), fields, strict=True)
                columns = [
                    _to_arrow_array(result, field.type) for result, field in results
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
            release_unused_memory()

    return rows.drop(*output_schema.names).select(
        "*", inline(array(compute_columns(column)))
    )


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def sum_over_chunks(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices returned by ``batch_fn`` for each chunk of ``rows``, which must have a ``text`` column."""
    load_batch_fn = share(rows.sparkSession, batch_fn)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn, total = load_batch_fn(), np.zeros(shape)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                total += fn(batch[chunk])
            release_unused_memory()
        yield pa.record_batch({"total": pa.array([total.tobytes()])})

    partial_sums = (
        rows.repartition(PARTIAL_SUMS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
