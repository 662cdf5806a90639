"""Skew-aware joins between a large DataFrame and a lookup table with one row per join key."""

import operator
from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from skyledger.functions.columns import null_to_zero
from skyledger.scratch import materialize, materialize_with_metrics

BROADCAST_THRESHOLD_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
SALT_BUCKETS = 512
ROWS_PER_SALT = 500
SAMPLE_FRACTION = 0.01

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate for the in-memory size of scalar and struct columns: 8 bytes per field plus string data."""

    def get_variable_sizes(value: Column, data_type: DataType) -> list[Column]:
        if isinstance(data_type, StructType):
            field_sizes = [
                size
                for field in data_type
                for size in get_variable_sizes(value[field.name], field.dataType)
            ]
            return [lit(8 * (len(data_type) + 1)), *field_sizes]
        return (
            [null_to_zero(octet_length(value))]
            if isinstance(data_type, StringType)
            else []
        )

    return null_to_zero(
        F.sum(
            reduce(operator.add, get_variable_sizes(struct(*rows.columns), rows.schema))
        )
    )


def materialize_with_size(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and cache its size in the same pass, so that a lookup join does not compute it twice."""
    materialized, metrics = materialize_with_metrics(df, size=_estimate_size_bytes(df))
    _size_cache[materialized] = metrics["size"]
    return materialized


def fits_in(rows: DataFrame, max_bytes: int) -> bool:
    """Return whether the rows take at most ``max_bytes`` in memory.

    The size is computed from the data, once per DataFrame. The optimizer's estimate is based on compressed file sizes
    and can be far too low.
    """
    if rows not in _size_cache:
        _size_cache[rows] = rows.agg(_estimate_size_bytes(rows)).first()[0]
    return _size_cache[rows] <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough. Intended for stream-static joins, which cannot be salted."""
    return broadcast(df) if fits_in(df, BROADCAST_THRESHOLD_BYTES) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``lookup``; ``how`` must be ``inner`` or one of the left join types.

    The lookup table is broadcast only if it takes at most ``broadcast_bytes``. Otherwise both sides are shuffled,
    and the hot keys of ``rows`` are salted across tasks using a hash of ``salt_by`` (all columns by default).
    """
    if fits_in(lookup, broadcast_bytes):
        return rows.join(broadcast(lookup), list(key), how)
    return _salted_join(rows, lookup, list(key), how, salt_by or rows.columns)


def salt_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    id_col: str,
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``hand``, to both sides of a many-to-many join. Join on it together with ``key``.

    The left rows of a hot key are hashed by ``id_col`` into buckets of about ``rows_per_salt`` rows, and its right rows
    are replicated to each bucket. Every pair still matches once, with the work spread across tasks. ``left`` is read twice.
    """
    salt_counts = left.groupBy(*key).agg(
        ceil(count("*") / rows_per_salt).alias("_hands")
    )
    hot_keys = materialize_with_size(salt_counts.filter(col("_hands") > 1))
    num_salts = coalesce("_hands", lit(1))
    salted = lookup_join(left, hot_keys, key, "left").withColumn(
        "hand", pmod(xxhash64(id_col), num_salts)
    )
    replicated = lookup_join(right, hot_keys, key, "left").withColumn(
        "hand", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop("_hands"), replicated.drop("_hands")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str, salt_by: Sequence[str]
) -> DataFrame:
    # Sampling only selects the keys to salt; every row is joined. The hot keys are materialized so that both sides agree.
    # Keys are identified by their hash, which has a fixed size and also covers null keys.
    key_hash = xxhash64(*[col(name).try_cast(dict(rows.dtypes)[name]) for name in key])
    rows, lookup = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    required_salts = ceil(count("*") / (SAMPLE_FRACTION * ROWS_PER_SALT)).alias(
        "_salts"
    )
    salt_counts = (
        rows.select("_key_hash")
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("_key_hash")
        .agg(required_salts)
    )
    top_keys = (
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(
        materialize(
            top_keys.withColumn(
                "_salts", least("_salts", lit(SALT_BUCKETS)).cast("int")
            )
        )
    )
    num_salts = coalesce("_salts", lit(1))
    temp_cols = ["_key_hash", "_salts"]
    salted = rows.join(hot_keys, "_key_hash", "left").withColumn(
        "_salt", pmod(F.hash(*salt_by), num_salts)
    )
    replicated = lookup.join(hot_keys, "_key_hash", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop(*temp_cols)
        .join(replicated.drop(*temp_cols), [*key, "_salt"], how)
        .drop("_salt")
    )
