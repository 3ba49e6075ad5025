"""Skew-aware joins for inputs of any size that broadcast only small tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from clickledger.operators.skew import has_hot_key

BROADCAST_LIMIT_SETTING = "spark.clickledger.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024**2

_BYTES_PER_FIELD = 8
# Assumed worst-case ratio of a table's in-memory size to its size on disk.
_MAX_COMPRESSION_RATIO = 128


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the `explain("cost")` estimate: the input file size, or a huge value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    All but tiny tables are scanned, as files may be compressed and databases report no size.
    """
    limit = broadcast_limit(df.sparkSession)
    if estimated_bytes(df) * _MAX_COMPRESSION_RATIO <= limit:
        return True
    rows = df.select(struct("*").alias("row"))
    return (
        rows.agg(F.sum(_value_size_bytes(col("row"), df.schema))).first()[0] or 0
    ) <= limit


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join `df` with `lookup` on `key`.

    A small lookup table is broadcast. Otherwise rows with a hot key, including null, are broadcast
    joined to their few matching lookup rows, and only the non-skewed rows are shuffled.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    is_hot = has_hot_key(df, [key])
    hot_joined = df.filter(is_hot).join(
        broadcast_if_small(lookup.filter(is_hot)), key, "left"
    )
    return df.filter(~is_hot).join(lookup, key, "left").unionByName(hot_joined)


def semi_join_filter(
    other: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter for rows whose key is in `other`. A small key set needs no shuffle."""
    keys_df = broadcast_if_small(other.select(*keys))
    return lambda df: df.join(keys_df, list(keys), "left_semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(df) else df


def _value_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in Spark's row format: a fixed slot plus variable-length data."""
    slot_size = lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_value_size_bytes(value[f.name], f.dataType) for f in dtype),
            start=slot_size,
        )
    if isinstance(dtype, ArrayType):
        array_size = aggregate(
            value,
            slot_size,
            lambda acc, x: acc + _value_size_bytes(x, dtype.elementType),
        )
        return slot_size + zeroifnull(array_size)
    if isinstance(dtype, StringType | BinaryType):
        return slot_size + zeroifnull(octet_length(value))
    return slot_size
