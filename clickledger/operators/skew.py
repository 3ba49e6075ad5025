"""Detect hot keys that cause data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from clickledger.session import SHUFFLE_PARTITIONS

# The minimum support that Spark's `freqItems` accepts.
MIN_KEY_SHARE = 1e-4


def has_frequent_key(df: DataFrame, keys: Sequence[str], support: float) -> Column:
    """Return a predicate matching every key whose fraction of the rows exceeds `support`.

    A single-pass Misra-Gries sketch finds at most 1 / `support` keys without shuffling rows. Some
    less frequent keys may match too, so callers must tolerate false positives.
    """
    key_hash = xxhash64(*keys)
    sketch = df.select(key_hash.alias("key")).freqItems(["key"], support)
    in_list = ", ".join(f"{value}L" for value in sketch.first()[0])
    # Parsing one IN list is much cheaper than sending thousands of literals to the JVM one by one.
    return (
        expr(f"xxhash64({', '.join(keys)}) IN ({in_list})") if in_list else lit(False)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every key frequent enough to overload a shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return has_frequent_key(df, keys, max(MIN_KEY_SHARE, 0.25 / num_partitions))
