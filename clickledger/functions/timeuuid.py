"""Version 1 UUIDs (RFC 4122), which embed their creation time and serve as event log keys."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, lit, lower, lpad, regexp_replace, when

from clickledger.functions.times import (
    MICROSECOND,
    timestamp_literal,
    micros_between,
    integer_divide,
)

# A TimeUUID counts 100 ns ticks from the start of the Gregorian calendar, in 60 bits.
MIN_UUID_TIME = datetime(1582, 10, 15)
TICKS_PER_MICROSECOND = 10
MAX_UUID_TIME = MIN_UUID_TIME + (2**60 - 1) // TICKS_PER_MICROSECOND * MICROSECOND

_TIMEUUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
# The top two bits of the lower 64 bits hold the variant, binary 10.
_VARIANT = -(2**63)


def is_timeuuid(key: Column) -> Column:
    """Check whether `key` is exactly a version 1 UUID (case-insensitive)."""
    return key.rlike(_TIMEUUID_PATTERN)


def timeuuid_time(key: Column) -> Column:
    """Extract the timestamp from `key`, rounded down to a microsecond; null if not a TimeUUID."""
    hex_digits = concat(key.substr(16, 3), key.substr(10, 4), key.substr(1, 8))
    micros = integer_divide(
        conv(hex_digits, 16, 10).cast("long"), TICKS_PER_MICROSECOND
    )
    return when(
        is_timeuuid(key), timestamp_literal(MIN_UUID_TIME) + lit(MICROSECOND) * micros
    )


def time_groups(timestamp: Column) -> Column:
    """Encode `timestamp` as the first three TimeUUID groups; null outside the 60-bit range."""
    ticks = (
        micros_between(timestamp_literal(MIN_UUID_TIME), timestamp)
        * TICKS_PER_MICROSECOND
    )
    hex_digits = lpad(lower(F.hex(ticks)), 15, "0")
    return when(
        timestamp.between(
            timestamp_literal(MIN_UUID_TIME), timestamp_literal(MAX_UUID_TIME)
        ),
        regexp_replace(hex_digits, "(.{3})(.{4})(.{8})", "$3-$2-1$1"),
    )


def make_timeuuid(time_prefix: Column, sequence_number: Column) -> Column:
    """Build a TimeUUID from a `time_groups` prefix and a 62-bit sequence number.

    The sequence number distinguishes keys with the same timestamp.
    """
    hex_digits = lower(F.hex(sequence_number.bitwiseOR(lit(_VARIANT))))
    return concat(
        time_prefix,
        lit("-"),
        hex_digits.substr(1, 4),
        lit("-"),
        hex_digits.substr(5, 12),
    )
