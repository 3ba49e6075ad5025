"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `date_format` and `unix_micros` convert through the session time zone, which
shifts timestamps that fall into a daylight-saving gap. These expressions use only wall-clock time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def day_of(column: str) -> Column:
    """Extract the date from a timestamp column."""
    return col(column).cast("date")


def hour_start(date_col: str = "dates", hour_col: str = "hours") -> Column:
    """Return the timestamp at which a fact row's hour starts."""
    return col(date_col).cast("timestamp_ntz") + lit(HOUR) * col(hour_col)


def integer_divide(dividend: Column, divisor: int | timedelta) -> Column:
    """Perform integer division with full 64-bit precision; `/` would convert to a double."""
    return call_function("div", dividend, lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds."""
    return integer_divide(end - start, MICROSECOND)


def epoch_steps(timestamp: Column, step: timedelta) -> Column:
    """Count whole `step` intervals since the Unix epoch, rounding down even before 1970."""
    micros = micros_between(timestamp_literal(EPOCH), timestamp)
    step_micros = step // MICROSECOND
    return integer_divide(micros - pmod(micros, lit(step_micros)), step_micros)


def from_epoch_steps(steps: Column, step: timedelta) -> Column:
    """Convert `steps` since the Unix epoch to a timestamp; null outside the years 1 to 9999."""
    in_range = steps.between(
        (datetime.min - EPOCH) // step, (datetime.max - EPOCH) // step
    )
    return when(in_range, timestamp_literal(EPOCH) + lit(step) * steps)


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `step`."""
    return timestamp_literal(EPOCH) + lit(step) * epoch_steps(timestamp, step)


def as_zoned(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to Spark's zoned `timestamp`, which watermarks require."""
    return timestamp_micros(micros_between(timestamp_literal(EPOCH), timestamp))


def as_utc(zoned_timestamp: Column) -> Column:
    """Convert a zoned `timestamp` to a UTC `timestamp_ntz`."""
    return timestamp_literal(EPOCH) + lit(MICROSECOND) * unix_micros(zoned_timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def parse_timestamp(text: Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss'; null for other formats or invalid timestamps."""
    return when(
        text.rlike(rf"{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Like `parse_timestamp`, but also accept 'T', up to six decimals and a trailing 'Z'."""
    is_iso = text.rlike(rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d{{1,6}})?Z?\z")
    return when(is_iso, replace(text, lit("Z")).try_cast("timestamp_ntz"))
