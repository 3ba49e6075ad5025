"""Helpers for incremental jobs: deduplicate or aggregate by key, and read only affected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from clickledger.functions.times import HOUR, MICROSECOND, floor_time, timestamp_literal
from clickledger.operators.lookup import semi_join_filter
from clickledger.sources.merged import MergedTable
from clickledger.sources.versioned import Day

# Above this limit the closest periods are merged, which reads more rows but keeps the filter short.
_MAX_PERIODS = 32


@dataclass(frozen=True)
class Periods:
    """Inclusive time ranges used for partition pruning and row group skipping."""

    bounds: Sequence[tuple[datetime, datetime]]
    has_null: bool

    @classmethod
    def around(
        cls, df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
    ) -> "Periods":
        """Build periods covering the hours in `time_col`, padded by `margin` on both sides."""
        hours = {
            row[0]
            for row in df.select(floor_time(col(time_col), HOUR)).distinct().collect()
        }
        ordered = sorted(hours - {None})
        gaps = sorted(
            (b - a, index) for index, (a, b) in enumerate(pairwise(ordered), start=1)
        )
        splits = sorted(
            index for gap, index in gaps[1 - _MAX_PERIODS :] if gap > HOUR + 2 * margin
        )
        bounds = [
            (
                _shift_clamped(ordered[a], -margin),
                _shift_clamped(ordered[b - 1], HOUR - MICROSECOND + margin),
            )
            for a, b in pairwise([0, *splits, len(ordered)])
            if a < b
        ]
        return cls(bounds, None in hours)

    def days(self, lookback_days: int = 0) -> set[Day]:
        """Return the days that the periods overlap, plus `lookback_days` before each period."""
        spans = (
            (start.toordinal() - lookback_days, end.toordinal())
            for start, end in self.bounds
        )
        days = {
            date.fromordinal(day) for a, b in spans for day in range(max(a, 1), b + 1)
        }
        return days | {None} if self.has_null else days

    def overlap(self, start_col: str, end_col: str | None = None) -> Column:
        """Return a predicate for rows whose timestamp, or start-end range, overlaps a period."""
        overlaps = (
            (col(end_col or start_col) >= timestamp_literal(start))
            & (col(start_col) <= timestamp_literal(end))
            for start, end in self.bounds
        )
        return reduce(or_, overlaps, isnull(start_col) & lit(self.has_null))


def filter_by_keys(table: MergedTable, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Read the rows of `table` that match `df` on `keys`, which must include the day."""
    return table.read(collect_days(df, table.day), semi_join_filter(df, keys))


def collect_days(df: DataFrame, day: Column) -> set[Day]:
    """Collect the distinct days in `df`. The result is bounded by the number of calendar days."""
    return {row[0] for row in df.select(day).distinct().collect()}


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Keep the first (`agg_fn=F.min`) or last (`F.max`) row per key, ordered by `order_by`.

    Partial aggregation runs before the shuffle, so a key may have any number of duplicates.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    deduplicated = df.groupBy(key).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("picked")
    )
    return deduplicated.select(key, "picked.*").select(df.columns)


def _shift_clamped(timestamp: datetime, delta: timedelta) -> datetime:
    return timestamp + max(
        datetime.min - timestamp, min(delta, datetime.max - timestamp)
    )
