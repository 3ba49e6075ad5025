"""Skew-aware window operators over each key's time-ordered events.

A window partitioned by key sends a hot key to a single task. These operators split a hot key into
time *slices* that are processed in parallel, and one summary row per slice carries state forward
to later slices. Other keys are not split and incur no overhead.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from clickledger.functions.times import HOUR, MINUTE, epoch_steps

# An aggregate that may be applied to its own partial results, such as `F.sum` or `F.max`.
Aggregator = Callable[[str], Column]

# Tie-break order for equal timestamps: carried-forward state, then data rows, then probe rows.
_CARRIED, _MARK, _PROBE = range(3)


def _time_slice(is_hot: Column, time_col: str) -> Column:
    return when(is_hot, epoch_steps(col(time_col), MINUTE))


def aggregate_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregators: Mapping[str, Aggregator],
    is_probe: Column,
    is_hot: Column,
) -> DataFrame:
    """Return each probe row with aggregates over its key's rows up to and including its time.

    With `F.max` this is an as-of join and with `F.sum` a running total. Probe and data rows share
    one sorted window, which avoids a range join. Timestamps must not be null, and the aggregated
    columns must be null in probe rows.
    """
    aggregates = [fn(name).alias(name) for name, fn in aggregators.items()]
    role = when(is_probe, _PROBE).otherwise(_MARK)
    timeline = df.withColumns({"_role": role, "_slice": _time_slice(is_hot, time_col)})
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        timeline.filter(is_hot)
        .groupBy(*keys, "_slice")
        .agg(*aggregates)
        .withColumns(
            {name: fn(name).over(prior_window) for name, fn in aggregators.items()}
        )
        .withColumn("_role", lit(_CARRIED))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first(time_col), "_role")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            {name: fn(name).over(running_window) for name, fn in aggregators.items()}
        )
        .filter(col("_role") == _PROBE)
        .select(df.columns)
    )


def with_previous_time(
    df: DataFrame, keys: Sequence[str], time_col: str, times: DataFrame
) -> DataFrame:
    """Add `previous_time`, the lag of `time_col` within each key, for low-cardinality keys.

    `times` has the same keys and timestamps as `df`, possibly duplicated. If `df` is an aggregate,
    passing its input avoids computing it twice. Keys and timestamps must not be null.
    """
    hour_slice = epoch_steps(col(time_col), HOUR).alias("_slice")
    carryover = (
        times.groupBy(*keys, hour_slice)
        .agg(F.max(time_col).alias("_carried"))
        .withColumn(
            "_carried",
            lag("_carried").over(Window.partitionBy(*keys).orderBy("_slice")),
        )
    )
    lag_in_slice = lag(time_col).over(
        Window.partitionBy(*keys, "_slice").orderBy(time_col)
    )
    return (
        df.select("*", hour_slice)
        .join(carryover, [*keys, "_slice"])
        .select(
            *df.columns, coalesce(lag_in_slice, col("_carried")).alias("previous_time")
        )
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most `gap` apart.

    Other columns are summed. To reduce skew, pre-aggregate events into buckets no wider than `gap`.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    merge_limit = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    sums = [
        F.sum(name).alias(name) for name in df.drop(*keys, start_col, end_col).columns
    ]
    return (
        df.withColumn("_starts_anew", col(start_col) > merge_limit)
        .withColumn("_stretch", count_if("_starts_anew").over(window))
        .groupBy(*keys, "_stretch")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *sums)
        .drop("_stretch")
    )


def value_periods(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    is_hot: Column,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_col` into validity periods.

    Rows are sorted by `order_by`, whose first column must be the timestamp.
    Returns the keys, `period_no`, `value`, `previous_value`, `valid_from`, `valid_to` and `rows`.
    Duplicate rows count once. Keys, timestamps and values must not be null.
    """
    sliced = df.withColumn("_slice", _time_slice(is_hot, order_by[0]))
    non_hot_periods = _periods_by_slice(
        sliced.filter(~is_hot), keys, order_by, value_col
    ).drop("_slice")
    # Duplicates land in the same slice, so deduplicate hot keys before the shuffle.
    hot_periods = _periods_by_slice(
        sliced.filter(is_hot).distinct(), keys, order_by, value_col
    )
    return non_hot_periods.unionByName(_merge_slice_periods(hot_periods, keys))


def _periods_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice")
    row_window = slice_window.orderBy(*order_by)
    period_window = slice_window.orderBy("period_no")

    def differs_from_previous(column: Column) -> Column:
        return ~column.eqNullSafe(lag(column).over(row_window))

    flags = {
        "_changed": differs_from_previous(col(value_col)),
        "_first_copy": differs_from_previous(struct(*order_by)),
    }
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumns(flags)
        .withColumn("period_no", count_if("_changed").over(running_window))
        .groupBy(*keys, "_slice", "period_no", col(value_col).alias("value"))
        .agg(
            F.min(order_by[0]).alias("valid_from"),
            count_if("_first_copy").alias("rows"),
        )
        .withColumn("previous_value", lag("value").over(period_window))
        .withColumn("valid_to", lead("valid_from").over(period_window))
    )


def _merge_slice_periods(slice_periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Renumber each key's periods across slices, and merge those that span a slice boundary."""
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    slices = (
        slice_periods.groupBy(*keys, "_slice")
        .agg(
            min_by("value", "period_no").alias("first_value"),
            max_by("value", "period_no").alias("last_value"),
            F.min("valid_from").alias("start"),
            count("*").alias("pieces"),
        )
        .withColumn("value_before", lag("last_value").over(key_window))
    )
    new_periods = col("pieces") - slices.first_value.eqNullSafe(
        slices.value_before
    ).cast("long")
    carryover = slices.select(
        *keys,
        "_slice",
        "value_before",
        lead("start").over(key_window).alias("next_start"),
        (F.sum(new_periods).over(key_window) - col("pieces")).alias("shift"),
    )
    return (
        slice_periods.join(carryover, [*keys, "_slice"])
        .groupBy(*keys, (col("period_no") + col("shift")).alias("period_no"), "value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("rows").alias("rows"),
            min_by(coalesce("previous_value", "value_before"), "_slice").alias(
                "previous_value"
            ),
            max_by(coalesce("valid_to", "next_start"), "_slice").alias("valid_to"),
        )
    )
