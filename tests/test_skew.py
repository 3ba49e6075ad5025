"""Test hot key detection and skew mitigation, and that time bucketing preserves results."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, spark_partition_id, when

from clickledger.operators.lookup import lookup_join
from clickledger.operators.skew import has_hot_key
from clickledger.operators.timeline import aggregate_as_of, value_periods
from clickledger.schemas import LONG, TIME, make_schema
from clickledger.session import create_local_df
from tests.support import assert_same_rows, parse_ts

HOT_KEYS = {"none": "key < 0", "one": "key = 1", "all": "key > 0"}
TIMELINE_SCHEMA = make_schema(key=LONG, time=TIME, serial=LONG, value=LONG)


def make_timeline(values: list[int | None]) -> list[tuple]:
    """Generate rows for two keys over a few minutes, with many duplicate timestamps."""
    rng = random.Random(4)
    times = [
        parse_ts("24 23:57") + timedelta(seconds=15 * step)
        for step in [*range(12), *range(24, 32)]
    ]
    return [
        (rng.choice([1, 1, 2]), rng.choice(times), serial, rng.choice(values))
        for serial in range(90)
    ]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id"))
    return spark.range(48_000, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_detects_hot_keys_including_null(skewed):
    hot_keys = {
        row.key
        for row in skewed.filter(has_hot_key(skewed, ["key"])).distinct().collect()
    }
    assert {7, None} <= hot_keys
    assert len(hot_keys) <= 32


@pytest.mark.usefixtures("uncoalesced")
def test_large_lookup_join_avoids_partition_skew(spark, skewed, limit_broadcasts):
    limit_broadcasts(10_000)
    lookup_df = spark.range(48_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 48_000 / 8
    assert joined_df.filter(~col("value").eqNullSafe(-col("key"))).isEmpty()


@pytest.mark.parametrize("is_hot", HOT_KEYS.values(), ids=HOT_KEYS)
def test_running_totals_match_brute_force(spark, is_hot):
    rows = make_timeline([1, 10, 100, None, None])
    value_rows = [row for row in rows if row[3]]
    expected = [
        (
            key,
            time,
            serial,
            sum(r[3] for r in value_rows if r[0] == key and r[1] <= time) or None,
        )
        for key, time, serial, value in rows
        if value is None
    ]
    events_df = create_local_df(spark, rows, TIMELINE_SCHEMA)
    is_probe = isnull("value")
    totals_df = aggregate_as_of(
        events_df, ["key"], "time", {"value": F.sum}, is_probe, expr(is_hot)
    )
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("is_hot", HOT_KEYS.values(), ids=HOT_KEYS)
@pytest.mark.parametrize("values", [[5, 6], [5] * 12 + [6]], ids=["restless", "steady"])
def test_value_periods_match_sequential_reference(spark, is_hot, values):
    rows, expected = make_timeline(values), []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[3])]
        run_starts = [(None,) * 4, *(run[0] for run in runs), (None,) * 4]
        for period_no, run in enumerate(runs, start=1):
            prev_start, start, next_start = run_starts[period_no - 1 : period_no + 2]
            expected.append(
                (
                    key,
                    period_no,
                    start[3],
                    prev_start[3],
                    start[1],
                    next_start[1],
                    len(run),
                )
            )
    duplicated_df = create_local_df(spark, rows + rows[::4], TIMELINE_SCHEMA)
    periods_df = value_periods(
        duplicated_df, ["key"], ["time", "serial"], "value", expr(is_hot)
    )
    columns = [
        "key",
        "period_no",
        "value",
        "previous_value",
        "valid_from",
        "valid_to",
        "rows",
    ]
    assert_same_rows(periods_df.select(columns).collect(), expected)
