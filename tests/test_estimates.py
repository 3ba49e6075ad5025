"""Tests comparing sketch-based estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from clickledger.functions.times import DAY, MICROSECOND, timestamp_literal
from clickledger.plans.reports import estimates
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_event,
    make_df,
    read_table_rows,
)


def assert_is_quantile(
    estimate: int, values: list[int], quantile: float, slack: float
) -> None:
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + slack) * len(values) + 1
    assert upper_rank >= (quantile - slack) * len(values) - 1


@pytest.fixture
def many_jobs(spark):
    """Build a log for two days in one week, with 30,000 distinct jobs per day and 45,000 overall."""
    day = (col("id") / 30_000).cast("int")
    return spark.range(60_000, numPartitions=1).select(
        (timestamp_literal(parse_ts("24 10:00")) + lit(DAY) * day).alias("created_at"),
        (col("id") - 15_000 * day).alias("job_id"),
        lit(10).alias("publisher_id"),
    )


def test_active_job_counts_are_exact_at_low_cardinality(spark, any_data):
    jobs = defaultdict(list)
    for row in read_table_rows(any_data, "tracking"):
        if row["created_at"] and row["job_id"] is not None:
            day = row["created_at"].date()
            week_start = day - timedelta(day.weekday())
            month_start = day.replace(day=1)
            for period in (("day", day), ("week", week_start), ("month", month_start)):
                jobs[*period, row["publisher_id"]].append(row["job_id"])
    assert_same_rows(
        estimates.approx_active_jobs(spark, any_data).collect(),
        [(*key, len(ids), len(set(ids))) for key, ids in jobs.items()],
    )


def test_active_job_counts_are_within_tolerance_at_high_cardinality(many_jobs):
    rows = estimates.active_jobs(many_jobs).collect()
    assert len(rows) == 4
    for row in rows:
        assert row.active_jobs == pytest.approx(
            30_000 if row.grain == "day" else 45_000, rel=0.05
        )


def test_duplicates_and_row_order_do_not_affect_estimates(many_jobs):
    duplicated_df = many_jobs.union(many_jobs).repartition(5)
    assert_same_rows(
        estimates.active_jobs(duplicated_df).drop("event_rows").collect(),
        estimates.active_jobs(many_jobs).drop("event_rows").collect(),
    )


def test_bid_quantiles(spark, any_data):
    bids = defaultdict(list)
    for row in read_table_rows(any_data, "tracking"):
        if row["custom_track"] == "click" and row["bid"] is not None:
            bids[row["publisher_id"]].append(row["bid"])
    rows = estimates.approx_bid_quantiles(spark, any_data).collect()
    assert Counter(row.publisher_id for row in rows) == Counter(list(bids))
    for row in rows:
        values = sorted(bids[row.publisher_id])
        assert (row.bids, row.min_bid, row.max_bid) == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}"], values, percentile / 100, slack=0.001
            )


def test_arrival_lags(spark, any_data):
    lags = defaultdict(list)
    for row in read_table_rows(any_data, "tracking"):
        if row["created_at"]:
            lag = row["written_at"] - row["created_at"]
            lags[row["written_at"].date()].append(lag // MICROSECOND)
    rows = estimates.approx_arrival_lag(spark, any_data).collect()
    assert sorted(row.written_date for row in rows) == sorted(lags)
    for row in rows:
        values = sorted(lags[row.written_date])
        assert (row.event_rows, row.max_lag) == (len(values), values[-1])
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}"], values, percentile / 100, slack=0.001
            )


@pytest.mark.parametrize(("share", "ads"), [(0.25, 1), (0.05, 2), (0.00001, 152)])
def test_heavy_hitter_threshold_is_inclusive(spark, share, ads):
    job_ids = [1] * 80 + [2] * 12 + list(range(3, 151)) + [None] * 50
    log_df = make_df(
        spark, "tracking", [make_event("24 10:00", job_id=job_id) for job_id in job_ids]
    )
    clicks = Counter(filter(None, job_ids))
    assert_same_rows(
        estimates.find_heavy_hitter_ads(log_df, share).collect(),
        [(job_id, 10, count, 240) for job_id, count in clicks.most_common(ads)],
    )
