"""Approximate metrics from sketches: tasks emit small summaries instead of shuffling events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from clickledger.functions.measures import is_track
from clickledger.functions.times import day_of, micros_between
from clickledger.operators.skew import MIN_KEY_SHARE, has_frequent_key
from clickledger.schemas import AD_KEY, CLICK
from clickledger.sources.dataset import Dataset

# Keep the 2**12 smallest hashes: counts are exact up to that size, with 1.6% standard error above.
THETA_PRECISION = 12
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000
HEAVY_HITTER_SHARE = 0.001


def active_jobs(log: DataFrame) -> DataFrame:
    """Estimate distinct jobs per publisher by day, week and month, merging daily sketches.

    A union of theta sketches depends only on the set of IDs, whereas Spark's HLL estimates
    also depend on row order.
    """
    daily_sketches = (
        log.dropna(subset=["created_at", "job_id"])
        .groupBy(day_of("created_at").alias("day"), "publisher_id")
        .agg(
            count("*").alias("event_rows"),
            theta_sketch_agg("job_id", THETA_PRECISION).alias("jobs"),
        )
    )
    grains = ["day", "week", "month"]
    estimate = theta_sketch_estimate(theta_union_agg("jobs", THETA_PRECISION))
    return (
        daily_sketches.withColumns({grain: trunc("day", grain) for grain in grains[1:]})
        .unpivot(
            ["publisher_id", "event_rows", "jobs"], grains, "grain", "period_start"
        )
        .groupBy("grain", "period_start", "publisher_id")
        .agg(F.sum("event_rows").alias("event_rows"), estimate.alias("active_jobs"))
    )


def estimate_bid_quantiles(log: DataFrame) -> DataFrame:
    """Return the range and approximate p50, p90 and p99 of each publisher's click bids."""
    return (
        log.filter(is_track(CLICK) & col("bid").isNotNull())
        .groupBy("publisher_id")
        .agg(
            count("*").alias("bids"),
            F.min("bid").alias("min_bid"),
            F.max("bid").alias("max_bid"),
            *_percentiles(col("bid"), [50, 90, 99]),
        )
    )


def estimate_arrival_lags(log: DataFrame) -> DataFrame:
    """Summarize the lag from event time to write time, in microseconds, per write date."""
    lag = micros_between(col("created_at"), col("written_at"))
    return (
        log.filter(col("created_at").isNotNull())
        .select(day_of("written_at").alias("written_date"), lag.alias("lag"))
        .groupBy("written_date")
        .agg(
            count("*").alias("event_rows"),
            F.max("lag").alias("max_lag"),
            *_percentiles(col("lag"), [50, 95, 99]),
        )
    )


def find_heavy_hitter_ads(
    log: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the ads with at least `share` of all clicks.

    A sketch selects the candidates, which are then counted exactly. If `share` is too small for
    the sketch to detect, every ad is counted.
    """
    clicks = log.filter(is_track(CLICK)).select(*AD_KEY).dropna()
    sketch_threshold = share / 2
    is_candidate = (
        has_frequent_key(clicks, AD_KEY, sketch_threshold)
        if sketch_threshold >= MIN_KEY_SHARE
        else lit(True)
    )
    return (
        clicks.filter(is_candidate)
        .groupBy(*AD_KEY)
        .agg(count("*").alias("estimated_clicks"))
        .withColumn("all_clicks", clicks.agg(count("*")).scalar())
        .filter(col("estimated_clicks") / col("all_clicks") >= share)
    )


def _percentiles(column: Column, percents: Sequence[int]) -> list[Column]:
    """Return approximate percentile columns (p50, p90, etc.) computed from a single sketch."""
    estimates = percentile_approx(
        column, [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]


def approx_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's distinct job count per day, week and month."""
    return active_jobs(Dataset(spark, data_dir).read("tracking"))


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper bid quantiles per publisher, which are robust to mistyped bids."""
    return estimate_bid_quantiles(Dataset(spark, data_dir).read("tracking"))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag, to help choose an overlap window or allowed lateness."""
    return estimate_arrival_lags(Dataset(spark, data_dir).read("tracking"))


def approx_heavy_placements(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the job and publisher pairs that account for at least `share` of all clicks."""
    return find_heavy_hitter_ads(Dataset(spark, data_dir).read("tracking"), share)
