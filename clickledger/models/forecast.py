"""Forecast each publisher's hourly clicks for a week.

Individual publishers have too few clicks per hour to show a pattern, but they share the same weekly
seasonality. The forecast is therefore the overall seasonal profile for that hour of the week, times
the publisher's share of all clicks. The profile is the median over recent active weeks, which is
robust to traffic spikes, outages, spurious old dates and double-counted days. It is then scaled to
the level of the latest active week.
"""

import logging
from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    greatest,
    lit,
    posexplode,
    zeroifnull,
)

from clickledger.functions.measures import is_known_id, sum_or_zero
from clickledger.functions.times import HOUR
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS
PATTERN_WEEKS = 12
# A week or day with less than this fraction of the typical click volume is treated as noise.
OUTLIER_SHARE = 0.1


def hourly_publisher_clicks(facts: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate clicks by publisher and `hour`, the offset from midnight on the cutoff date."""
    hour = datediff("dates", lit(cutoff)) * DAY_HOURS + col("hours")
    return (
        facts.filter(col("dates").isNotNull() & is_known_id("publisher_id"))
        .groupBy(
            "publisher_id", hour.alias("hour"), (col("dates") < cutoff).alias("is_past")
        )
        .agg(sum_or_zero("clicks").alias("clicks"))
    )


def predict_weekly_pattern(clicks: dict[int, int]) -> np.ndarray:
    """Predict hourly clicks for the week from hour 0, given history keyed by negative hours."""
    weeks = defaultdict(lambda: np.zeros(WEEK_HOURS))
    for hour, count in sorted(clicks.items()):
        weeks[hour // WEEK_HOURS][hour % WEEK_HOURS] = max(count, 0)
    history = np.array(list(weeks.values())).reshape(-1, WEEK_HOURS)
    totals = history.sum(axis=1)
    if not totals.any():
        return np.zeros(WEEK_HOURS)
    # Use the click-weighted median, as many near-empty weeks would drag down an unweighted one.
    median_total = np.quantile(totals, 0.5, weights=totals, method="inverted_cdf")
    days = history[totals >= OUTLIER_SHARE * median_total][-PATTERN_WEEKS:].reshape(
        -1, DAY_HOURS
    )
    # Treat days before traffic began as missing rather than zero.
    days[: np.argmax(days.sum(axis=1) >= OUTLIER_SHARE * median_total / 7)] = np.nan
    observed = np.ma.masked_invalid(days).reshape(-1, 7, DAY_HOURS)
    pattern = np.ma.median(observed, axis=0)
    levels = (observed[-1].sum(axis=1) / pattern.sum(axis=1)).compressed()
    level = np.median(levels[levels > 0]) if levels.any() else 1.0
    return (
        level
        * np.where(np.ma.getmaskarray(pattern), pattern.mean(axis=0), pattern).ravel()
    )


def weekly_forecast(hours: DataFrame, cutoff: date) -> DataFrame:
    """Return actual, forecast and flat baseline clicks for the week starting at `cutoff`."""
    history = hours.filter("is_past")
    clicks = dict(history.groupBy("hour").agg(F.sum("clicks")).collect())
    start_hour = min(clicks, default=-1) // DAY_HOURS * DAY_HOURS
    hourly_shares = (
        predict_weekly_pattern(clicks) / max(sum(clicks.values()), 1)
    ).tolist()
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    actuals = hours.filter(~col("is_past")).withColumnRenamed("clicks", "actual_clicks")
    return (
        history.groupBy("publisher_id")
        .agg(F.sum("clicks").alias("past_clicks"))
        .select("*", posexplode(lit(hourly_shares)).alias("hour", "part"))
        .join(actuals, ["publisher_id", "hour"], "left")
        .select(
            "publisher_id",
            (cutoff_ts + lit(HOUR) * col("hour")).alias("metric_time"),
            zeroifnull("actual_clicks").alias("actual_clicks"),
            greatest(col("past_clicks") * col("part"), lit(0.0)).alias(
                "forecast_clicks"
            ),
            (col("past_clicks") / -start_hour).alias("baseline_clicks"),
        )
    )


def mean_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the forecast and of the baseline."""
    errors = [
        avg(F.abs(col(f"{name}_clicks") - col("actual_clicks"))).alias(name)
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(*errors).first().asDict()


def hourly_click_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 2, 24),
    forecasts: str | None = None,
) -> DataFrame:
    """Return each publisher's forecast and actual clicks for the 168 hours from `cutoff`."""
    table = VersionedTable(spark, forecasts or scratch_folder(spark, "forecasts"))
    with cached(
        hourly_publisher_clicks(Dataset(spark, data_dir).read("fact_history"), cutoff)
    ) as hours:
        table.replace(weekly_forecast(hours, cutoff))
    logger.info("mean absolute error: %s", mean_errors(table.read()))
    return table.read().drop("baseline_clicks")
