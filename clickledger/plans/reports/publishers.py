"""Publisher performance reports: weekly rankings, hourly time series and traffic spikes.

All windows run over hourly or weekly aggregates per publisher, never over raw fact rows.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    sequence,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from clickledger.functions.measures import fact_totals, is_known_id
from clickledger.functions.times import hour_start
from clickledger.operators.masters import with_publisher_name
from clickledger.sources.dataset import Dataset

WEEK_DAYS = 7
SPIKE_MIN_CLICKS = 10
SPIKE_FACTOR = 3.0


def rank_publishers_weekly(facts: DataFrame, publishers: DataFrame) -> DataFrame:
    """Rank publishers by weekly cost per qualified lead (CPQL).

    Includes the previous week's CPQL and rank. Publishers without qualified leads get a null rank.
    """
    cpql = when(col("qualified") > 0, col("spend") / col("qualified"))
    rank = F.rank().over(
        Window.partitionBy("week_start").orderBy(asc_nulls_last("cpql"))
    )
    lag_window = Window.partitionBy("publisher_id").orderBy("week_start")
    has_previous_week = lag("week_start").over(lag_window) == date_sub(
        "week_start", WEEK_DAYS
    )
    weekly_totals_df = (
        facts.filter(col("dates").isNotNull() & is_known_id("publisher_id"))
        .groupBy(trunc("dates", "week").alias("week_start"), "publisher_id")
        .agg(*fact_totals("spend", "qualified"))
    )
    return (
        with_publisher_name(weekly_totals_df, publishers)
        .select("week_start", "publisher_id", "publisher_name", "spend", "qualified")
        .withColumn("cpql", cpql)
        .withColumn("place", when(col("cpql").isNotNull(), rank))
        .withColumn(
            "previous_cpql", when(has_previous_week, lag("cpql").over(lag_window))
        )
        .withColumn(
            "previous_place", when(has_previous_week, lag("place").over(lag_window))
        )
    )


def build_dense_hourly_series(
    facts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build a zero-filled hourly series with daily running spend per publisher in the range."""
    hour_key = ["publisher_id", "dates", "hours"]
    measures = ("clicks", "applications", "spend")
    in_range_df = facts.filter(
        col("dates").between(first_day, last_day) & col("hours").between(0, 23)
    )
    hour_spine_df = (
        in_range_df.select("publisher_id")
        .distinct()
        .withColumn("dates", explode(sequence(lit(first_day), lit(last_day))))
        .withColumn("hours", explode(sequence(lit(0), lit(23))))
    )
    running_window = Window.partitionBy("publisher_id", "dates").orderBy("hours")
    return (
        in_range_df.unionByName(hour_spine_df, allowMissingColumns=True)
        .groupBy(hour_key)
        .agg(*fact_totals(*measures))
        .select(
            "publisher_id",
            hour_start().alias("metric_time"),
            *measures,
            F.sum("spend").over(running_window).alias("day_spend_so_far"),
        )
    )


def detect_click_spikes(
    facts: DataFrame, min_clicks: int = SPIKE_MIN_CLICKS, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Find hours with clicks above `factor` times the publisher's prior 7-day same-hour mean."""
    valid_df = facts.dropna(subset=["dates", "publisher_id"])
    first_eligible_day = date_add(valid_df.agg(F.min("dates")).scalar(), WEEK_DAYS)
    baseline_window = (
        Window.partitionBy("publisher_id", "hours")
        .orderBy(unix_date("dates"))
        .rangeBetween(-WEEK_DAYS, -1)
    )
    # Cross-multiply integers to avoid floating-point errors at the threshold.
    numerator, denominator = Fraction(str(factor)).as_integer_ratio()
    is_spike = (
        col("clicks") * (WEEK_DAYS * denominator) > col("week_clicks") * numerator
    )
    return (
        valid_df.groupBy("publisher_id", "dates", "hours")
        .agg(*fact_totals("clicks", "spend"))
        .withColumn("week_clicks", zeroifnull(F.sum("clicks").over(baseline_window)))
        .filter(
            is_spike
            & (col("clicks") >= min_clicks)
            & (col("dates") >= first_eligible_day)
        )
        .withColumn("usual_clicks", col("week_clicks") / WEEK_DAYS)
        .drop("week_clicks")
    )


def publisher_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly publisher rankings by cost per qualified lead, with prior-week values."""
    dataset = Dataset(spark, data_dir)
    return rank_publishers_weekly(
        dataset.read("fact_history"), dataset.read("master_publisher")
    )


def hourly_trend_dense(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 6),
    last_day: date = date(2025, 3, 2),
) -> DataFrame:
    """Report a chart-ready hourly series per publisher, with missing hours filled with zeros."""
    return build_dense_hourly_series(
        Dataset(spark, data_dir).read("fact_history"), first_day, last_day
    )


def traffic_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    min_clicks: int = SPIKE_MIN_CLICKS,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Report hours in which a publisher's clicks far exceeded its baseline for that time of day."""
    return detect_click_spikes(
        Dataset(spark, data_dir).read("fact_history"), min_clicks, factor
    )
