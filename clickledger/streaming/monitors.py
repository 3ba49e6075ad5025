"""Streaming metrics from the tracking topic: traffic, costs, a leaderboard and spend alerts.

Per-publisher aggregates have low cardinality and fit in Spark's state store. Per-job and
per-campaign aggregates keep growing, so their running totals are stored in tables partitioned
by day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    row_number,
    when,
    zeroifnull,
)

from clickledger.functions.measures import click_bid, is_track, sum_or_zero, track_count
from clickledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    as_zoned,
    day_of,
    format_interval,
)
from clickledger.operators.hourly import event_measures
from clickledger.operators.lookup import semi_join_filter
from clickledger.operators.masters import with_publisher_name
from clickledger.operators.merge import collect_days, filter_by_keys, sum_by_key
from clickledger.operators.messages import valid_events
from clickledger.plans.dashboard.views import unit_costs
from clickledger.schemas import CLICK, CONVERSION, PUBLISHERS_SCHEMA
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import open_daily_table
from clickledger.sources.locations import read_table
from clickledger.sources.merged import MergedTable, additive_rule, upsert_rule
from clickledger.sources.versioned import VersionedTable
from clickledger.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_stream,
    read_tracking_stream,
)

TRAFFIC_WINDOW, TRAFFIC_SLIDE = HOUR, 15 * MINUTE
LEADERBOARD_SIZE = 20
DAILY_CAP = 100.0

# Tasks pre-aggregate messages, so only one row per publisher and window reaches the state store.
PUBLISHER_STATE_PARTITIONS = 8
JOB_DAY_KEY = ("dates", "job_id")
CAMPAIGN_DAY_KEY = ("campaign_id", "dates")
CAMPAIGN_SECOND_KEY = (*CAMPAIGN_DAY_KEY, "created_at")

# Sum prices as decimals: with doubles, 1,000 clicks at 0.10 would add up to less than 100.
_PRICE = "decimal(24, 12)"
_SUM_OF_PRICES = "decimal(38, 12)"


def keep_traffic(
    spark: SparkSession,
    topic: str,
    traffic: str,
    checkpoint: str,
    window: timedelta = TRAFFIC_WINDOW,
    slide: timedelta = TRAFFIC_SLIDE,
    allowed_lateness: timedelta | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Upsert clicks, applications and spend per publisher and sliding window."""
    merge_rule = upsert_rule(["window_start", "publisher_id"])
    table = MergedTable(spark, traffic, merge_rule, day_of("window_start"))
    measures = [
        track_count(CLICK).alias("clicks"),
        track_count(CONVERSION).alias("applications"),
        sum_or_zero(click_bid()).alias("spend"),
    ]
    events = valid_events(read_tracking_stream(spark, topic, pace))
    windowed_df = _aggregate_publisher_windows(
        events, window, slide, allowed_lateness, measures
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.restore_state(table)
        batch.merge(table, batch.rows)

    run_stream(
        windowed_df,
        process_batch,
        checkpoint,
        pace,
        "update",
        PUBLISHER_STATE_PARTITIONS,
    )
    return table


def keep_costs(
    spark: SparkSession,
    topic: str,
    publishers: str,
    costs: str,
    checkpoint: str,
    allowed_lateness: timedelta | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Upsert each publisher's daily spend and cost per click, application and qualified lead."""
    table = MergedTable(spark, costs, upsert_rule(["publisher_id", "dates"]))
    events = valid_events(read_tracking_stream(spark, topic, pace))
    daily_df = _aggregate_publisher_windows(
        events, DAY, DAY, allowed_lateness, event_measures()
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.restore_state(table)
        with cached(batch.rows) as updates_df:
            costs_df = with_publisher_name(
                updates_df, read_table(spark, publishers, PUBLISHERS_SCHEMA)
            ).select(
                "publisher_id",
                "publisher_name",
                day_of("window_start").alias("dates"),
                col("spend_hour").alias("total_spend"),
                *unit_costs(),
            )
            batch.merge(table, costs_df)

    run_stream(
        daily_df, process_batch, checkpoint, pace, "update", PUBLISHER_STATE_PARTITIONS
    )
    return table


def keep_leaderboard(
    spark: SparkSession,
    topic: str,
    leaderboard: str,
    checkpoint: str,
    places: int = LEADERBOARD_SIZE,
    pace: Pace = AVAILABLE_NOW,
) -> VersionedTable:
    """Maintain a daily leaderboard of the top jobs by click count.

    Counts never decrease, so only the current top jobs and those in the micro-batch need ranking.
    """
    counts_table = MergedTable(
        spark, f"{checkpoint}/job-days", additive_rule(JOB_DAY_KEY)
    )
    leaderboard_table = open_daily_table(spark, leaderboard)
    rank_window = Window.partitionBy("dates").orderBy(desc("total_clicks"), "job_id")
    rank = row_number().over(rank_window)

    def process_batch(batch: MicroBatch) -> None:
        batch_counts = batch.rows.groupBy(
            day_of("created_at").alias("dates"), "job_id"
        ).agg(
            track_count(CLICK).alias("total_clicks"),
            track_count(CONVERSION).alias("total_apps"),
        )
        with cached(batch_counts):
            batch.merge(counts_table, batch_counts)
            days, candidates = collect_days(
                batch_counts, counts_table.day
            ), batch_counts.select(*JOB_DAY_KEY)
            if leaderboard_table.exists:
                candidates = candidates.union(
                    leaderboard_table.read(days).select(*JOB_DAY_KEY)
                )
            # Spark also applies the `place` limit before the shuffle, so no task gets a whole day.
            top_jobs = (
                counts_table.read(days, semi_join_filter(candidates, JOB_DAY_KEY))
                .filter(col("total_clicks") > 0)
                .select(
                    "dates", rank.alias("place"), "job_id", "total_clicks", "total_apps"
                )
                .filter(col("place") <= places)
            )
            batch.replace(leaderboard_table, top_jobs, days)

    events = valid_events(read_tracking_stream(spark, topic, pace))
    job_events = events.filter(col("job_id").isNotNull() & is_track(CLICK, CONVERSION))
    run_stream(job_events, process_batch, checkpoint, pace)
    return leaderboard_table


def compute_spend_per_second(events: DataFrame) -> DataFrame:
    """Sum spend per campaign and second as a decimal (`exact`) and a double residual (`rest`)."""
    decimal_bid = zeroifnull(col("bid").try_cast(_PRICE)).cast(_SUM_OF_PRICES)
    paid_clicks = events.filter(
        (click_bid() > 0) & col("campaign_id").isNotNull()
    ).select(
        "campaign_id",
        day_of("created_at").alias("dates"),
        "created_at",
        decimal_bid.alias("exact"),
        (col("bid") - decimal_bid.cast("double")).alias("rest"),
    )
    return sum_by_key(paid_clicks, CAMPAIGN_SECOND_KEY)


def build_cap_alerts(spend: DataFrame, cap: float) -> DataFrame:
    """Find when each campaign's daily spend reached `cap`.

    `spend` is the output of `compute_spend_per_second`. Null timestamps sort last.
    """
    day_window = Window.partitionBy(*CAMPAIGN_DAY_KEY).orderBy(
        asc_nulls_last("created_at")
    )
    running_total = F.sum("exact").over(day_window).cast("double") + F.sum("rest").over(
        day_window
    )
    return (
        spend.withColumn("so_far", running_total)
        .filter(col("so_far") >= cap)
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(
            F.min("created_at").alias("reached_at"),
            F.min("so_far").alias("spend_at_alert"),
            F.max("so_far").alias("day_spend"),
        )
    )


def keep_spend_alerts(
    spark: SparkSession,
    topic: str,
    alerts: str,
    checkpoint: str,
    cap: float = DAILY_CAP,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Upsert one alert per campaign and day whose spend has reached `cap`.

    A late click can move an alert earlier but never later, so spend is stored per second up to
    the alert, and under a null timestamp after it. Aggregating per second also bounds skew: even
    the largest campaign has at most 86,400 rows per day in a window partition.
    """
    spend_table = MergedTable(
        spark, f"{checkpoint}/spend", additive_rule(CAMPAIGN_SECOND_KEY)
    )
    alerts_table = MergedTable(spark, alerts, upsert_rule(CAMPAIGN_DAY_KEY))
    event_time = col("created_at")

    def process_batch(batch: MicroBatch) -> None:
        with cached(compute_spend_per_second(batch.rows)) as batch_spend:
            changes = batch_spend
            if alerts_table.days():
                existing_alerts = filter_by_keys(
                    alerts_table, batch_spend, CAMPAIGN_DAY_KEY
                )
                joined_df = batch_spend.join(
                    existing_alerts, list(CAMPAIGN_DAY_KEY), "left"
                )
                bucket_time = when(event_time > col("reached_at"), None).otherwise(
                    event_time
                )
                changes = joined_df.withColumn("created_at", bucket_time).select(
                    batch_spend.columns
                )
            batch.merge(spend_table, sum_by_key(changes, CAMPAIGN_SECOND_KEY))
            batch.merge(
                alerts_table,
                build_cap_alerts(
                    filter_by_keys(spend_table, batch_spend, CAMPAIGN_DAY_KEY), cap
                ),
            )

    run_stream(
        valid_events(read_tracking_stream(spark, topic, pace)),
        process_batch,
        checkpoint,
        pace,
    )
    return alerts_table


def _aggregate_publisher_windows(
    events: DataFrame,
    window: timedelta,
    slide: timedelta,
    allowed_lateness: timedelta | None,
    measures: list[Column],
) -> DataFrame:
    """Build a stateful aggregation by event-time window and publisher.

    By default, window state is retained indefinitely. With `allowed_lateness`, a watermark evicts
    the state of older windows, and late messages for those windows are dropped.
    """
    timestamped_df = events.withColumn("event_time", as_zoned(col("created_at")))
    if allowed_lateness is not None:
        timestamped_df = timestamped_df.withWatermark(
            "event_time", format_interval(allowed_lateness)
        )
    time_window = F.window(
        "event_time", format_interval(window), format_interval(slide)
    )
    return (
        timestamped_df.groupBy(time_window, "publisher_id")
        .agg(*measures)
        .select(
            as_utc(col("window.start")).alias("window_start"),
            as_utc(col("window.end")).alias("window_end"),
            "*",
        )
        .drop("window")
    )


def stream_sliding_traffic(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = TRAFFIC_WINDOW,
    slide: timedelta = TRAFFIC_SLIDE,
) -> DataFrame:
    """Return traffic per publisher, by default in one-hour windows sliding every 15 minutes."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "live")
    return keep_traffic(
        spark, topic, f"{work_dir}/traffic", f"{work_dir}/checkpoint", window, slide
    ).read()


def stream_marketing_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's daily spend and unit costs, computed from the tracking topic."""
    inputs = map(
        Dataset(spark, data_dir).location, ("tracking_topic", "master_publisher")
    )
    work_dir = scratch_folder(spark, "live")
    return keep_costs(
        spark, *inputs, f"{work_dir}/costs", f"{work_dir}/checkpoint"
    ).read()


def stream_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 jobs by click count from the tracking topic."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "live")
    return keep_leaderboard(
        spark, topic, f"{work_dir}/leaderboard", f"{work_dir}/checkpoint"
    ).read()


def stream_campaign_spend_alerts(
    spark: SparkSession, data_dir: str, cap: float = DAILY_CAP
) -> DataFrame:
    """Return each campaign and day whose spend reached `cap`, with the time it was reached."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "live")
    return keep_spend_alerts(
        spark, topic, f"{work_dir}/alerts", f"{work_dir}/checkpoint", cap
    ).read()
