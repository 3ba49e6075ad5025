"""Reports on the batch writer's watermark: load progress and skipped events."""

from collections.abc import Iterable, Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clickledger.functions.times import SECOND, day_of, floor_time, timestamp_literal
from clickledger.schemas import DATE, TIME, make_schema
from clickledger.session import create_local_df
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import DEFAULT_WATERMARK, scan_watermarks, next_watermark

_POLL_STATE_SCHEMA = make_schema(poll_date=DATE, watermark=TIME, newest_loaded=TIME)


def compute_watermark_status(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Return the current watermark, pending row count and next watermark, per writer and overall."""
    max_event_time = F.max("created_at")
    statuses = []
    for scope, stored_watermark in scan_watermarks(facts).items():
        watermark = timestamp_literal(stored_watermark or DEFAULT_WATERMARK)
        pending_count = count_if(col("created_at") > watermark)
        new_watermark = when(
            pending_count > 0, floor_time(max_event_time, SECOND) + SECOND
        ).otherwise(watermark)
        statuses.append(
            struct(
                lit(scope).alias("scope"),
                watermark.alias("watermark"),
                pending_count.alias("pending_rows"),
                max_event_time.alias("log_latest"),
                new_watermark.alias("next_watermark"),
            )
        )
    return log.agg(array(*statuses).alias("statuses")).select(inline("statuses"))


def find_lost_events(log: DataFrame) -> DataFrame:
    """Find events that daily polls never load, with the watermark in effect and the reason.

    'rounding' marks an event that was newer than all loaded events but was skipped because the
    watermark is rounded up to the next second. A poll's watermark depends only on the maximum
    event time of each earlier day, so two passes over the log are enough to simulate all polls.
    """
    events = log.withColumn("poll_date", day_of("written_at"))
    daily_max_times = events.groupBy("poll_date").agg(F.max("created_at")).collect()
    # One row per calendar day, regardless of log size.
    polls = create_local_df(
        log.sparkSession, _poll_states(sorted(daily_max_times)), _POLL_STATE_SCHEMA
    )
    created_at = col("created_at")
    reason = (
        when(created_at.isNull(), "no_time")
        .when(created_at > col("newest_loaded"), "rounding")
        .otherwise("late")
    )
    return (
        events.join(broadcast(polls), "poll_date")
        .filter(created_at.isNull() | (created_at <= col("watermark")))
        .select(
            "create_time",
            "created_at",
            "written_at",
            "custom_track",
            "bid",
            "watermark",
            reason.alias("reason"),
        )
        .distinct()
    )


def _poll_states(
    daily_max_times: Iterable[tuple[date, datetime | None]],
) -> Iterator[tuple]:
    """Yield the date, watermark and latest loaded event time at the start of each daily poll."""
    watermark = DEFAULT_WATERMARK
    max_loaded_time = None
    for day, max_event_time in daily_max_times:
        yield day, watermark, max_loaded_time
        if max_event_time and max_event_time > watermark:
            watermark = next_watermark(max_event_time)
            max_loaded_time = max_event_time


def cdc_watermark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fact history writer's progress in loading the log."""
    dataset = Dataset(spark, data_dir)
    return compute_watermark_status(
        dataset.read("fact_history"), dataset.read("tracking")
    )


def watermark_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log events permanently skipped by the batch writer's watermark."""
    return find_lost_events(Dataset(spark, data_dir).read("tracking"))
