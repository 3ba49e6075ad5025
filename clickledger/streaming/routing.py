"""Route tracking messages to tables for typed events, dead letters and late arrivals."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, octet_length, when

from clickledger.functions.measures import click_bid, sum_or_zero
from clickledger.functions.times import HOUR, day_of, floor_time
from clickledger.operators import messages
from clickledger.operators.merge import collect_days
from clickledger.schemas import ID_COLUMNS, POSITION_COLUMNS
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.merged import MergedTable, additive_rule
from clickledger.sources.versioned import VersionedTable
from clickledger.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_stream,
    read_tracking_stream,
)

logger = logging.getLogger(__name__)

ALLOWED_DELAY = HOUR
EVENT_FIELDS = ("ts", "custom_track", "bid", *ID_COLUMNS)
# `time_form` is set only for events that were recovered from dead letters.
EVENT_COLUMNS = (
    *POSITION_COLUMNS,
    "msg_time",
    "payload_bytes",
    "time_form",
    *EVENT_FIELDS,
)


def open_event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table of typed events, partitioned by the date of the broker timestamp."""
    return VersionedTable(spark, path, day=day_of("msg_time"))


def store_events(
    spark: SparkSession,
    topic: str,
    events: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> VersionedTable:
    """Append a typed event for every message, setting unparseable fields to null."""
    table = open_event_table(spark, events)
    stream = _as_events(read_tracking_stream(spark, topic, pace)).select(*EVENT_COLUMNS)
    run_stream(stream, lambda batch: batch.append(table, batch.rows), checkpoint, pace)
    return table


def split_dead_letters(
    spark: SparkSession,
    topic: str,
    events: str,
    dead_letters: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> tuple[VersionedTable, VersionedTable]:
    """Write valid messages as typed events and invalid ones as dead letters.

    Dead letters include the raw payload and the rejection reason.
    """
    event_table = open_event_table(spark, events)
    dead_letter_table = VersionedTable(spark, dead_letters)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as parsed_df:
            batch.append(
                event_table, messages.valid_events(parsed_df).select(*EVENT_COLUMNS)
            )
            batch.append(dead_letter_table, messages.dead_letters(parsed_df))

    stream = messages.clear_valid_payloads(
        _as_events(read_tracking_stream(spark, topic, pace))
    )
    run_stream(stream, process_batch, checkpoint, pace)
    return event_table, dead_letter_table


def replay_dead_letters(spark: SparkSession, dead_letters: str, events: str) -> int:
    """Move dead letters rejected only for their timestamp format to the event table."""
    event_table = open_event_table(spark, events)
    dead_letter_table = VersionedTable(spark, dead_letters)
    is_recovered = col("time_form").isNotNull()
    with cached(
        _as_events(messages.with_recovered_time(dead_letter_table.read()))
    ) as reparsed_df:
        recovered_df = reparsed_df.filter(is_recovered).select(*EVENT_COLUMNS)
        days = collect_days(recovered_df, event_table.day)
        if not days:
            return 0
        # Skip events already committed by a run that was interrupted between the two writes.
        existing_df = event_table.read(days).filter(is_recovered)
        with event_table.staging(
            recovered_df.join(existing_df, list(POSITION_COLUMNS), "left_anti")
        ) as staged:
            if staged.row_count:
                event_table.commit(staged)
        dead_letter_table.replace(
            messages.dead_letters(reparsed_df.filter(~is_recovered))
        )
    logger.info("recovered %d dead letters", staged.row_count)
    return staged.row_count


def route_late_messages(
    spark: SparkSession,
    topic: str,
    late: str,
    totals: str,
    checkpoint: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Copy late messages to a side table and maintain hourly totals of on-time and late messages.

    Lateness is measured against the broker timestamp, so unlike a watermark it does not depend
    on the order in which messages are read.
    """
    late_table = VersionedTable(spark, late)
    totals_table = MergedTable(
        spark, totals, additive_rule(["metric_time"]), day_of("metric_time")
    )
    is_late = col("msg_time") > col("created_at") + allowed_delay

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as events:
            batch.append(late_table, events.filter(is_late))
            batch.merge(totals_table, _aggregate_timeliness(events, is_late))

    stream = messages.valid_events(read_tracking_stream(spark, topic, pace))
    run_stream(stream, process_batch, checkpoint, pace)
    return totals_table


def _as_events(parsed_df: DataFrame) -> DataFrame:
    if "time_form" not in parsed_df.columns:
        parsed_df = parsed_df.withColumn("time_form", lit(None).cast("string"))
    return parsed_df.withColumnRenamed("created_at", "ts").withColumn(
        "payload_bytes", octet_length("payload")
    )


def _aggregate_timeliness(events: DataFrame, is_late: Column) -> DataFrame:
    return events.groupBy(floor_time(col("created_at"), HOUR).alias("metric_time")).agg(
        count_if(~is_late).alias("timely_messages"),
        count_if(is_late).alias("late_messages"),
        sum_or_zero(when(~is_late, click_bid())).alias("timely_spend"),
        sum_or_zero(when(is_late, click_bid())).alias("late_spend"),
    )


def stream_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message in the tracking topic into a typed event."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "typed")
    event_table = store_events(
        spark, topic, f"{work_dir}/events", f"{work_dir}/checkpoint"
    )
    return event_table.read().select(*POSITION_COLUMNS, *EVENT_FIELDS)


def stream_dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing status of each tracking message: 'ok' or its dead-letter reason."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "split")
    event_table, dead_letter_table = split_dead_letters(
        spark,
        topic,
        f"{work_dir}/events",
        f"{work_dir}/dead-letters",
        f"{work_dir}/checkpoint",
    )
    columns = (*POSITION_COLUMNS, "msg_time", "status", "payload_bytes")
    valid_df = event_table.read().withColumn("status", lit(messages.OK))
    rejected_df = dead_letter_table.read().withColumn(
        "payload_bytes", octet_length("payload")
    )
    return valid_df.select(*columns).union(rejected_df.select(*columns))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tracking topic's dead letters and return the recovered events."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "split")
    events_path = f"{work_dir}/events"
    dead_letters_path = f"{work_dir}/dead-letters"
    split_dead_letters(
        spark, topic, events_path, dead_letters_path, f"{work_dir}/checkpoint"
    )
    replay_dead_letters(spark, dead_letters_path, events_path)
    recovered_df = (
        open_event_table(spark, events_path).read().filter(col("time_form").isNotNull())
    )
    return recovered_df.select(*POSITION_COLUMNS, "time_form", *EVENT_FIELDS)


def stream_late_routing(
    spark: SparkSession, data_dir: str, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Return hourly counts and spend for on-time and late tracking messages."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "late")
    return route_late_messages(
        spark,
        topic,
        f"{work_dir}/late",
        f"{work_dir}/totals",
        f"{work_dir}/checkpoint",
        allowed_delay,
    ).read()
