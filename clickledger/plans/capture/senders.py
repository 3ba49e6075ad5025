"""Publish log events to the topics through the polling producer and the CDC connector."""

import logging
import threading
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, from_json, inline, lit
from pyspark.sql.types import StructType

from clickledger.functions.times import timestamp_literal
from clickledger.functions.timeuuid import timeuuid_time
from clickledger.operators.messages import (
    CONNECTOR_FIELDS,
    TRACKING_FIELDS,
    connector_payload,
    tracking_payload,
)
from clickledger.plans.polling import (
    POLL_INTERVAL,
    WRITTEN_THROUGH_KEY,
    poll_until_stopped,
    replay_by_day,
)
from clickledger.schemas import (
    DATE,
    EVENTS_SCHEMA,
    ID_COLUMNS,
    LOG_SCHEMA,
    LONG,
    TIME,
    TOPIC_SCHEMA,
    make_schema,
)
from clickledger.session import scratch_folder, create_local_df
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_new_files, read_table
from clickledger.sources.outbox import Outbox

logger = logging.getLogger(__name__)

# Starting position (exclusive) for a producer or connector with no saved position.
INITIAL_POSITION = datetime(2022, 1, 1)
CONNECTOR_INTERVAL = timedelta(seconds=1)

POLLS_SCHEMA = make_schema(
    poll_date=DATE, sent=LONG, position_before=TIME, position_after=TIME
)


def build_producer_messages(log: DataFrame) -> DataFrame:
    """Build a tracking message for each row with a `custom_track`, using event time as its position."""
    return log.filter(col("custom_track").isNotNull()).select(
        tracking_payload().alias("payload"), col("created_at").alias("position")
    )


def export_new_events(spark: SparkSession, log: str, outbox: Outbox) -> int:
    """Run one connector poll, publishing distinct events whose key timestamp is after its position.

    No store supports predicate pushdown on that timestamp, so the poll skips files read by earlier
    polls. Keys without a timestamp are counted in the same scan.
    """
    outbox.table.refresh()
    prev_checkpoint = outbox.table.progress.get("files")
    events, checkpoint = read_new_files(spark, log, EVENTS_SCHEMA, prev_checkpoint)
    if checkpoint and checkpoint == prev_checkpoint:
        return 0
    position = col("position")
    observation = Observation()
    messages = (
        events.withColumn("position", timeuuid_time(col("create_time")))
        .filter(coalesce(position > timestamp_literal(outbox.position()), lit(True)))
        .distinct()
        .observe(observation, count_if(position.isNull()).alias("bad"))
        .select(connector_payload().alias("payload"), position)
    )
    sent_count = outbox.publish(messages, checkpoint and {"files": checkpoint})
    if invalid_key_count := observation.get.get("bad"):
        logger.warning(
            "%d keys are no TimeUUIDs; their events cannot be exported",
            invalid_key_count,
        )
    return sent_count


def produce_once(
    spark: SparkSession, log: str, topic: str, state: str | None = None
) -> int:
    """Publish the log rows whose event time is after the producer's position."""
    outbox = Outbox(spark, topic, INITIAL_POSITION, state)
    return outbox.publish(
        build_producer_messages(read_table(spark, log, EVENTS_SCHEMA))
    )


def produce_continuously(
    spark: SparkSession,
    log: str,
    topic: str,
    state: str | None = None,
    interval: timedelta = POLL_INTERVAL,
    stop: threading.Event | None = None,
) -> None:
    """Poll the log until stopped, and publish its new rows as tracking messages."""
    outbox = Outbox(spark, topic, INITIAL_POSITION, state)
    poll_until_stopped(
        lambda: outbox.publish(
            build_producer_messages(read_table(spark, log, EVENTS_SCHEMA))
        ),
        interval,
        stop,
    )


def replay_producer(
    spark: SparkSession, log: str, topic: str, state: str | None = None
) -> DataFrame:
    """Replay the log to the topic with one poll at the end of each day; return the poll history."""
    outbox = Outbox(spark, topic, INITIAL_POSITION, state)
    replay_by_day(
        read_table(spark, log, LOG_SCHEMA).drop("create_time"),
        outbox.table.progress,
        lambda batch: outbox.publish(
            build_producer_messages(batch.rows), batch.progress
        ),
    )
    polls = [
        (
            datetime.fromisoformat(after[WRITTEN_THROUGH_KEY]).date(),
            after["sent"],
            outbox.position(before),
            outbox.position(after),
        )
        for before, after in pairwise([{}, *outbox.table.history()])
        if after.get(WRITTEN_THROUGH_KEY) != before.get(WRITTEN_THROUGH_KEY)
    ]
    return create_local_df(spark, polls, POLLS_SCHEMA)


def export_once(
    spark: SparkSession,
    log: str,
    topic: str,
    state: str | None = None,
    start: datetime = INITIAL_POSITION,
) -> int:
    """Publish the events whose key timestamp is after the connector's position."""
    return export_new_events(spark, log, Outbox(spark, topic, start, state))


def export_continuously(
    spark: SparkSession,
    log: str,
    topic: str,
    state: str | None = None,
    start: datetime = INITIAL_POSITION,
    interval: timedelta = CONNECTOR_INTERVAL,
    stop: threading.Event | None = None,
) -> None:
    """Poll the log until stopped, and publish its new events as connector messages."""
    outbox = Outbox(spark, topic, start, state)
    poll_until_stopped(lambda: export_new_events(spark, log, outbox), interval, stop)


def _with_parsed_payload(messages: DataFrame, fields: StructType) -> DataFrame:
    payload = col("payload").cast("string")
    return messages.select(
        payload.alias("payload"), inline(array(from_json(payload, fields)))
    )


def producer_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from the producer's first poll, with their parsed payload fields."""
    topic = scratch_folder(spark, "topic")
    produce_once(spark, Dataset(spark, data_dir).location("tracking"), topic)
    messages = _with_parsed_payload(
        read_table(spark, topic, TOPIC_SCHEMA), TRACKING_FIELDS
    )
    return messages.withColumn("bid", col("bid").cast("int"))


def producer_polling_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's message count and position for each daily poll of the log."""
    log = Dataset(spark, data_dir).location("tracking")
    return replay_producer(spark, log, scratch_folder(spark, "topic"))


def connector_incremental_export(
    spark: SparkSession, data_dir: str, position: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Return the messages the connector exports after `position`, with their parsed payload fields."""
    topic = scratch_folder(spark, "topic")
    export_once(
        spark, Dataset(spark, data_dir).location("tracking"), topic, start=position
    )
    return _with_parsed_payload(
        read_table(spark, topic, TOPIC_SCHEMA), CONNECTOR_FIELDS
    ).select(
        "create_time",
        timeuuid_time(col("create_time")).alias("key_time"),
        "payload",
        col("created_at").alias("created_at_ms"),
        "custom_track",
        "bid",
        *ID_COLUMNS,
    )
