"""A topic producer that tracks its position in the source log."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from clickledger.functions.times import as_utc, timestamp_literal
from clickledger.sources.locations import is_kafka, kafka_options
from clickledger.sources.versioned import Progress, VersionedTable

logger = logging.getLogger(__name__)


class Outbox:
    """Publishes messages whose `position` is after the committed position, then advances it.

    File-backed topics commit messages and position atomically, giving exactly-once delivery.
    Kafka delivery is at-least-once: the position is committed under `state` after the broker
    acknowledges the messages, so a failure between the two steps resends them.
    """

    def __init__(
        self, spark: SparkSession, topic: str, start: datetime, state: str | None = None
    ):
        if is_kafka(topic) and not state:
            raise ValueError(
                "a Kafka topic needs a state folder for the sender's position"
            )
        self._topic = topic
        self._start = start
        self.table = VersionedTable(spark, state if is_kafka(topic) else topic)

    def position(self, progress: Progress | None = None) -> datetime:
        """Return the latest published position, optionally as of an earlier table `progress`."""
        stored_position = (self.table.progress if progress is None else progress).get(
            "position"
        )
        return (
            datetime.fromisoformat(stored_position) if stored_position else self._start
        )

    def publish(self, messages_df: DataFrame, progress: Progress | None = None) -> int:
        """Publish the new messages in `messages_df` (payload, position) and return their count."""
        self.table.refresh()
        last_position = self.position()
        metrics = Observation()
        new_df = messages_df.filter(
            col("position") > timestamp_literal(last_position)
        ).observe(
            metrics, count("*").alias("count"), F.max("position").alias("position")
        )

        def build_progress() -> Progress:
            position = metrics.get["position"] or last_position
            return {
                "position": position.isoformat(),
                "sent": metrics.get["count"],
                **(progress or {}),
            }

        payload = col("payload").cast("binary")
        if is_kafka(self._topic):
            options = kafka_options(self._topic, "topic")
            new_df.select(payload.alias("value")).write.save(
                format="kafka", mode="append", **options
            )
            if metrics.get["count"] or progress:
                self.table.record(build_progress())
        else:
            # Each published batch gets its own topic partition, so offsets need no coordination.
            records_df = new_df.select(
                lit(self.table.version).cast("long").alias("msg_partition"),
                monotonically_increasing_id().alias("msg_offset"),
                as_utc(current_timestamp()).alias("msg_time"),
                payload.alias("payload"),
            )
            with self.table.staging(records_df) as staged:
                if staged.row_count or progress or not self.table.exists:
                    self.table.commit(staged, build_progress())
        logger.info(
            "sent %d messages; the position is %s",
            metrics.get["count"],
            self.position(),
        )
        return metrics.get["count"]
