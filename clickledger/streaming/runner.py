"""Run streaming queries with exactly-once writes to every target table.

On restart, Spark replays the unfinished micro-batch. Each table commits the latest batch ID
together with that batch's rows, so it can skip a batch it has already applied.
"""

from collections.abc import Callable, Collection
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickledger.functions.times import format_interval
from clickledger.operators.messages import parse_connector, parse_tracking
from clickledger.schemas import TOPIC_SCHEMA
from clickledger.session import SHUFFLE_PARTITIONS, setting, create_local_df
from clickledger.sources.database import DatabaseTable
from clickledger.sources.locations import read_stream
from clickledger.sources.merged import MergedTable
from clickledger.sources.versioned import Day, Progress, VersionedTable


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Without an `interval`, the query processes the available data and terminates; with one, it runs
    until stopped. `batch_size` limits a micro-batch, in messages for Kafka and in files otherwise.
    """

    interval: timedelta | None = None
    batch_size: int | None = None


AVAILABLE_NOW = Pace()
SINGLE_BATCH = Pace(batch_size=2**31 - 1)


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with idempotent write methods."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> Progress:
        """The progress marker a table stores when it commits this micro-batch."""
        return {f"stream:{self.stream_id}": self.number}

    def is_stored_in(self, table: VersionedTable | DatabaseTable) -> bool:
        """Return whether this micro-batch has already been committed to `table`."""
        last_batch_id = table.progress.get(f"stream:{self.stream_id}")
        return last_batch_id is not None and last_batch_id >= self.number

    def restore_state(self, table: VersionedTable) -> None:
        """Evaluate a replayed batch that `table` will skip, so the state store is still updated."""
        if self.is_stored_in(table):
            self.rows.count()

    def append(self, table: VersionedTable, df: DataFrame) -> None:
        """Append `df` to `table`."""
        if not self.is_stored_in(table):
            table.append(df, self.progress)
            table.fold()

    def replace(
        self, table: VersionedTable, df: DataFrame, days: Collection[Day] | None = None
    ) -> None:
        """Overwrite `table`, or only its partitions for `days`, with `df`."""
        if not self.is_stored_in(table):
            table.replace(df, days, self.progress)

    def merge(self, table: MergedTable, changes: DataFrame, **progress: object) -> None:
        """Merge `changes` into `table`."""
        if not self.is_stored_in(table):
            table.merge(changes, {**self.progress, **progress})


def read_tracking_stream(spark: SparkSession, topic: str, trigger: Pace) -> DataFrame:
    """Read a tracking topic as a stream of parsed messages."""
    return parse_tracking(read_stream(spark, topic, TOPIC_SCHEMA, trigger.batch_size))


def read_connector_stream(spark: SparkSession, topic: str, trigger: Pace) -> DataFrame:
    """Read a connector topic as a stream of parsed messages."""
    return parse_connector(read_stream(spark, topic, TOPIC_SCHEMA, trigger.batch_size))


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    checkpoint: str,
    trigger: Pace,
    output_mode: str = "append",
    shuffle_partitions: int | None = None,
) -> None:
    """Call `process_batch` on each micro-batch of `stream` and block until the query terminates.

    For streams with little state, set `shuffle_partitions` below the session default, because
    each partition writes a state file in every micro-batch.
    """
    spark = stream.sparkSession
    # The query ID and the batch IDs are both scoped to the checkpoint.
    stream_id: Future[str] = Future()
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda df, batch_id: process_batch(
                MicroBatch(df, stream_id.result(), batch_id)
            )
        )
    )
    if trigger.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(trigger.interval))
    with setting(
        spark,
        SHUFFLE_PARTITIONS,
        shuffle_partitions or spark.conf.get(SHUFFLE_PARTITIONS),
    ):
        query = writer.start()
    try:
        stream_id.set_result(str(query.id))
        query.awaitTermination()
    finally:
        query.stop()
    if not any("addBatch" in progress.durationMs for progress in query.recentProgress):
        # No micro-batch ran. Process an empty batch with ID -1 to initialize readable, empty tables.
        process_batch(
            MicroBatch(create_local_df(spark, [], stream.schema), str(query.id), -1)
        )
