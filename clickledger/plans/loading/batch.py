"""Batch writer that aggregates events newer than the watermark into one load of hourly facts."""

import logging
import sys
import threading
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickledger.functions.times import timestamp_literal
from clickledger.operators.hourly import batch_facts, track_measures
from clickledger.plans.loading.upkeep import copy_facts
from clickledger.plans.polling import (
    POLL_INTERVAL,
    DailyBatch,
    poll_until_stopped,
    replay_by_day,
)
from clickledger.schemas import (
    BATCH_SOURCE,
    EVENT_VALUE_COLUMNS,
    EVENTS_SCHEMA,
    JOBS_SCHEMA,
    LOG_SCHEMA,
)
from clickledger.session import scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import (
    ALL_SOURCES,
    DEFAULT_WATERMARK,
    WATERMARK_SCOPES,
    FactTable,
    append_load,
    open_daily_table,
    next_watermark,
    open_facts,
    build_watermark_progress,
    with_load_metadata,
    read_watermark,
)
from clickledger.sources.locations import read_table, make_table_reader
from clickledger.sources.versioned import Progress, VersionedTable, rebalance_by_day

logger = logging.getLogger(__name__)

SAMPLE_EVENTS = 5
# Each task writes one file per day, so loads spanning more than this are rebalanced by day first.
SHORT_LOAD_SPAN = timedelta(days=2)


@dataclass(frozen=True)
class Load:
    """Events newer than a watermark. `stamp` is the load timestamp, or None for an empty load."""

    events: DataFrame
    watermark: datetime
    stamp: datetime | None

    @classmethod
    def after(
        cls, watermark: datetime, log: DataFrame, max_event_time: datetime | None = None
    ) -> "Load":
        """Build the next load from `log`. Pass `max_event_time`, if known, to avoid a scan."""
        events = log.filter(col("created_at") > timestamp_literal(watermark)).select(
            *EVENT_VALUE_COLUMNS
        )
        max_event_time = max_event_time or events.agg(F.max("created_at")).first()[0]
        load_timestamp = (
            next_watermark(max_event_time)
            if max_event_time and max_event_time > watermark
            else None
        )
        # A live log keeps growing, so leave events after the load timestamp for the next load.
        return cls(
            events.filter(col("created_at") <= timestamp_literal(load_timestamp)),
            watermark,
            load_timestamp,
        )

    def facts(self, jobs: DataFrame) -> DataFrame:
        """Return the rows that this load appends to the fact table."""
        facts_df = with_load_metadata(
            batch_facts(self.events, jobs), BATCH_SOURCE, self.stamp
        )
        needs_rebalance = self.stamp and self.stamp - self.watermark > SHORT_LOAD_SPAN
        return rebalance_by_day(facts_df, col("dates")) if needs_rebalance else facts_df

    @property
    def progress(self) -> Progress:
        """The next watermark, which must be committed atomically with the rows."""
        return build_watermark_progress({BATCH_SOURCE: self.stamp})

    def report(self, row_count: int) -> int:
        """Log and return the number of rows written."""
        if self.stamp is None:
            logger.info("no events after %s", self.watermark)
        else:
            logger.info(
                "wrote %d fact rows from %s to %s",
                row_count,
                self.watermark,
                self.stamp,
            )
        return row_count


def load_new_events(
    log: DataFrame,
    jobs: DataFrame,
    facts: FactTable,
    watermark_scope: str = ALL_SOURCES,
    progress: Progress | None = None,
    max_event_time: datetime | None = None,
) -> int:
    """Append facts for events newer than the table's watermark and return the written row count.

    If the stream writer shares the table, pass the batch source as `watermark_scope`: the stream's
    processing-time timestamps would otherwise advance the watermark past unloaded events.
    """
    load = Load.after(read_watermark(facts, watermark_scope), log, max_event_time)
    if load.stamp is None:
        return load.report(0)
    return load.report(
        append_load(facts, load.facts(jobs), {**load.progress, **(progress or {})})
    )


def load_once(
    spark: SparkSession,
    log: str,
    jobs: str,
    facts: str,
    watermark_scope: str = ALL_SOURCES,
) -> int:
    """Append one load of hourly facts for the events that are newer than the watermark.

    Prints a sample of five events to stderr.
    """
    events_df = read_table(spark, log, EVENTS_SCHEMA)
    jobs_df = read_table(spark, jobs, JOBS_SCHEMA)
    table = open_facts(spark, facts)
    load = Load.after(read_watermark(table, watermark_scope), events_df)
    if load.stamp is None:
        return load.report(0)
    with redirect_stdout(sys.stderr):
        load.events.show(SAMPLE_EVENTS, truncate=40)
    return load.report(table.append(load.facts(jobs_df), load.progress))


def load_continuously(
    spark: SparkSession,
    log: str,
    jobs: str,
    facts: str,
    watermark_scope: str = ALL_SOURCES,
    interval: timedelta = POLL_INTERVAL,
    stop: threading.Event | None = None,
) -> None:
    """Poll the log until stopped, and append a load whenever it has new events."""
    table = open_facts(spark, facts)

    def poll() -> None:
        events_df = read_table(spark, log, EVENTS_SCHEMA)
        jobs_df = read_table(spark, jobs, JOBS_SCHEMA)
        load_new_events(events_df, jobs_df, table, watermark_scope)

    poll_until_stopped(poll, interval, stop)


def replay_loads(spark: SparkSession, log: str, jobs: str, facts: str) -> FactTable:
    """Replay the log, appending loads as if it had been polled at the end of each day."""
    table = open_facts(spark, facts)
    read_jobs = make_table_reader(spark, jobs, JOBS_SCHEMA)

    def load_batch(batch: DailyBatch) -> None:
        load_new_events(
            batch.rows,
            read_jobs(),
            table,
            ALL_SOURCES,
            batch.progress,
            batch.latest_event,
        )

    replay_by_day(
        read_table(spark, log, LOG_SCHEMA).drop("create_time"),
        table.progress,
        load_batch,
    )
    return table


def rebuild_facts(
    spark: SparkSession, log: str, jobs: str, facts: str
) -> VersionedTable:
    """Replace a Parquet fact table with a single load of the whole log."""
    load = Load.after(DEFAULT_WATERMARK, read_table(spark, log, EVENTS_SCHEMA))
    facts_df = load.facts(read_table(spark, jobs, JOBS_SCHEMA))
    table = open_daily_table(spark, facts)
    progress = {
        **build_watermark_progress(dict.fromkeys(WATERMARK_SCOPES)),
        **load.progress,
    }
    load.report(table.replace(facts_df, progress=progress, gather=False))
    return table


def batch_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load on a scratch copy of the fact history and return the new rows."""
    dataset = Dataset(spark, data_dir)
    facts_path = scratch_folder(spark, "facts")
    baseline_table = copy_facts(spark, dataset.location("fact_history"), facts_path)
    load_once(spark, dataset.location("tracking"), dataset.location("job"), facts_path)
    return open_daily_table(spark, facts_path).read_since(baseline_table.version)


def batch_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the whole log and return its rows."""
    dataset = Dataset(spark, data_dir)
    facts_path = scratch_folder(spark, "facts")
    return rebuild_facts(
        spark, dataset.location("tracking"), dataset.location("job"), facts_path
    ).read()


def batch_polling_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log with one poll per day and return the resulting facts."""
    dataset = Dataset(spark, data_dir)
    facts_path = scratch_folder(spark, "facts")
    return replay_loads(
        spark, dataset.location("tracking"), dataset.location("job"), facts_path
    ).read()


def hourly_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all twelve hourly measures of the log; the fact table stores only six."""
    return track_measures(Dataset(spark, data_dir).read("tracking"))
