"""Incremental log extracts: by watermark alone, or with a lookback window for late events."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from clickledger.functions.times import HOUR, day_of, timestamp_literal
from clickledger.plans.polling import DailyBatch, replay_by_day
from clickledger.schemas import (
    BATCH_SOURCE,
    DATE,
    EVENTS_SCHEMA,
    FACTS_SCHEMA,
    LOG_SCHEMA,
)
from clickledger.session import scratch_folder, create_local_df
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import DEFAULT_WATERMARK, scan_watermarks
from clickledger.sources.locations import read_table
from clickledger.sources.versioned import Progress, VersionedTable

logger = logging.getLogger(__name__)

OVERLAP = 6 * HOUR
LOG_COPY_SCHEMA = StructType([*EVENTS_SCHEMA, StructField("poll_date", DATE)])


def extract_events(
    spark: SparkSession, log: str, facts: str, staging: str
) -> VersionedTable:
    """Overwrite the staging table with events newer than the batch writer's watermark."""
    watermark = (
        scan_watermarks(read_table(spark, facts, FACTS_SCHEMA))[BATCH_SOURCE]
        or DEFAULT_WATERMARK
    )
    pending = (
        read_table(spark, log, EVENTS_SCHEMA)
        .filter(col("created_at") > timestamp_literal(watermark))
        .withColumnRenamed("created_at", "ts")
        .select(
            "ts",
            "job_id",
            "custom_track",
            "bid",
            "campaign_id",
            "group_id",
            "publisher_id",
        )
    )
    table = VersionedTable(spark, staging)
    logger.info("extracted %d events after %s", table.replace(pending), watermark)
    return table


def copy_new_events(
    events: DataFrame,
    copy: VersionedTable,
    overlap: timedelta,
    progress: Progress | None = None,
) -> int:
    """Append events missing from `copy`, looking back `overlap` from its latest event time.

    Duplicates share an event time, so the anti-join only needs keys in the lookback window.
    """
    watermark = copy.progress.get("newest_event")
    new_events = events.filter(col("created_at").isNotNull()).distinct()
    if watermark:
        watermark = datetime.fromisoformat(watermark)
        in_window = col("created_at") > timestamp_literal(watermark - overlap)
        existing = copy.read(
            day for day in copy.days() if day >= (watermark - overlap).date()
        )
        new_events = new_events.filter(in_window).join(
            existing.filter(in_window), "create_time", "left_anti"
        )
    observation = Observation()
    with copy.staging(
        new_events.observe(observation, F.max("created_at").alias("newest"))
    ) as staged:
        if staged.row_count:
            watermark = max(filter(None, [watermark, observation.get["newest"]]))
        copy.commit(
            staged,
            {"newest_event": watermark and watermark.isoformat(), **(progress or {})},
        )
    return staged.row_count


def copy_log(
    spark: SparkSession, log: str, copy: str, overlap: timedelta = OVERLAP
) -> VersionedTable:
    """Copy the log using one poll per day with a lookback window, deduplicating events."""
    table = VersionedTable(spark, copy, day=day_of("created_at"))

    def copy_batch(batch: DailyBatch) -> None:
        events = batch.rows.withColumn("poll_date", day_of("written_at")).select(
            LOG_COPY_SCHEMA.names
        )
        logger.info(
            "copied %d events", copy_new_events(events, table, overlap, batch.progress)
        )

    replay_by_day(read_table(spark, log, LOG_SCHEMA), table.progress, copy_batch)
    if not table.exists:
        table.append(create_local_df(spark, [], LOG_COPY_SCHEMA))
    return table


def cdc_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the events newer than the batch writer's watermark."""
    dataset = Dataset(spark, data_dir)
    staging = scratch_folder(spark, "extract")
    return extract_events(
        spark, dataset.location("tracking"), dataset.location("fact_history"), staging
    ).read()


def cdc_overlap_dedup(
    spark: SparkSession, data_dir: str, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return the log copy built by overlapping daily polls, with each event's poll date."""
    log = Dataset(spark, data_dir).location("tracking")
    return copy_log(spark, log, scratch_folder(spark, "log-copy"), overlap).read()
