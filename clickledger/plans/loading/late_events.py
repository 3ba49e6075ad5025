"""Fact tables that include late-arriving events, which the batch watermark permanently skips."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from clickledger.functions.measures import click_bid, is_track, sum_or_zero
from clickledger.functions.times import day_of, timestamp_literal
from clickledger.operators.hourly import hourly_totals
from clickledger.plans.polling import DailyBatch, replay_by_day
from clickledger.schemas import (
    CLICK,
    CONVERSION,
    FACT_KEY,
    FACTS_SCHEMA,
    LOG_SCHEMA,
    MEASURES,
)
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import open_daily_table
from clickledger.sources.locations import read_table
from clickledger.sources.merged import MergedTable, additive_rule
from clickledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def upsert_facts(
    spark: SparkSession, log: str, history: str, facts: str
) -> MergedTable:
    """Upsert each daily batch into a table with one row per fact key, seeded from `history`.

    Progress is tracked by write time, not event time, so events count however late they arrive.
    Duplicates of an event share a write time, so deduplicating within each batch is sufficient.
    """
    table = MergedTable(spark, facts, additive_rule(FACT_KEY))
    if not table.exists:
        history_df = read_table(spark, history, FACTS_SCHEMA).filter(
            col("dates").isNotNull()
        )
        table.merge(
            history_df.groupBy(*FACT_KEY).agg(
                *(sum_or_zero(name).alias(name) for name in MEASURES)
            )
        )

    def upsert_batch(batch: DailyBatch) -> None:
        table.merge(hourly_totals(batch.rows.distinct()), batch.progress)

    events = read_table(spark, log, LOG_SCHEMA).filter(col("created_at").isNotNull())
    replay_by_day(events, table.progress, upsert_batch)
    return table


def compute_late_event_impact(events: DataFrame, was_reported: Column) -> DataFrame:
    """Aggregate `events` into hourly facts, with measures before and after late arrivals."""
    return hourly_totals(
        events,
        count_if(~was_reported).alias("late_rows"),
        count_if(was_reported & is_track(CLICK)).alias("clicks_before"),
        count_if(is_track(CLICK)).alias("clicks_after"),
        count_if(was_reported & is_track(CONVERSION)).alias("applications_before"),
        count_if(is_track(CONVERSION)).alias("applications_after"),
        sum_or_zero(when(was_reported, click_bid())).alias("spend_before"),
        sum_or_zero(click_bid()).alias("spend_after"),
    )


def restate_facts(
    spark: SparkSession, log: str, facts: str, restatements: str, closed_at: datetime
) -> VersionedTable:
    """Restate the facts reported at `closed_at` to include late events, and record the changes.

    The first run stores the facts as reported. A day is rewritten only if it has gained late rows
    since the last run.
    """
    fact_table = open_daily_table(spark, facts)
    restatement_table = open_daily_table(spark, restatements)
    period_events = read_table(spark, log, LOG_SCHEMA).filter(
        col("created_at") < timestamp_literal(closed_at)
    )
    was_reported = col("written_at") < timestamp_literal(closed_at)
    if not fact_table.exists:
        reported_facts = hourly_totals(period_events.filter(was_reported))
        fact_table.replace(
            reported_facts, progress={"closed_at": closed_at.isoformat()}
        )
    if fact_table.progress.get("closed_at") != closed_at.isoformat():
        raise ValueError(f"{facts} does not hold the facts reported at {closed_at}")

    late_counts = dict(
        period_events.filter(~was_reported)
        .groupBy(day_of("created_at"))
        .count()
        .collect()
    )
    progress = {"late_rows": {str(day): count for day, count in late_counts.items()}}
    previous_counts = fact_table.progress.get("late_rows", {})
    days = [
        day
        for day, count in late_counts.items()
        if previous_counts.get(str(day)) != count
    ]
    logger.info("%d days have new late rows", len(days))
    affected_events = period_events.filter(day_of("created_at").isin(days))
    with cached(compute_late_event_impact(affected_events, was_reported)) as impact_df:
        if restatement_table.progress != progress:
            restatement_table.replace(
                impact_df.filter(col("late_rows") > 0).drop(*MEASURES), days, progress
            )
        # Commit the fact table last: its progress determines which days a rerun must restate.
        if days:
            fact_table.replace(impact_df.select(*FACT_KEY, *MEASURES), days, progress)
    return restatement_table


def facts_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact key after upserting the whole log on top of the fact history."""
    dataset = Dataset(spark, data_dir)
    facts_path = scratch_folder(spark, "facts")
    return upsert_facts(
        spark,
        dataset.location("tracking"),
        dataset.location("fact_history"),
        facts_path,
    ).read()


def facts_late_restatement(
    spark: SparkSession, data_dir: str, closed_at: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Return the closed hours affected by late events, with before and after measures."""
    log_path = Dataset(spark, data_dir).location("tracking")
    scratch_dir = scratch_folder(spark, "restatement")
    return restate_facts(
        spark,
        log_path,
        f"{scratch_dir}/facts",
        f"{scratch_dir}/restatements",
        closed_at,
    ).read()
