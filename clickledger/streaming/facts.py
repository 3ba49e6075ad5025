"""Streaming jobs that append or incrementally update hourly facts from the tracking topic."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickledger.operators.hourly import bid_count, hourly_totals, stream_facts
from clickledger.operators.masters import with_company
from clickledger.operators.merge import sum_by_key
from clickledger.operators.messages import valid_events
from clickledger.plans.capture.senders import produce_once
from clickledger.plans.dashboard.views import job_funnel
from clickledger.schemas import FACT_KEY, JOBS_SCHEMA, MEASURES, STREAM_SOURCE
from clickledger.session import scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import (
    FactTable,
    append_load,
    open_facts,
    build_watermark_progress,
    with_load_metadata,
    utc_now,
)
from clickledger.sources.locations import read_table
from clickledger.sources.merged import MergedTable, additive_rule
from clickledger.sources.versioned import rebalance_by_day
from clickledger.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    run_stream,
    read_tracking_stream,
)

logger = logging.getLogger(__name__)

COMPANY_HOUR_KEY = ("company_id", "dates", "hours")


def append_facts(
    spark: SparkSession,
    topic: str,
    facts: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    clock: Callable[[], datetime] = utc_now,
) -> FactTable:
    """Append each micro-batch's hourly facts to the fact table.

    Every message is counted. Those without a parseable timestamp produce rows with null `dates`.
    """
    table = open_facts(spark, facts)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_stored_in(table) or batch.rows.isEmpty():
            return
        load_time = clock()
        facts_df = rebalance_by_day(stream_facts(batch.rows), col("dates"))
        load_df = with_load_metadata(facts_df, STREAM_SOURCE, load_time)
        progress = {
            **batch.progress,
            **build_watermark_progress({STREAM_SOURCE: load_time}),
        }
        row_count = append_load(table, load_df, progress)
        logger.info("micro-batch %d appended %d fact rows", batch.number, row_count)

    run_stream(
        read_tracking_stream(spark, topic, pace).drop("payload"),
        process_batch,
        checkpoint,
        pace,
    )
    return table


def keep_hourly_facts(
    spark: SparkSession,
    topic: str,
    facts: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Maintain one up-to-date row per fact key, however late messages arrive.

    The output table serves as the state. A state store could never evict a key, since any hour may
    still change, and there are nearly as many keys as events.
    """
    avg_bid_expr = "zeroifnull(round(try_divide(sum(spend_hour), sum(bid_count)), 2))"
    table = MergedTable(spark, facts, additive_rule(FACT_KEY, bid_set=avg_bid_expr))

    def process_batch(batch: MicroBatch) -> None:
        totals_df = hourly_totals(batch.rows, bid_count())
        facts_df = totals_df.select(
            *FACT_KEY, lit(None).alias("bid_set"), "bid_count", *MEASURES
        )
        batch.merge(table, table.rule.combine(facts_df))

    run_stream(
        valid_events(read_tracking_stream(spark, topic, pace)),
        process_batch,
        checkpoint,
        pace,
    )
    return table


def keep_company_totals(
    spark: SparkSession,
    topic: str,
    jobs: str,
    totals: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Maintain hourly totals per company, reloading the job dimension for every micro-batch."""
    table = MergedTable(spark, totals, additive_rule(COMPANY_HOUR_KEY))

    def process_batch(batch: MicroBatch) -> None:
        job_totals_df = hourly_totals(batch.rows, ids=["job_id"])
        enriched_df = with_company(
            job_totals_df, read_table(spark, jobs, JOBS_SCHEMA)
        ).drop("job_id")
        batch.merge(table, sum_by_key(enriched_df, COMPANY_HOUR_KEY))

    run_stream(
        valid_events(read_tracking_stream(spark, topic, pace)),
        process_batch,
        checkpoint,
        pace,
    )
    return table


def stream_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracking topic into a fact table and return its rows summed per fact key."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "facts")
    facts_df = append_facts(
        spark, topic, f"{work_dir}/facts", f"{work_dir}/checkpoint"
    ).read()
    columns = (*FACT_KEY, *MEASURES, "sources")
    return sum_by_key(facts_df.select(*columns), (*FACT_KEY, "sources")).select(
        *columns
    )


def log_to_funnel_stream(
    spark: SparkSession, data_dir: str, work: str | None = None
) -> DataFrame:
    """Run the streaming pipeline end to end: publish the log, load facts and compute the funnel.

    Pass the `work` directory of an earlier run to resume from its checkpoint.
    """
    work = work or scratch_folder(spark, "funnel")
    produce_once(spark, Dataset(spark, data_dir).location("tracking"), f"{work}/topic")
    facts_table = append_facts(
        spark, f"{work}/topic", f"{work}/facts", f"{work}/checkpoint"
    )
    return job_funnel(facts_table.read())


def stream_hourly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current hourly facts for the tracking topic's valid messages."""
    topic = Dataset(spark, data_dir).location("tracking_topic")
    work_dir = scratch_folder(spark, "hours")
    return keep_hourly_facts(
        spark, topic, f"{work_dir}/facts", f"{work_dir}/checkpoint"
    ).read()


def stream_company_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current hourly totals per company from the tracking topic."""
    input_locations = map(Dataset(spark, data_dir).location, ("tracking_topic", "job"))
    work_dir = scratch_folder(spark, "companies")
    return keep_company_totals(
        spark, *input_locations, f"{work_dir}/totals", f"{work_dir}/checkpoint"
    ).read()
