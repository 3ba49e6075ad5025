"""Data quality checks for the raw log: validation, quarantine and duplicate detection."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    split,
    when,
    zeroifnull,
)

from clickledger.functions.measures import click_bid, is_track
from clickledger.functions.times import MINUTE
from clickledger.functions.timeuuid import is_timeuuid
from clickledger.schemas import CLICK, EVENT_VALUE_COLUMNS, LOG_SCHEMA, TRACKS
from clickledger.session import scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_snapshot
from clickledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Maximum clock skew: how far a producer's clock may run ahead of the store's.
CLOCK_TOLERANCE = MINUTE


def failed_checks(clock_tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Return the comma-separated names of a log row's failed checks, or an empty string if valid."""
    checks = {
        "bad_key": ~is_timeuuid(col("create_time")),
        "no_time": col("created_at").isNull(),
        "future_time": col("created_at") > col("written_at") + clock_tolerance,
        "bad_track": col("custom_track").isNull() | ~is_track(*TRACKS),
        "no_job": col("job_id").isNull(),
        "no_publisher": col("publisher_id").isNull(),
        "bad_bid": is_track(CLICK) & (zeroifnull("bid") <= 0),
    }
    return concat_ws(
        ",", *(when(has_failed, name) for name, has_failed in checks.items())
    )


def validate_log(
    spark: SparkSession,
    log: str,
    clean: str,
    quarantine: str,
    clock_tolerance: timedelta = CLOCK_TOLERANCE,
) -> dict[str, int]:
    """Split deduplicated events into clean and quarantine tables; return counts by failure reason."""
    checked = read_snapshot(spark, log, LOG_SCHEMA).withColumn(
        "reasons", failed_checks(clock_tolerance)
    )
    events = checked.groupBy(checked.columns).agg(count("*").alias("copies"))
    # Both filters are pushed below the aggregation, so each row is shuffled once without caching.
    VersionedTable(spark, clean).replace(
        events.filter(col("reasons") == "").drop("reasons")
    )
    quarantine_table = VersionedTable(spark, quarantine)
    quarantine_table.replace(events.filter(col("reasons") != ""))
    reasons = quarantine_table.read().select(
        explode(split("reasons", ",")).alias("reason")
    )
    counts = dict(sorted(reasons.groupBy("reason").count().collect()))
    logger.info("quarantined events by reason: %s", counts)
    return counts


def find_duplicate_events(log: DataFrame) -> DataFrame:
    """Find events with the same timestamp and values but different keys, and their excess spend.

    These occur when a producer generates a new key on retry, so key-based checks miss them.
    """
    surplus_spend = (col("key_count") - 1) * zeroifnull(click_bid())
    return (
        log.filter(col("created_at").isNotNull())
        .groupBy(*EVENT_VALUE_COLUMNS)
        .agg(
            count_distinct("create_time").alias("key_count"),
            F.min("create_time").alias("first_key"),
        )
        .filter(col("key_count") > 1)
        .withColumn("surplus_spend", surplus_spend)
    )


def tracking_validation(
    spark: SparkSession, data_dir: str, clock_tolerance: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Validate the log and return each event's result from the clean and quarantine tables."""
    log = Dataset(spark, data_dir).location("tracking")
    scratch_dir = scratch_folder(spark, "validation")
    clean = f"{scratch_dir}/clean"
    quarantine = f"{scratch_dir}/quarantine"
    validate_log(spark, log, clean, quarantine, clock_tolerance)
    valid = VersionedTable(spark, clean).read().withColumn("reasons", lit(""))
    return valid.unionByName(VersionedTable(spark, quarantine).read()).select(
        "create_time", "copies", (col("reasons") == "").alias("is_valid"), "reasons"
    )


def log_twin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log events duplicated under different keys, with the resulting excess spend."""
    return find_duplicate_events(Dataset(spark, data_dir).read("tracking"))
