"""Master data audits: duplicate publishers, referential integrity, and filling missing event ids."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when
from pyspark.sql.types import StructType

from clickledger.functions.measures import click_bid, sum_or_zero
from clickledger.functions.rules import (
    DEFAULT_GROUP,
    FALLBACK_CAMPAIGNS,
    deterministic_randint,
)
from clickledger.operators.lookup import lookup_join
from clickledger.operators.masters import publisher_ids, with_job
from clickledger.schemas import ID_COLUMNS, PUBLISHERS_SCHEMA, SchemaError
from clickledger.session import materialized, create_local_df
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_table

logger = logging.getLogger(__name__)


def read_master_or_empty(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Materialize a master table. If the read fails, log the error and return an empty DataFrame."""
    try:
        return materialized(read_table(spark, location, schema), "master")
    except (SchemaError, PySparkException, Py4JJavaError) as error:
        logger.error("master data is unreadable: %.500s", error)
        return create_local_df(spark, [], schema)


def deduplicate_publishers(publishers: DataFrame) -> DataFrame:
    """Return one row per publisher with its minimum name, row count and distinct name count."""
    return publishers.groupBy(col("id").alias("publisher_id")).agg(
        F.min("publisher_name").alias("publisher_name"),
        count("*").alias("master_rows"),
        count_distinct("publisher_name").alias("distinct_names"),
    )


def find_master_mismatches(
    log: DataFrame, jobs: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Aggregate rows and spend per unknown job, unknown publisher, and campaign or group mismatch."""
    totals_by_ids = log.groupBy(*ID_COLUMNS).agg(
        count("*").alias("event_rows"),
        sum_or_zero(click_bid()).alias("spend"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    known_publishers = publisher_ids(publishers).withColumn("is_listed", lit(True))
    enriched = lookup_join(
        with_job(
            totals_by_ids,
            jobs,
            known_job="id",
            job_campaign="campaign_id",
            job_group="group_id",
        ),
        known_publishers,
        "publisher_id",
    )
    job_id = col("job_id")
    publisher_id = col("publisher_id")
    # The offending id for each issue, or null if the issue does not apply.
    ref_id_by_issue = {
        "unknown_job": when(col("known_job").isNull(), job_id),
        "unknown_publisher": when(col("is_listed").isNull(), publisher_id),
        "campaign_mismatch": when(col("campaign_id") != col("job_campaign"), job_id),
        "group_mismatch": when(col("group_id") != col("job_group"), job_id),
    }
    metric_columns = ["event_rows", "spend", "first_written", "last_written"]
    return (
        enriched.withColumns(ref_id_by_issue)
        .unpivot(metric_columns, list(ref_id_by_issue), "issue", "ref_id")
        .filter(col("ref_id").isNotNull())
        .groupBy("issue", "ref_id")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.sum("spend").alias("spend"),
            F.min("first_written").alias("first_written"),
            F.max("last_written").alias("last_written"),
        )
    )


def fill_missing_ids(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fill null campaign and group ids from the job master, falling back to defaults."""
    events = log.select("create_time", "job_id", "campaign_id", "group_id").distinct()
    campaign_id = coalesce("campaign_id", "job_campaign")
    fallback_campaign_id = deterministic_randint(
        col("create_time"), "campaign", *FALLBACK_CAMPAIGNS
    )
    origin_columns = [
        when(col(f"{level}_id").isNotNull(), "event")
        .when(col(f"job_{level}").isNotNull(), "job")
        .otherwise("default")
        .alias(f"{level}_origin")
        for level in ("campaign", "group")
    ]
    return with_job(
        events, jobs, job_campaign="campaign_id", job_group="group_id"
    ).select(
        "create_time",
        "job_id",
        campaign_id.alias("campaign_id"),
        when(campaign_id.isNull(), fallback_campaign_id).alias("fallback_campaign_id"),
        coalesce("group_id", "job_group", lit(DEFAULT_GROUP)).alias("group_id"),
        *origin_columns,
    )


def master_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher master deduplicated by id, or an empty DataFrame if it is unreadable."""
    location = Dataset(spark, data_dir).location("master_publisher")
    return deduplicate_publishers(
        read_master_or_empty(spark, location, PUBLISHERS_SCHEMA)
    )


def master_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log ids that do not match the master data, with the affected spend."""
    dataset = Dataset(spark, data_dir)
    return find_master_mismatches(
        dataset.read("tracking"), dataset.read("job"), dataset.read("master_publisher")
    )


def fill_master_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log events with missing campaign and group ids filled, and the origin of each id."""
    dataset = Dataset(spark, data_dir)
    return fill_missing_ids(dataset.read("tracking"), dataset.read("job"))
