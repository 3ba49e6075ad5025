"""Maintenance of an append-only fact table: copying, compaction, deduplication and backfills."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from clickledger.functions.measures import is_known_id, mean_bid
from clickledger.operators.lookup import broadcast_if_small
from clickledger.operators.masters import with_job
from clickledger.operators.merge import collect_days
from clickledger.schemas import (
    FACT_KEY,
    FACTS_SCHEMA,
    ID_COLUMNS,
    JOBS_SCHEMA,
    MEASURES,
    STREAM_SOURCE,
    TEXT,
    make_schema,
)
from clickledger.session import cached, scratch_folder, create_local_df
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import (
    open_daily_table,
    scan_watermarks,
    build_watermark_progress,
)
from clickledger.sources.locations import read_snapshot, read_table
from clickledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

LOAD_KEY = ("sources", "updated_at")


def merge_fact_rows(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per writer and fact key, preserving totals and watermarks.

    `bid_set` is recomputed from the sums, since a mean of means would be wrong. `merged_rows`
    counts the original rows merged into each row, accumulating across compactions.
    """
    return (
        facts.groupBy("sources", *FACT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.max("company_id").alias("company_id"),
            F.max("updated_at").alias("updated_at"),
            F.sum(_column_or_default(facts, "merged_rows", 1)).alias("merged_rows"),
        )
        .withColumn("bid_set", mean_bid("spend_hour", "clicks"))
        .select(*FACTS_SCHEMA.names, "merged_rows")
    )


def count_row_copies(facts: DataFrame) -> DataFrame:
    """Return distinct fact rows with their occurrence count (`copies`) and a `may_repeat` flag.

    The stream writer stores null IDs as 0, so its rows with a 0 ID may validly repeat in a load.
    """
    may_repeat = (col("sources") == STREAM_SOURCE) & array_contains(
        array(*ID_COLUMNS), 0
    )
    row_counts = facts.groupBy(facts.columns).agg(count("*").alias("copies"))
    return row_counts.withColumn("may_repeat", may_repeat.eqNullSafe(True))


def find_retried_loads(row_counts: DataFrame) -> DataFrame:
    """Return loads written multiple `times`, where every row that should be unique is duplicated."""
    loads = (
        row_counts.filter(~col("may_repeat"))
        .groupBy(*LOAD_KEY)
        .agg(F.min("copies").alias("times"))
    )
    return loads.filter(col("times") > 1)


def with_original_count(row_counts: DataFrame, retried_loads: DataFrame) -> DataFrame:
    """Add `originals`, the number of `copies` to keep. Ambiguous rows count as originals."""
    per_attempt = ceil(col("copies") / coalesce("times", lit(1)))
    original_count = when(col("may_repeat"), per_attempt).otherwise(1).cast("int")
    return row_counts.join(retried_loads, list(LOAD_KEY), "left").withColumn(
        "originals", original_count
    )


def fill_missing_companies(facts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fill a null `company_id` from the job master, and flag such rows as `company_filled`."""
    is_filled = col("company_id").isNull() & col("job_company").isNotNull()
    return (
        with_job(facts, jobs.filter(is_known_id("id")), job_company="company_id")
        .withColumn(
            "company_filled",
            is_filled | _column_or_default(facts, "company_filled", False),
        )
        .withColumn("company_id", coalesce("company_id", "job_company"))
        .select(*facts.drop("company_filled").columns, "company_filled")
    )


def copy_facts(spark: SparkSession, source: str, facts: str) -> VersionedTable:
    """Replace a Parquet fact table with the rows and the watermarks of another fact table."""
    source_df = read_snapshot(spark, source, FACTS_SCHEMA)
    table = open_daily_table(spark, facts)
    table.replace(
        source_df, progress=build_watermark_progress(scan_watermarks(source_df))
    )
    return table


def compact_facts(
    spark: SparkSession,
    facts: str,
    source: str | None = None,
    before: date | None = None,
) -> VersionedTable:
    """Compact the partial aggregates of a Parquet fact table, in place or from another `source`.

    In-place compaction rewrites only days with new loads and preserves concurrent appends.
    If a writer is running, set `before` to exclude the days it is still loading and compacting.
    """
    table = open_daily_table(spark, facts)
    if source is None:
        existing_df = table.read()
        days = collect_days(
            existing_df.filter(
                _column_or_default(existing_df, "merged_rows", None).isNull()
            ),
            table.day,
        )
        days = {day for day in days if before is None or day and day < before}
        row_count = (
            table.replace(merge_fact_rows(table.read(days)), days) if days else 0
        )
    else:
        source_df = read_snapshot(spark, source, FACTS_SCHEMA)
        row_count = table.replace(
            merge_fact_rows(source_df),
            progress=build_watermark_progress(scan_watermarks(source_df)),
        )
    logger.info("wrote %d compacted fact rows", row_count)
    return table


def drop_retries(spark: SparkSession, facts: str) -> VersionedTable:
    """Remove duplicates caused by retried loads, preserving all other rows.

    Only affected days are rewritten. Run this before compaction, which would sum the duplicates.
    """
    table = open_daily_table(spark, facts)
    with cached(find_retried_loads(count_row_copies(table.read()))) as retried_loads:
        retried_loads = broadcast_if_small(retried_loads)
        row_counts = with_original_count(count_row_copies(table.read()), retried_loads)
        if days := collect_days(
            row_counts.filter(col("copies") > col("originals")), table.day
        ):
            row_counts = with_original_count(
                count_row_copies(table.read(days)), retried_loads
            )
            deduplicated_df = row_counts.withColumn(
                "original", explode(sequence(lit(1), "originals"))
            )
            table.replace(deduplicated_df.select(table.schema.names), days)
    logger.info("dropped retried rows on %d days", len(days))
    return table


def backfill_companies(spark: SparkSession, facts: str, jobs: str) -> VersionedTable:
    """Backfill the `company_id` that the stream writer omits, rewriting only affected days."""
    table = open_daily_table(spark, facts)
    jobs_df = read_table(spark, jobs, JOBS_SCHEMA)
    missing_company_df = (
        table.read()
        .filter(col("company_id").isNull())
        .select("dates", "job_id", "company_id")
    )
    days = collect_days(
        fill_missing_companies(missing_company_df, jobs_df).filter("company_filled"),
        table.day,
    )
    if days:
        table.replace(
            fill_missing_companies(table.read(days), jobs_df), days, gather=False
        )
    logger.info("filled in companies on %d days", len(days))
    return table


def replaced_folders(spark: SparkSession, table: str) -> DataFrame:
    """List the Parquet table folders whose `part-*` files are used only by older versions."""
    folders = VersionedTable(spark, table).replaced_folders()
    return create_local_df(
        spark, ([folder] for folder in folders), make_schema(folder=TEXT)
    )


def _column_or_default(facts: DataFrame, column: str, default: object) -> Column:
    """Return a column added by earlier maintenance, or `default` if it is missing or null."""
    return coalesce(column, lit(default)) if column in facts.columns else lit(default)


def merge_partial_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the fact history into a new table and return its rows."""
    history_path = Dataset(spark, data_dir).location("fact_history")
    return compact_facts(
        spark, scratch_folder(spark, "facts"), source=history_path
    ).read()


def facts_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of the fact history without the duplicates from retried loads."""
    facts_path = scratch_folder(spark, "facts")
    copy_facts(spark, Dataset(spark, data_dir).location("fact_history"), facts_path)
    return drop_retries(spark, facts_path).read()


def facts_company_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of the fact history with missing company IDs backfilled."""
    dataset = Dataset(spark, data_dir)
    facts_path = scratch_folder(spark, "facts")
    copy_facts(spark, dataset.location("fact_history"), facts_path)
    backfilled_df = backfill_companies(
        spark, facts_path, dataset.location("job")
    ).read()
    return backfilled_df.withColumn(
        "company_filled", _column_or_default(backfilled_df, "company_filled", False)
    )
