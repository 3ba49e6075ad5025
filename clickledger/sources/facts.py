"""Storage (Parquet or JDBC) and watermark tracking for the hourly fact table."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickledger.functions.times import SECOND, timestamp_literal
from clickledger.schemas import BATCH_SOURCE, FACTS_SCHEMA, STREAM_SOURCE
from clickledger.session import create_local_df
from clickledger.sources.database import DatabaseTable, is_database
from clickledger.sources.versioned import Progress, VersionedTable

# Initial watermark: loading starts after this time when the fact table is empty.
DEFAULT_WATERMARK = datetime(2022, 7, 26, 15, 58, 36)

ALL_SOURCES = "all"
WATERMARK_SCOPES = (BATCH_SOURCE, STREAM_SOURCE, ALL_SOURCES)

FactTable = VersionedTable | DatabaseTable


def open_daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a Parquet table partitioned by `dates`."""
    return VersionedTable(spark, path, day="dates")


def open_facts(spark: SparkSession, location: str) -> FactTable:
    """Open the fact table at a path or JDBC location, creating an empty one if it is missing."""
    if is_database(location):
        table = DatabaseTable(spark, location, split_by="dates")
    else:
        table = open_daily_table(spark, location)
    if not table.exists:
        table.append(create_local_df(spark, [], FACTS_SCHEMA))
    return table


def append_load(table: FactTable, df: DataFrame, progress: Progress) -> int:
    """Append an incremental load, compacting Parquet tables to limit their directory count."""
    row_count = table.append(df, progress)
    if isinstance(table, VersionedTable):
        table.fold()
    return row_count


def next_watermark(latest_event_time: datetime) -> datetime:
    """Return a batch load's watermark: the first whole second after its latest event."""
    return latest_event_time.replace(microsecond=0) + SECOND


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp streaming loads."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_load_metadata(
    facts: DataFrame, source: str, updated_at: datetime
) -> DataFrame:
    """Add the load timestamp and source to `facts`, and select columns in fact table order."""
    metadata_columns = {
        "updated_at": timestamp_literal(updated_at),
        "sources": lit(source),
    }
    return facts.withColumns(metadata_columns).select(FACTS_SCHEMA.names)


def build_watermark_progress(watermarks: Mapping[str, datetime | None]) -> Progress:
    """Build the progress entries that store each scope's watermark."""
    return {
        f"watermark:{scope}": ts and ts.isoformat() for scope, ts in watermarks.items()
    }


def scan_watermarks(facts: DataFrame) -> dict[str, datetime | None]:
    """Scan `facts` to compute the maximum `updated_at` for each scope."""
    max_by_source = [
        F.max(when(col("sources") == source, col("updated_at"))).alias(source)
        for source in (BATCH_SOURCE, STREAM_SOURCE)
    ]
    return (
        facts.agg(*max_by_source, F.max("updated_at").alias(ALL_SOURCES))
        .first()
        .asDict()
    )


def read_watermark(table: FactTable, scope: str = ALL_SOURCES) -> datetime:
    """Return the maximum `updated_at` for one or all sources without loading facts into Spark."""
    if scope not in WATERMARK_SCOPES:
        raise ValueError(f"scope must be one of {WATERMARK_SCOPES}")
    table.refresh()
    scopes = WATERMARK_SCOPES if scope == ALL_SOURCES else (scope,)
    watermarks = [table.progress.get(f"watermark:{name}") for name in scopes]
    if isinstance(table, DatabaseTable):
        # Other applications may write to a database table, so its rows are the source of truth.
        sql = f"SELECT MAX({table.quoted('updated_at')}) AS stamp FROM {table.name}"
        if scope != ALL_SOURCES:
            sql += f" WHERE {table.quoted('sources')} = '{scope}'"
        return table.query(sql).first()[0] or DEFAULT_WATERMARK
    return max(
        map(datetime.fromisoformat, filter(None, watermarks)), default=DEFAULT_WATERMARK
    )
