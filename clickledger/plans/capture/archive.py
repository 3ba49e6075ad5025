"""Archive old log rows to limit the amount of data each poll scans."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickledger.functions.times import day_of, timestamp_literal
from clickledger.operators.merge import collect_days
from clickledger.schemas import LOG_SCHEMA
from clickledger.session import scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_table
from clickledger.sources.versioned import VersionedTable, rebalance_by_day

logger = logging.getLogger(__name__)

# Progress key under which both tables record the last archive run's cutoff and log version.
_LAST_MOVE_KEY = "last_move"


def open_log_table(spark: SparkSession, log: str) -> VersionedTable:
    """Open a Parquet log partitioned by write date, so old partitions can be dropped individually."""
    return VersionedTable(spark, log, day=day_of("written_at"))


def open_archive_table(spark: SparkSession, archive: str) -> VersionedTable:
    """Open the archive, partitioned by event date so each day can be read individually."""
    return VersionedTable(spark, archive, day="archive_day")


def import_log(spark: SparkSession, source: str, log: str) -> VersionedTable:
    """Initialize a working log from `source`, unless it already exists."""
    table = open_log_table(spark, log)
    if not table.exists:
        table.replace(read_table(spark, source, LOG_SCHEMA))
    return table


def archive_log(spark: SparkSession, log: str, archive: str, cutoff: datetime) -> int:
    """Move rows written before `cutoff` from a working log to the archive and return the row count.

    The archive commits first and records the source log version. Only rows from that version are
    then deleted, so a run interrupted between the two steps is completed by the next run, even if
    the log has grown in the meantime.
    """
    source = open_log_table(spark, log)
    target = open_archive_table(spark, archive)
    _remove_archived(source, target, log)
    expired = source.read().filter(col("written_at") < timestamp_literal(cutoff))
    to_archive = expired.withColumns(
        {"archive_day": day_of("created_at"), "moved_at": timestamp_literal(cutoff)}
    )
    with target.staging(rebalance_by_day(to_archive, target.day)) as staged:
        if staged.row_count or not target.exists:
            target.commit(
                staged, {_LAST_MOVE_KEY: [cutoff.isoformat(), source.version]}
            )
    _remove_archived(source, target, log)
    logger.info("moved %d rows and kept %d", staged.row_count, source.read().count())
    return staged.row_count


def _remove_archived(source: VersionedTable, target: VersionedTable, log: str) -> None:
    last_move = target.progress.get(_LAST_MOVE_KEY)
    if last_move is None or last_move == source.progress.get(_LAST_MOVE_KEY):
        return
    snapshot = VersionedTable(source.spark, log, source.day, version=last_move[1])
    is_expired = (
        col("written_at") < timestamp_literal(datetime.fromisoformat(last_move[0]))
    ).eqNullSafe(True)
    days = collect_days(snapshot.read().filter(is_expired), snapshot.day)
    snapshot.replace(
        snapshot.read(days).filter(~is_expired),
        days,
        {_LAST_MOVE_KEY: last_move},
        gather=False,
    )
    source.refresh()


def raw_log_archive(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = datetime(2025, 3, 10),
    second_cutoff: datetime = datetime(2025, 3, 17),
) -> DataFrame:
    """Archive a working copy of the log at two cutoffs and return the rows of both tables."""
    scratch_dir = scratch_folder(spark, "archive")
    log = f"{scratch_dir}/log"
    archive = f"{scratch_dir}/archive"
    import_log(spark, Dataset(spark, data_dir).location("tracking"), log)
    for cutoff in (first_cutoff, second_cutoff):
        archive_log(spark, log, archive, cutoff)
    archived = (
        open_archive_table(spark, archive).read().withColumn("store", lit("archive"))
    )
    retained = open_log_table(spark, log).read().withColumn("store", lit("log"))
    return archived.unionByName(retained, allowMissingColumns=True).select(
        *(
            "store",
            "archive_day",
            "moved_at",
            "create_time",
            "created_at",
            "bid",
            "campaign_id",
        ),
        *("custom_track", "group_id", "job_id", "publisher_id", "written_at"),
    )
