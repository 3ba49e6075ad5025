"""Inactivity alerts for publishers whose events stop arriving, which indicates broken tracking."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lead

from clickledger.functions.times import (
    HOUR,
    MICROSECOND,
    epoch_steps,
    timestamp_literal,
    micros_between,
)
from clickledger.operators.timeline import merge_intervals
from clickledger.schemas import LOG_SCHEMA
from clickledger.session import scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_stream
from clickledger.sources.versioned import VersionedTable
from clickledger.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

INACTIVITY_THRESHOLD = HOUR


def bucket_activity(log: DataFrame, patience: timedelta) -> DataFrame:
    """Return the `first` and `last` write time per publisher and time bucket.

    Buckets are too short to contain a gap longer than `patience`.
    """
    bucket = epoch_steps(col("written_at"), max(patience, MICROSECOND)).alias("cell")
    time_bounds = F.min("written_at").alias("first"), F.max("written_at").alias("last")
    return log.groupBy("publisher_id", bucket).agg(*time_bounds).drop("cell")


def find_inactivity_gaps(
    sessions: DataFrame, now: datetime | None, patience: timedelta
) -> DataFrame:
    """Find gaps longer than `patience` after activity `sessions`, measuring open gaps to `now`."""
    resumed_at = lead("first").over(Window.partitionBy("publisher_id").orderBy("first"))
    gap_micros = micros_between(
        col("silent_from"), coalesce("resumed_at", timestamp_literal(now))
    )
    return (
        sessions.filter(isnotnull("publisher_id"))
        .select(
            "publisher_id",
            col("last").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(gap_micros > patience // MICROSECOND)
        .withColumn("silent_seconds", gap_micros / 1e6)
    )


def keep_silence_alerts(
    spark: SparkSession,
    log: str,
    alerts: str,
    checkpoint: str,
    patience: timedelta = INACTIVITY_THRESHOLD,
    pace: Pace = AVAILABLE_NOW,
) -> VersionedTable:
    """Maintain one alert for each period of publisher inactivity longer than `patience`.

    The state holds one row per activity session, so it grows with the number of alerts rather
    than with traffic. It also lets a late-arriving row shorten, split or remove a gap.
    """
    sessions_table = VersionedTable(spark, f"{checkpoint}/spells")
    alerts_table = VersionedTable(spark, alerts)

    def process_batch(batch: MicroBatch) -> None:
        activity_df = bucket_activity(batch.rows, patience)
        if sessions_table.exists:
            activity_df = activity_df.unionByName(sessions_table.read())
        batch.replace(
            sessions_table,
            merge_intervals(activity_df, ["publisher_id"], "first", "last", patience),
        )
        max_written_at = sessions_table.read().agg(F.max("last")).first()[0]
        batch.replace(
            alerts_table,
            find_inactivity_gaps(sessions_table.read(), max_written_at, patience),
        )

    stream = read_stream(spark, log, LOG_SCHEMA, pace.batch_size).select(
        "publisher_id", "written_at"
    )
    run_stream(stream, process_batch, checkpoint, pace)
    return alerts_table


def stream_publisher_silence(
    spark: SparkSession, data_dir: str, patience: timedelta = INACTIVITY_THRESHOLD
) -> DataFrame:
    """Return publisher inactivity gaps in the log longer than `patience` (one hour by default)."""
    log_path = Dataset(spark, data_dir).location("tracking")
    work_dir = scratch_folder(spark, "silence")
    return keep_silence_alerts(
        spark, log_path, f"{work_dir}/alerts", f"{work_dir}/checkpoint", patience
    ).read()
