"""Run an incremental job by polling a live log or replaying its history."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickledger.functions.times import day_of, timestamp_literal
from clickledger.session import scratch_folder
from clickledger.sources.files import Folder
from clickledger.sources.versioned import Progress

logger = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=5)
ATTEMPTS_PER_DAY = 3
# Key in a table's progress that stores the latest write time processed by a replay.
WRITTEN_THROUGH_KEY = "written_through"


@dataclass(frozen=True)
class DailyBatch:
    """The rows that were written to the log on one day."""

    rows: DataFrame
    latest_event: datetime | None
    # Checkpoint that a poll must commit with its output to mark these rows as processed.
    progress: Progress


def poll_until_stopped(
    poll: Callable[[], object],
    interval: timedelta = POLL_INTERVAL,
    stop: threading.Event | None = None,
) -> None:
    """Call `poll` until `stop` is set or the process is interrupted, continuing after failures."""
    stop = stop or threading.Event()
    while not stop.is_set():
        _try_poll(poll)
        stop.wait(interval.total_seconds())


def replay_by_day(
    log: DataFrame, progress: Progress, poll: Callable[[DailyBatch], object]
) -> None:
    """Call `poll` with one batch per write date in `log`, in chronological order.

    Pass the `progress` committed by earlier polls to skip rows that were already processed.
    Batches exclude earlier days, whose rows were either consumed or are permanently behind the
    job's watermark. The log is therefore partitioned by day once, and the replay cost does not
    depend on the number of days.
    """
    spark = log.sparkSession
    if written_through := progress.get(WRITTEN_THROUGH_KEY):
        log = log.filter(
            col("written_at")
            > timestamp_literal(datetime.fromisoformat(written_through))
        )
    staging_dir = Folder(spark, scratch_folder(spark, "arrivals"))
    log_with_day = log.withColumn("day", day_of("written_at"))
    log_with_day.write.parquet(staging_dir.path, partitionBy="day")
    staged_df = spark.read.schema(log_with_day.schema).parquet(staging_dir.path)
    daily_stats = (
        staged_df.groupBy("day").agg(F.max("written_at"), F.max("created_at")).collect()
    )
    for day, max_write_time, max_event_time in sorted(daily_stats):
        batch_df = spark.read.schema(log.schema).parquet(
            f"{staging_dir.path}/day={day}"
        )
        batch_progress = {WRITTEN_THROUGH_KEY: max_write_time.isoformat()}
        poll_batch = partial(poll, DailyBatch(batch_df, max_event_time, batch_progress))
        if not any(_try_poll(poll_batch) for _ in range(ATTEMPTS_PER_DAY)):
            raise RuntimeError(
                f"the poll of {day} keeps failing; a new run resumes with it"
            )
        staging_dir.remove(f"day={day}")


def _try_poll(poll: Callable[[], object]) -> bool:
    """Run one poll, log its outcome and duration, and return whether it succeeded."""
    start_time = time.monotonic()
    try:
        poll()
    except Exception:
        logger.exception("poll failed after %.2f s", time.monotonic() - start_time)
        return False
    logger.info("poll took %.2f s", time.monotonic() - start_time)
    return True
