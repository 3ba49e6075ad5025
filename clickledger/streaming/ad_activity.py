"""Detect suspicious ad activity in the event stream: click bursts and unattributed applications.

Spark's session windows and stream-stream joins hold all state for a key in one task, and they
finalize results only after a watermark excludes late data. These jobs instead store their state
in tables partitioned by day and recompute only the results a micro-batch can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from clickledger.functions.measures import is_track, sum_or_zero
from clickledger.functions.times import MICROSECOND, MINUTE, SECOND, day_of, epoch_steps
from clickledger.operators.lookup import semi_join_filter
from clickledger.operators.merge import Periods
from clickledger.operators.skew import has_hot_key
from clickledger.operators.timeline import aggregate_as_of, merge_intervals
from clickledger.schemas import AD_KEY, CLICK, CONVERSION, EVENT_KEY, EVENTS_SCHEMA
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_stream
from clickledger.sources.merged import (
    MergedTable,
    difference,
    upsert_rule,
    retraction_rule,
)
from clickledger.sources.versioned import VersionedTable
from clickledger.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, run_stream

BURST_GAP = 10 * SECOND
BURST_CLICKS = 5
MATCH_WINDOW = 30 * MINUTE

SESSION_COLUMNS = (*AD_KEY, "first_click", "last_click", "clicks", "spend")
APPLICATION_COLUMNS = ("create_time", "created_at", *AD_KEY)


def bucket_clicks(log: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each ad's clicks into partial sessions, using time buckets of width `gap`.

    Clicks in one bucket always belong to the same session. Each ad has at most one bucket per
    `gap` regardless of click volume, so hot keys are reduced before the shuffle.
    """
    bucket = epoch_steps(col("created_at"), max(gap, MICROSECOND)).alias("cell")
    return (
        log.filter(is_track(CLICK))
        .dropna(subset=["created_at", *AD_KEY])
        .groupBy(*AD_KEY, bucket)
        .agg(
            F.min("created_at").alias("first_click"),
            F.max("created_at").alias("last_click"),
            count("*").alias("clicks"),
            sum_or_zero("bid").alias("spend"),
        )
        .drop("cell")
    )


def merge_sessions(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each ad's sessions that overlap or are at most `gap` apart."""
    return merge_intervals(sessions_df, AD_KEY, "first_click", "last_click", gap)


def keep_click_bursts(
    spark: SparkSession,
    log: str,
    bursts: str,
    checkpoint: str,
    gap: timedelta = BURST_GAP,
    min_clicks: int = BURST_CLICKS,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Maintain per-ad sessions of at least `min_clicks` clicks with no pause longer than `gap`."""
    sessions_table, bursts_table = (
        MergedTable(
            spark,
            path,
            retraction_rule(SESSION_COLUMNS),
            day_of("first_click"),
            "first_click",
        )
        for path in (f"{checkpoint}/runs", bursts)
    )

    def process_batch(batch: MicroBatch) -> None:
        # Sessions are partitioned by start day, so the longest one determines the lookback.
        lookback_days = sessions_table.progress.get("longest_run_days", 0)
        with cached(bucket_clicks(batch.rows, gap)) as buckets_df:
            existing_df = buckets_df.limit(0)
            if sessions_table.exists:
                periods = Periods.around(buckets_df, "first_click", margin=2 * gap)
                existing_df = sessions_table.read(
                    periods.days(lookback_days), semi_join_filter(buckets_df, AD_KEY)
                )
                existing_df = existing_df.filter(
                    periods.overlap("first_click", "last_click")
                )
            with cached(
                difference(
                    merge_sessions(existing_df.unionByName(buckets_df), gap),
                    existing_df,
                )
            ) as changes_df:
                max_span_days = changes_df.agg(
                    F.max(datediff("last_click", "first_click"))
                ).first()[0]
                # Write bursts first: the changes depend on the pre-batch state of `sessions_table`.
                batch.merge(
                    bursts_table, changes_df.filter(col("clicks") >= min_clicks)
                )
                batch.merge(
                    sessions_table,
                    changes_df,
                    longest_run_days=max(lookback_days, max_span_days or 0),
                )

    stream_df = read_stream(spark, log, EVENTS_SCHEMA, pace.batch_size)
    run_stream(
        stream_df.select("created_at", "custom_track", "bid", *AD_KEY),
        process_batch,
        checkpoint,
        pace,
    )
    return bursts_table


def match_recent_clicks(events_df: DataFrame, window: timedelta) -> DataFrame:
    """Return each application with its ad's click count and spend over the preceding `window`.

    Joining clicks to applications would produce too many pairs for a busy ad. Instead, subtract
    the ad's running total just before the window from its running total at the application.
    """
    at_event = struct(col("created_at").alias("time"), lit(1).alias("sign"))
    start = col("created_at") - (window + MICROSECOND)
    before_window = struct(start.alias("time"), lit(-1).alias("sign"))
    is_application = is_track(CONVERSION)
    is_ad_click = is_track(CLICK) & isnotnull("job_id") & isnotnull("publisher_id")
    timeline_df = events_df.distinct().select(
        when(is_application, col("create_time")).alias("create_time"),
        "created_at",
        *AD_KEY,
        when(is_ad_click, 1).alias("clicks"),
        when(is_ad_click, col("bid")).alias("spend"),
        inline(
            when(is_application, array(at_event, before_window)).otherwise(
                array(at_event)
            )
        ),
    )
    agg_funcs = {"clicks": F.sum, "spend": F.sum}
    return (
        aggregate_as_of(
            timeline_df,
            AD_KEY,
            "time",
            agg_funcs,
            isnotnull("create_time"),
            has_hot_key(events_df, AD_KEY),
        )
        .groupBy(*APPLICATION_COLUMNS)
        .agg(
            *(
                sum_or_zero(col("sign") * col(name)).alias(f"recent_{name}")
                for name in agg_funcs
            )
        )
    )


def find_affected_events(
    events_df: DataFrame, new_df: DataFrame, window: timedelta
) -> DataFrame:
    """Return the applications that `new_df` may affect and the clicks needed to recompute them.

    Events are grouped into time buckets of width `window`. A new event can affect applications
    in its own bucket and the next, and those applications look back one bucket.
    """
    bucket = epoch_steps(col("created_at"), max(window, MICROSECOND)).alias("cell")
    affected_buckets = [
        struct(
            (col("cell") + offset).alias("cell"), lit(event_type).alias("custom_track")
        )
        for event_type, offsets in {CONVERSION: (0, 1), CLICK: (-1, 0, 1)}.items()
        for offset in offsets
    ]
    affected_keys_df = (
        new_df.select(*AD_KEY, bucket)
        .distinct()
        .select(*AD_KEY, inline(array(*affected_buckets)))
    )
    # Join on a hash of the ad key so that applications with null IDs still match.
    ad_hash = xxhash64(*AD_KEY).alias("ad")
    join_keys = ["ad", "cell", "custom_track"]
    filter_affected = semi_join_filter(affected_keys_df.select("*", ad_hash), join_keys)
    return (
        events_df.select("*", ad_hash, bucket)
        .transform(filter_affected)
        .select(events_df.columns)
    )


def keep_application_matches(
    spark: SparkSession,
    log: str,
    matches: str,
    checkpoint: str,
    window: timedelta = MATCH_WINDOW,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Maintain, for each application, its ad's click totals over the preceding `window`."""
    day = day_of("created_at")
    events_table = VersionedTable(
        spark, f"{checkpoint}/events", day, order="created_at"
    )
    matches_table = MergedTable(spark, matches, upsert_rule(EVENT_KEY), day)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(events_table, batch.rows)
        if not matches_table.exists:
            batch.merge(matches_table, match_recent_clicks(events_table.read(), window))
            return
        with cached(batch.rows.select("created_at", *AD_KEY)) as new_df:
            periods = Periods.around(new_df, "created_at", margin=2 * window)
            stored_df = events_table.read(periods.days()).filter(
                periods.overlap("created_at")
            )
            batch.merge(
                matches_table,
                match_recent_clicks(
                    find_affected_events(stored_df, new_df, window), window
                ),
            )

    stream_df = (
        read_stream(spark, log, EVENTS_SCHEMA, pace.batch_size)
        .filter(is_track(CLICK, CONVERSION) & col("created_at").isNotNull())
        .select(*APPLICATION_COLUMNS, "custom_track", "bid")
    )
    run_stream(stream_df, process_batch, checkpoint, pace)
    return matches_table


def stream_click_bursts(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = BURST_GAP,
    min_clicks: int = BURST_CLICKS,
) -> DataFrame:
    """Return per-ad click bursts in the log, a sign of bot traffic that wastes budget."""
    log = Dataset(spark, data_dir).location("tracking")
    work_dir = scratch_folder(spark, "bursts")
    return keep_click_bursts(
        spark, log, f"{work_dir}/bursts", f"{work_dir}/checkpoint", gap, min_clicks
    ).read()


def stream_click_application_join(
    spark: SparkSession, data_dir: str, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return each logged application with the click count and spend in its attribution window."""
    log = Dataset(spark, data_dir).location("tracking")
    work_dir = scratch_folder(spark, "matches")
    return keep_application_matches(
        spark, log, f"{work_dir}/matches", f"{work_dir}/checkpoint", window
    ).read()
