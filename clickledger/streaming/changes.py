"""Consumers of the connector topic, whose keyed messages may be redelivered or corrected.

A key can reappear after any delay, and messages may be read out of order. Seen keys are therefore
stored in tables clustered by the key's embedded timestamp, and delivery order is determined by
message position.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lag, struct

from clickledger.functions.times import (
    HOUR,
    MICROSECOND,
    day_of,
    epoch_steps,
    timestamp_literal,
)
from clickledger.functions.timeuuid import timeuuid_time
from clickledger.operators.hourly import hourly_totals
from clickledger.operators.lookup import semi_join_filter
from clickledger.operators.merge import Periods, deduplicate_by_key, sum_by_key
from clickledger.operators.messages import (
    dead_letters,
    valid_events,
    clear_valid_payloads,
)
from clickledger.schemas import (
    EVENT_KEY,
    EVENT_VALUE_COLUMNS,
    FACT_KEY,
    MEASURES,
    POSITION_COLUMNS,
    TOPIC_SCHEMA,
)
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_table
from clickledger.sources.merged import (
    MergedTable,
    MergeRule,
    additive_rule,
    upsert_rule,
)
from clickledger.sources.versioned import VersionedTable
from clickledger.streaming.runner import (
    SINGLE_BATCH,
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    read_connector_stream,
    run_stream,
)

DELIVERY_ORDER = ("msg_time", *POSITION_COLUMNS)
DELIVERY_COLUMNS = (*EVENT_KEY, *POSITION_COLUMNS, "msg_time", *EVENT_VALUE_COLUMNS)
DEDUP_HORIZON = HOUR

# Store the key's embedded timestamp too, so key lookups scan only the relevant hours.
_TIMED_KEY = (*EVENT_KEY, "key_time")


def keep_first_deliveries(
    spark: SparkSession,
    topic: str,
    events: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Deduplicate events with no time limit, keeping the earliest delivery of each.

    Writes only new keys and late-arriving messages that precede the stored delivery.
    """
    table = _open_key_time_table(
        spark, events, replace(upsert_rule(_TIMED_KEY), hidden=["key_time"])
    )
    order = struct(*DELIVERY_ORDER)
    stored_order = col("stored_order")

    def process_batch(batch: MicroBatch) -> None:
        earliest_df = _with_key_time(
            deduplicate_by_key(batch.rows, "create_time", DELIVERY_ORDER, F.min)
        )
        if not table.days():
            batch.merge(table, earliest_df)
            return
        with cached(earliest_df):
            existing_df = _read_overlapping_rows(table, earliest_df).select(
                *EVENT_KEY, order.alias("stored_order")
            )
            joined_df = earliest_df.join(existing_df, list(EVENT_KEY), "left")
            upserts_df = joined_df.filter(
                stored_order.isNull() | (order < stored_order)
            )
            batch.merge(table, upserts_df.drop("stored_order"))

    deliveries_df = valid_events(read_connector_stream(spark, topic, pace)).select(
        *DELIVERY_COLUMNS
    )
    run_stream(deliveries_df, process_batch, checkpoint, pace)
    return table


def deduplicate_within_horizon(
    messages_df: DataFrame, recent_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Drop messages whose key appeared in either input within the preceding `horizon`.

    Only a key's first message in each time bucket of width `horizon` can be retained. Buckets are
    therefore pre-aggregated before the shuffle, so heavily duplicated keys do not cause skew.
    """
    bucket = epoch_steps(col("msg_time"), max(horizon, MICROSECOND))
    first_message = F.min(struct(*DELIVERY_ORDER, *EVENT_VALUE_COLUMNS)).alias("first")
    previous_time = lag("last_time").over(
        Window.partitionBy(*EVENT_KEY).orderBy("last_time")
    )
    return (
        messages_df.unionByName(recent_df, allowMissingColumns=True)
        .groupBy(*EVENT_KEY, bucket)
        .agg(first_message, F.max("msg_time").alias("last_time"))
        .select(*EVENT_KEY, "first.*", previous_time.alias("previous"))
        .filter(isnull("previous") | (col("msg_time") > col("previous") + horizon))
        .filter(isnotnull("msg_offset"))
        .select(*POSITION_COLUMNS, "msg_time", *EVENT_KEY, *EVENT_VALUE_COLUMNS)
    )


def drop_recent_repeats(
    spark: SparkSession,
    topic: str,
    events: str,
    checkpoint: str,
    horizon: timedelta = DEDUP_HORIZON,
    pace: Pace = AVAILABLE_NOW,
) -> VersionedTable:
    """Append messages whose key was not seen within the preceding `horizon`.

    Dropped duplicates also count as seen. Unlike `keep_first_deliveries`, this evicts old keys, so
    state size depends only on recent traffic. Micro-batches must arrive in broker timestamp order.
    """
    table = VersionedTable(spark, events)
    state_table = VersionedTable(spark, f"{checkpoint}/recent")

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as messages_df:
            keys_df = messages_df.groupBy(*EVENT_KEY).agg(
                F.max("msg_time").alias("msg_time")
            )
            recent_df = keys_df.limit(0)
            if state_table.exists:
                recent_df = state_table.read().transform(
                    semi_join_filter(messages_df, EVENT_KEY)
                )
            # Write events first: deduplication depends on the pre-batch contents of `state_table`.
            batch.append(
                table, deduplicate_within_horizon(messages_df, recent_df, horizon)
            )
            if not batch.is_stored_in(state_table):
                _update_seen_keys(state_table, keys_df, horizon, batch)

    deliveries_df = valid_events(read_connector_stream(spark, topic, pace)).select(
        *DELIVERY_COLUMNS
    )
    run_stream(deliveries_df, process_batch, checkpoint, pace)
    return table


def replay_recent_repeats(
    spark: SparkSession,
    topic: str,
    events: str,
    checkpoint: str,
    horizon: timedelta = DEDUP_HORIZON,
    batches: int = 4,
) -> VersionedTable:
    """Replay a stored topic through `drop_recent_repeats` in batches ordered by message time."""
    messages_df = read_table(spark, topic, TOPIC_SCHEMA)
    feed_path = f"{checkpoint}/feed"
    feed_table = VersionedTable(spark, feed_path)
    msg_time = col("msg_time")
    min_time, max_time = messages_df.agg(F.min(msg_time), F.max(msg_time)).first()
    batch_ends = (
        [max_time - (max_time - min_time) * i / batches for i in range(batches)]
        if max_time
        else [None]
    )
    for end in reversed(batch_ends):
        watermark = feed_table.progress.get("fed_through")
        start = watermark and datetime.fromisoformat(watermark)
        if not start or start < end:
            pending_df = (
                messages_df.filter(msg_time > timestamp_literal(start))
                if start
                else messages_df
            )
            feed_table.append(
                pending_df.filter(msg_time <= timestamp_literal(end)),
                {"fed_through": end and end.isoformat()},
            )
        # A batch size limit would split on file boundaries rather than time boundaries.
        deduplicated_table = drop_recent_repeats(
            spark, feed_path, events, checkpoint, horizon, SINGLE_BATCH
        )
    return deduplicated_table


def keep_corrected_facts(
    spark: SparkSession,
    topic: str,
    facts: str,
    rejects: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> MergedTable:
    """Maintain hourly facts that count each event once, using the values in its latest message.

    Each row has an `events` count, so it is removed once corrections move all its events elsewhere.
    """
    table = MergedTable(spark, facts, additive_rule(FACT_KEY, keep="events > 0"))
    dead_letter_table = VersionedTable(spark, rejects)
    latest_rule = MergeRule(_TIMED_KEY, f"max_by({{}}, ({', '.join(DELIVERY_ORDER)}))")
    state_table = _open_key_time_table(spark, f"{checkpoint}/deliveries", latest_rule)

    def process_batch(batch: MicroBatch) -> None:
        latest_df = _with_key_time(
            _get_latest_deliveries(valid_events(batch.rows).select(*DELIVERY_COLUMNS))
        )
        with cached(batch.rows), cached(latest_df):
            batch.append(dead_letter_table, dead_letters(batch.rows))
            # Write facts first: the deltas depend on the pre-batch contents of `state_table`.
            batch.merge(table, _compute_fact_deltas(state_table, latest_df))
            batch.merge(state_table, latest_df)

    stream_df = clear_valid_payloads(read_connector_stream(spark, topic, pace))
    run_stream(stream_df, process_batch, checkpoint, pace)
    return table


def _update_seen_keys(
    state_table: VersionedTable,
    keys_df: DataFrame,
    horizon: timedelta,
    batch: MicroBatch,
) -> None:
    """Append `keys_df` to the state table, rewriting it once per `horizon` to evict old keys."""
    batch_time = batch.rows.agg(F.max("msg_time")).first()[0]
    last_eviction = state_table.progress.get("swept_at")
    if (
        batch_time is None
        or last_eviction
        and batch_time <= datetime.fromisoformat(last_eviction) + horizon
    ):
        batch.append(state_table, keys_df)
        return
    all_keys_df = (
        keys_df.unionByName(state_table.read()) if state_table.exists else keys_df
    )
    recent_df = all_keys_df.filter(
        col("msg_time") >= timestamp_literal(batch_time - horizon)
    )
    state_table.replace(
        recent_df, progress={**batch.progress, "swept_at": batch_time.isoformat()}
    )


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(deliveries_df, "create_time", DELIVERY_ORDER, F.max)


def _with_key_time(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.withColumn("key_time", timeuuid_time(col("create_time")))


def _open_key_time_table(
    spark: SparkSession, path: str, rule: MergeRule
) -> MergedTable:
    return MergedTable(spark, path, rule, day_of("key_time"), order="key_time")


def _read_overlapping_rows(table: MergedTable, deliveries_df: DataFrame) -> DataFrame:
    periods = Periods.around(deliveries_df, "key_time")
    df = table.read(periods.days(), semi_join_filter(deliveries_df, EVENT_KEY))
    return df.filter(periods.overlap("key_time"))


def _hourly_contributions(events: DataFrame) -> DataFrame:
    dated_df = events.filter(col("created_at").isNotNull())
    return hourly_totals(dated_df, count("*").alias("events"))


def _compute_fact_deltas(
    state_table: VersionedTable, deliveries_df: DataFrame
) -> DataFrame:
    """Return the delivered events' new contributions to the facts minus their previous ones."""
    if not state_table.days():
        return _hourly_contributions(deliveries_df)
    previous_df = _get_latest_deliveries(
        _read_overlapping_rows(state_table, deliveries_df)
    )
    current_df = _get_latest_deliveries(previous_df.unionByName(deliveries_df))
    retractions_df = _hourly_contributions(previous_df).withColumns(
        {name: -col(name) for name in (*MEASURES, "events")}
    )
    return sum_by_key(
        _hourly_contributions(current_df).unionByName(retractions_df), FACT_KEY
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each event in the connector topic."""
    topic = Dataset(spark, data_dir).location("connector_topic")
    work_dir = scratch_folder(spark, "first-deliveries")
    return keep_first_deliveries(
        spark, topic, f"{work_dir}/events", f"{work_dir}/checkpoint"
    ).read()


def stream_recent_dedup(
    spark: SparkSession, data_dir: str, horizon: timedelta = DEDUP_HORIZON
) -> DataFrame:
    """Return the connector topic's messages, deduplicated within `horizon` (default: one hour)."""
    topic = Dataset(spark, data_dir).location("connector_topic")
    work_dir = scratch_folder(spark, "recent-repeats")
    deduplicated_table = replay_recent_repeats(
        spark, topic, f"{work_dir}/events", f"{work_dir}/checkpoint", horizon
    )
    return deduplicated_table.read()


def stream_connector_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connector topic's hourly facts with duplicates dropped and corrections applied."""
    topic = Dataset(spark, data_dir).location("connector_topic")
    work_dir = scratch_folder(spark, "corrected-facts")
    facts_table = keep_corrected_facts(
        spark,
        topic,
        f"{work_dir}/facts",
        f"{work_dir}/rejects",
        f"{work_dir}/checkpoint",
    )
    return facts_table.read().drop("events")
