"""Topic audits: reconciliation with the log, delivery status, schema drift and offset gaps."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    octet_length,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from clickledger.functions.json_tokens import member_types, mask_plain_values
from clickledger.functions.measures import click_bid, sum_or_zero
from clickledger.functions.times import (
    MILLISECOND,
    day_of,
    floor_time,
    timestamp_literal,
)
from clickledger.operators.hourly import event_hour
from clickledger.operators.messages import (
    parse_connector,
    parse_tracking,
    payload_text,
    valid_events,
)
from clickledger.schemas import EVENT_VALUE_COLUMNS
from clickledger.sources.dataset import Dataset

# Sort offsets in slices of 2**20 to spread a hot broker partition across many tasks.
_SLICE_BITS = 20


def reconcile_hourly_totals(
    log: DataFrame, messages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compare event counts and spend between the log and tracking topic, by hour and publisher."""
    in_scope = col("custom_track").isNotNull() & day_of("created_at").between(
        first_day, last_day
    )
    sides = {"log": log, "topic": valid_events(parse_tracking(messages))}
    events = reduce(
        DataFrame.unionByName,
        (
            df.select(*EVENT_VALUE_COLUMNS, lit(side).alias("side"))
            for side, df in sides.items()
        ),
    )
    count_aggs = [
        count_if(col("side") == side).alias(f"{side}_events") for side in sides
    ]
    spend_aggs = [
        sum_or_zero(when(col("side") == s, click_bid())).alias(f"{s}_spend")
        for s in sides
    ]
    totals_match = (col("log_events") == col("topic_events")) & (
        col("log_spend") == col("topic_spend")
    )
    status = (
        when(col("topic_events") == 0, "log_only")
        .when(col("log_events") == 0, "topic_only")
        .when(totals_match, "equal")
        .otherwise("different")
    )
    hourly_totals = (
        events.filter(in_scope)
        .groupBy(*event_hour(), "publisher_id")
        .agg(*count_aggs, *spend_aggs)
    )
    return hourly_totals.withColumn("status", status)


def classify_deliveries(
    log: DataFrame, messages: DataFrame, since: datetime
) -> DataFrame:
    """Return the delivery status of each event sent by the connector or written from `since` on.

    Log rows and messages are unioned and aggregated once by key. Only a fingerprint of their
    values is shuffled; the values match if the minimum and maximum fingerprints are equal.
    """
    logged = log.withColumn(
        "created_at", floor_time(col("created_at"), MILLISECOND)
    ).select(
        "create_time",
        _fingerprint(),
        (col("written_at") >= timestamp_literal(since)).alias("is_due"),
    )
    delivered = valid_events(parse_connector(messages)).select(
        "create_time", _fingerprint(), "msg_time"
    )
    events = (
        logged.unionByName(delivered, allowMissingColumns=True)
        .groupBy("create_time")
        .agg(
            count("msg_time").alias("deliveries"),
            F.min("msg_time").alias("first_delivery"),
            F.max("is_due").alias("is_due"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("differs"),
        )
    )
    status = (
        when(col("deliveries") == 0, "missing")
        .when(col("is_due").isNull(), "not_in_log")
        .when(col("differs"), "changed")
        .when(col("deliveries") > 1, "repeated")
        .otherwise("ok")
    )
    return events.filter(col("is_due") | (col("deliveries") > 0)).select(
        "create_time", "deliveries", status.alias("status"), "first_delivery"
    )


def count_field_types(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages by topic, day, top-level field and JSON type."""
    messages = reduce(
        DataFrame.unionByName,
        (df.withColumn("topic", lit(name)) for name, df in topics.items()),
    )
    # Producers emit few distinct payload shapes, so group by shape and parse each one only once.
    shape = mask_plain_values(payload_text()).alias("shape")
    shape_counts = (
        messages.groupBy("topic", day_of("msg_time").alias("msg_date"), shape)
        .count()
        .withColumn("members", member_types(col("shape")))
    )
    field_names = col("members.field_name")
    last_member_per_name = F.filter(
        "members",
        lambda member, index: (
            ~array_contains(
                F.slice(field_names, index + 2, size(field_names)), member["field_name"]
            )
        ),
    )
    unreadable_marker = struct(
        lit(None).cast("string").alias("field_name"),
        lit("unreadable").alias("json_type"),
    )
    return (
        shape_counts.select(
            "*", inline(coalesce(last_member_per_name, array(unreadable_marker)))
        )
        .groupBy("topic", "msg_date", "field_name", "json_type")
        .agg(F.sum("count").alias("messages"))
    )


def _fingerprint() -> Column:
    """Return a 64-bit hash of an event's values, including null flags because xxhash64 skips nulls."""
    null_flags = [col(name).isNull() for name in EVENT_VALUE_COLUMNS]
    return xxhash64(*EVENT_VALUE_COLUMNS, *null_flags).alias("fingerprint")


def find_offset_gaps(messages: DataFrame, slice_bits: int = _SLICE_BITS) -> DataFrame:
    """Compute message volume and offset gaps per `topic`, broker partition and day."""
    partition_keys = ("topic", "msg_partition")
    offset = col("msg_offset")
    sliced = messages.select(
        *partition_keys,
        offset,
        day_of("msg_time").alias("msg_date"),
        octet_length("payload").alias("size"),
        shiftright(offset, slice_bits).alias("slice"),
    )
    slice_ends = sliced.groupBy(*partition_keys, "slice").agg(
        F.max(offset).alias("end")
    )
    prev_slice_end = lag("end").over(
        Window.partitionBy(*partition_keys).orderBy("slice")
    )
    prev_offset = lag(offset).over(
        Window.partitionBy(*partition_keys, "slice").orderBy(offset)
    )
    daily_total = F.sum("messages").over(Window.partitionBy("topic", "msg_date"))
    return (
        sliced.join(
            slice_ends.withColumn("carried", prev_slice_end), [*partition_keys, "slice"]
        )
        .withColumn("skipped", offset - coalesce(prev_offset, col("carried")) - 1)
        .groupBy(*partition_keys, "msg_date")
        .agg(
            count("*").alias("messages"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            sum_or_zero("size").alias("payload_bytes"),
            count_if(col("skipped") > 0).alias("gaps"),
            sum_or_zero("skipped").alias("missing_offsets"),
        )
        .withColumn("day_share", col("messages") / daily_total)
    )


def log_topic_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 24),
    last_day: date = date(2025, 3, 30),
) -> DataFrame:
    """Reconcile the totals of the batch and streaming paths by hour and publisher."""
    dataset = Dataset(spark, data_dir)
    log = dataset.read("tracking")
    messages = dataset.read("tracking_topic")
    return reconcile_hourly_totals(log, messages, first_day, last_day)


def connector_delivery_audit(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 3, 25)
) -> DataFrame:
    """Report whether the connector delivered each log event exactly once and unchanged."""
    dataset = Dataset(spark, data_dir)
    return classify_deliveries(
        dataset.read("tracking"), dataset.read("connector_topic"), since
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed on both topics, by day."""
    dataset = Dataset(spark, data_dir)
    return count_field_types(
        {name: dataset.read(name) for name in ("tracking_topic", "connector_topic")}
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and partition skew on both topics, by broker partition and day."""
    dataset = Dataset(spark, data_dir)
    topic_names = ("tracking_topic", "connector_topic")
    topics = (dataset.read(name).withColumn("topic", lit(name)) for name in topic_names)
    return find_offset_gaps(reduce(DataFrame.unionByName, topics))
