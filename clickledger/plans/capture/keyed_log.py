"""Decode and generate the raw log's TimeUUID keys, and upsert events by key."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from clickledger.functions.times import micros_between
from clickledger.functions.timeuuid import make_timeuuid, time_groups, timeuuid_time
from clickledger.operators.messages import (
    dead_letters,
    parse_connector,
    valid_events,
    clear_valid_payloads,
)
from clickledger.schemas import EVENT_KEY, LOG_SCHEMA, POSITION_COLUMNS, TOPIC_SCHEMA
from clickledger.session import cached, scratch_folder
from clickledger.sources.dataset import Dataset
from clickledger.sources.locations import read_table
from clickledger.sources.merged import MergedTable, MergeRule
from clickledger.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# A new key's 62 free bits hold a hash bucket of the old key, then a counter within that bucket.
_BUCKET_BITS, _COUNTER_BITS = 40, 22

# Messages take precedence over imported rows, and later messages over earlier ones.
_LAST_WRITE_WINS = MergeRule(
    EVENT_KEY,
    "max_by({}, (isnotnull(msg_offset), written_at, msg_partition, msg_offset))",
    exceptions={"imported": "max({})"},
)


def decode_key_times(log: DataFrame) -> DataFrame:
    """Decode each key's timestamp and compute its drift (`created_at - key_time`) in microseconds."""
    events = log.select("create_time", "created_at").distinct()
    return events.withColumn("key_time", timeuuid_time(col("create_time"))).select(
        "create_time",
        "key_time",
        micros_between(col("key_time"), col("created_at")).alias("drift_micros"),
    )


def generate_event_keys(log: DataFrame) -> DataFrame:
    """Generate a TimeUUID for each event from its event time, falling back to its write time.

    Hash bucketing spreads events with the same timestamp across tasks, and the counter keeps keys
    unique when hashes collide. Both are deterministic across runs.
    """
    events = log.select(
        "create_time", coalesce("created_at", "written_at").alias("event_time")
    )
    counter = row_number().over(
        Window.partitionBy("event_time", "bucket").orderBy("create_time")
    )
    return (
        events.distinct()
        .withColumn(
            "bucket", shiftrightunsigned(xxhash64("create_time"), 64 - _BUCKET_BITS)
        )
        .withColumn("serial", shiftleft("bucket", _COUNTER_BITS) + counter)
        .withColumn("time_groups", time_groups(col("event_time")))
        .withColumn("new_key", make_timeuuid(col("time_groups"), col("serial")))
        .drop("bucket", "serial")
    )


def upsert_log(
    spark: SparkSession, log: str, topic: str, keyed_log: str, rejects: str
) -> MergedTable:
    """Upsert connector messages into a keyed log, initializing it from `log` on the first run.

    Each row stores the position of its source message, so stale or redelivered messages are no-ops.
    `rejects` is overwritten with the topic's invalid messages.
    """
    key_day = timeuuid_time(col("create_time")).cast("date")
    table = MergedTable(spark, keyed_log, _LAST_WRITE_WINS, key_day)
    if not table.exists:
        import_metadata = dict.fromkeys(POSITION_COLUMNS, lit(None).cast("long")) | {
            "imported": lit(True)
        }
        table.merge(
            read_table(spark, log, LOG_SCHEMA).distinct().withColumns(import_metadata)
        )
    with cached(
        clear_valid_payloads(parse_connector(read_table(spark, topic, TOPIC_SCHEMA)))
    ) as parsed:
        rejected_count = VersionedTable(spark, rejects).replace(dead_letters(parsed))
        upserts = (
            valid_events(parsed)
            .withColumnRenamed("msg_time", "written_at")
            .withColumn("imported", lit(False))
        )
        written_count = table.merge(
            _LAST_WRITE_WINS.combine(upserts.select(table.schema.names))
        )
    logger.info(
        "wrote %d events to the log and set %d messages aside",
        written_count,
        rejected_count,
    )
    return table


def timeuuid_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the timestamp encoded in each log key with the stored event time."""
    return decode_key_times(Dataset(spark, data_dir).read("tracking"))


def timeuuid_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a new TimeUUID for every log event."""
    return generate_event_keys(Dataset(spark, data_dir).read("tracking"))


def raw_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert connector messages into a working copy of the log; return it with each key's outcome."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "keyed-log")
    log = dataset.location("tracking")
    topic = dataset.location("connector_topic")
    table = upsert_log(
        spark, log, topic, f"{scratch_dir}/log", f"{scratch_dir}/rejects"
    )
    outcome = (
        when(~col("imported"), "inserted")
        .when(col("msg_offset").isNotNull(), "overwritten")
        .otherwise("kept")
    )
    return table.read().select(*LOG_SCHEMA.names, outcome.alias("outcome"))
