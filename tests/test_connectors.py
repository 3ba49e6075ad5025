"""Tests for Kafka and Cassandra locations, using mocked Spark connectors."""

import json

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from clickledger.plans.capture.senders import produce_once
from clickledger.schemas import EVENTS_SCHEMA, TOPIC_SCHEMA
from clickledger.sources.locations import append_rows, read_stream, read_table
from tests.support import add_file, parse_ts, make_event, make_df

# The broker hostnames are placeholders.
KAFKA_TOPIC = "kafka://one.example:9092,two.example:9092/tracking_topic"
BROKERS = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
KAFKA_RECORD = "SELECT 3 partition, 9L offset, TIMESTAMP '2025-03-24 10:00:00Z' timestamp, X'7B7D' value"
CASSANDRA_TABLE = {
    "format": "org.apache.spark.sql.cassandra",
    "keyspace": "ads",
    "table": "log",
}


@pytest.fixture
def connector(spark, monkeypatch):
    """Provide a function that mocks reads with a SQL result and returns the captured options."""

    def mock_load(sql: str, reader: type = DataFrameReader) -> dict:
        captured_options = {}
        monkeypatch.setattr(
            reader,
            "load",
            lambda _, **options: captured_options.update(options) or spark.sql(sql),
        )
        return captured_options

    return mock_load


@pytest.fixture
def saved(monkeypatch) -> list[tuple]:
    """Capture the options and rows of every connector write."""
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((options, writer._df.collect())),
    )
    return writes


def test_cassandra_read_widens_types_and_uses_utc(spark, connector):
    options = connector(
        "SELECT 'key' create_time, TIMESTAMP '2025-03-09 02:30:00Z' created_at,"
        " 'click' custom_track, 5 bid, 1 job_id, 2 publisher_id, 3 campaign_id, 4 group_id"
    )
    log_df = read_table(spark, "cassandra://ads/log", EVENTS_SCHEMA)
    assert log_df.collect() == [("key", parse_ts("09 02:30"), "click", 5, 1, 2, 3, 4)]
    assert options == CASSANDRA_TABLE


def test_rows_are_appended_to_cassandra(spark, saved):
    log_df = make_df(spark, "tracking", [make_event("24 10:00")])
    append_rows(log_df, "cassandra://ads/log")
    assert saved == [(CASSANDRA_TABLE | {"mode": "append"}, log_df.collect())]


def test_kafka_records_are_mapped_to_topic_schema(spark, connector):
    options = connector(KAFKA_RECORD)
    messages_df = read_table(spark, f"{KAFKA_TOPIC}?failOnDataLoss=false", TOPIC_SCHEMA)
    assert messages_df.collect() == [(3, 9, parse_ts("24 10:00"), b"{}")]
    assert messages_df.schema.simpleString() == TOPIC_SCHEMA.simpleString()
    assert options == BROKERS | {
        "format": "kafka",
        "subscribe": "tracking_topic",
        "failOnDataLoss": "false",
    }


def test_kafka_stream_uses_starting_offsets_from_location(spark, connector):
    options = connector(KAFKA_RECORD, DataStreamReader)
    read_stream(spark, KAFKA_TOPIC, TOPIC_SCHEMA)
    assert options["startingOffsets"] == "earliest"
    read_stream(
        spark, f"{KAFKA_TOPIC}?startingOffsets=latest", TOPIC_SCHEMA, batch_size=500
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "500",
    )


def test_kafka_producer_persists_progress_between_runs(spark, tmp_path, saved):
    log = add_file(tmp_path, "tracking", [make_event("24 10:00")])
    state = str(tmp_path / "state")
    with pytest.raises(ValueError, match="state"):
        produce_once(spark, log, KAFKA_TOPIC)
    assert [produce_once(spark, log, KAFKA_TOPIC, state) for _ in range(2)] == [1, 0]
    options, records = saved[0]
    assert options == BROKERS | {
        "format": "kafka",
        "mode": "append",
        "topic": "tracking_topic",
    }
    assert json.loads(records[0].value)["created_at"] == "2025-03-24 10:00:00"
