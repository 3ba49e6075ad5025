"""Tests for the batch and stream writers against a relational database embedded in the JVM."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id

from clickledger.catalog import render_sql
from clickledger.functions.times import timestamp_literal
from clickledger.plans.loading.batch import load_once
from clickledger.schemas import (
    BATCH_SOURCE,
    FACTS_SCHEMA,
    LOG_SCHEMA,
    PUBLISHERS_SCHEMA,
)
from clickledger.sources.database import DatabaseTable, embedded_database
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import DEFAULT_WATERMARK, open_facts, read_watermark
from clickledger.sources.locations import append_rows, read_table
from clickledger.sources.versioned import ConcurrentWriteError
from clickledger.streaming.facts import append_facts
from tests.support import (
    add_file,
    assert_matches_sql,
    parse_ts,
    make_event,
    make_fact,
    make_df,
    make_message,
    physical_plan,
    tracking_payload,
    retry_on_crash,
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as url:
        yield url


@pytest.fixture
def facts(database) -> str:
    return f"{database}#events"


def test_batch_writer_reads_master_data_and_watermark_from_database(
    spark, odd_data, database, facts
):
    dataset, jobs = Dataset(spark, odd_data), f"{database}#job"
    append_rows(dataset.read("job"), jobs)
    assert load_once(spark, dataset.location("tracking"), jobs, facts) > 0
    assert load_once(spark, dataset.location("tracking"), jobs, facts) == 0
    assert_matches_sql(
        read_table(spark, facts, FACTS_SCHEMA),
        render_sql("batch_full_rebuild"),
        odd_data,
    )


def test_stream_writer_skips_committed_micro_batch(spark, tmp_path, facts, monkeypatch):
    topic = add_file(
        tmp_path,
        "tracking_topic",
        [make_message(0, tracking_payload(make_event("24 10:00")))],
    )
    open_facts(spark, facts)
    original_append = DatabaseTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise RuntimeError("Crash")

    monkeypatch.setattr(DatabaseTable, "append", append_and_crash)
    table = retry_on_crash(
        lambda: append_facts(spark, topic, facts, str(tmp_path / "checkpoint"))
    )
    assert table.read().select("clicks", "sources").collect() == [(1, "Kafka")]


def test_each_writer_has_its_own_watermark(spark, facts):
    table = open_facts(spark, facts)
    assert read_watermark(table) == DEFAULT_WATERMARK
    rows = [make_fact("2025-03-01"), make_fact("2025-03-02", sources="Kafka")]
    table.append(make_df(spark, "fact_history", rows))
    assert read_watermark(table, BATCH_SOURCE) == parse_ts("01 10:00")
    assert read_watermark(table) == parse_ts("02 10:00")


def test_append_is_atomic_on_partial_failure(spark, facts):
    table = open_facts(spark, facts)
    df = make_df(
        spark, "fact_history", [make_fact(), make_fact(sources="x" * 300)]
    ).repartition(2)
    with pytest.raises(Py4JJavaError):
        table.append(df, {"position": 1})
    assert table.read().isEmpty()
    assert table.progress == {}


def test_concurrent_duplicate_commit_is_rejected(spark, facts):
    df = make_df(spark, "fact_history", [make_fact()])
    first_writer = DatabaseTable(spark, facts)
    second_writer = DatabaseTable(spark, facts)
    first_writer.append(df, {"position": 1})
    assert second_writer.progress == {"position": 1}
    first_writer.append(df, {"position": 2})
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(df, {"position": 2})
    assert first_writer.read().count() == 2


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, facts):
    df = make_df(spark, "fact_history", [make_fact(hours=hour) for hour in range(24)])
    DatabaseTable(spark, facts, split_by="hours").append(df)
    recent_df = read_table(spark, facts, FACTS_SCHEMA).filter(
        col("updated_at") > timestamp_literal(parse_ts("2025-02-17"))
    )
    assert "*GreaterThan(updated_at" in physical_plan(recent_df)
    assert recent_df.select(spark_partition_id()).distinct().count() == 8


def test_long_strings_are_not_truncated(spark, database):
    tracks = [None, "click", "é漢 " * 20_000]
    log = f"{database}#log"
    append_rows(
        make_df(spark, "tracking", [make_event("24 10:00", track) for track in tracks]),
        log,
    )
    stored_df = read_table(spark, log, LOG_SCHEMA)
    assert {row.custom_track for row in stored_df.collect()} == set(tracks)
    assert stored_df.filter("custom_track = 'click'").count() == 1


def test_mysql_columns_use_microsecond_precision_and_binary_collation(spark):
    table = DatabaseTable(spark, "jdbc:mysql://nowhere.invalid/ads#events")
    assert table.definition(FACTS_SCHEMA).endswith(
        "`updated_at` DATETIME(6), `sources` VARCHAR(255)"
    )
    assert table.definition(PUBLISHERS_SCHEMA) == (
        "`id` BIGINT, `publisher_name` LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"
    )
