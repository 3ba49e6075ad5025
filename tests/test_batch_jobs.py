"""Tests for batch job polling, logging, failure recovery and reruns."""

import os
import re
import threading
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, month

from clickledger.catalog import render_sql
from clickledger.plans.audits.master_data import master_publishers
from clickledger.plans.audits.raw_log import validate_log
from clickledger.plans.audits.topics import find_offset_gaps
from clickledger.plans.capture import archive, extracts, keyed_log, senders
from clickledger.plans.loading import batch, late_events, upkeep
from clickledger.plans.reports.advertisers import write_statements
from clickledger.schemas import BATCH_SOURCE, FACTS_SCHEMA, LOG_SCHEMA, TOPIC_SCHEMA
from clickledger.sources.dataset import Dataset
from clickledger.sources.facts import open_daily_table, open_facts
from clickledger.sources.locations import read_table
from clickledger.sources.versioned import VersionedTable
from tests.support import (
    Crash,
    add_file,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    connector_payload,
    make_event,
    make_fact,
    make_df,
    make_message,
)

ZERO_INTERVAL = timedelta(0)


class ScriptedStopEvent(threading.Event):
    """Stop event that runs one step per wait between polls and stops once no steps remain."""

    def __init__(self, *steps):
        super().__init__()
        self._steps = iter(steps)

    def wait(self, timeout=None):
        next(self._steps, self.set)()


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_polling_recovers_from_failure_and_reads_new_log_and_master_rows(
    spark, tmp_path, target, reports
):
    log = add_file(tmp_path, "tracking", [make_event("24 10:00")])
    jobs = f"{tmp_path}/job.parquet"

    def add_job_and_click():
        add_file(tmp_path, "job", [{"id": 1, "company_id": 7}])
        add_file(tmp_path, "tracking", [make_event("24 10:30")])

    stop_event = ScriptedStopEvent(
        lambda: add_file(tmp_path, "job", []), lambda: None, add_job_and_click
    )
    batch.load_continuously(
        spark, log, jobs, target, interval=ZERO_INTERVAL, stop=stop_event
    )
    assert_same_rows(
        read_table(spark, target, FACTS_SCHEMA)
        .select("updated_at", "clicks", "company_id")
        .collect(),
        [(parse_ts("24 10:00:01"), 1, None), (parse_ts("24 10:30:01"), 1, 7)],
    )
    counts = [
        reports.text.count(text) for text in ("poll failed", "poll took", "no events")
    ]
    assert counts == [1, 3, 1]


def test_load_prints_five_sample_events(spark, odd_data, capsys):
    batch.batch_incremental_load(spark, odd_data)
    assert len(re.findall(r"\n\| *2025-03-", capsys.readouterr().err)) == 5


def test_replayed_poll_runs_three_spark_jobs(spark, tmp_path, target):
    def count_spark_jobs(days: int) -> int:
        folder = tmp_path / str(days)
        rows = [make_event(f"1{day} 10:00") for day in range(days)]
        log = add_file(folder, "tracking", rows)
        jobs = add_file(folder, "job", [{"id": 1}])
        spark.sparkContext.setJobGroup(str(folder), "polls")
        batch.replay_loads(spark, log, jobs, f"{target}{days}")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(folder)))

    assert count_spark_jobs(days=5) - count_spark_jobs(days=1) == 4 * 3


def test_batch_scoped_watermark_ignores_stream_writer_timestamps(
    spark, tmp_path, target
):
    history = add_file(
        tmp_path,
        "fact_history",
        [make_fact(), make_fact("2025-03-30", sources="Kafka")],
    )
    log = add_file(tmp_path, "tracking", [make_event("24 10:00")])
    jobs = add_file(tmp_path, "job", [])
    upkeep.copy_facts(spark, history, target)
    assert batch.load_once(spark, log, jobs, target) == 0
    assert batch.load_once(spark, log, jobs, target, watermark_scope=BATCH_SOURCE) == 1


def test_rebuild_replaces_rows_and_watermarks(spark, tmp_path, target):
    history = add_file(
        tmp_path, "fact_history", [make_fact("2025-03-30", sources="Kafka")]
    )
    log = add_file(tmp_path, "tracking", [make_event("24 10:00")])
    jobs = add_file(tmp_path, "job", [])
    upkeep.copy_facts(spark, history, target)
    assert batch.rebuild_facts(spark, log, jobs, target).read().count() == 1
    add_file(tmp_path, "tracking", [make_event("25 10:00")])
    assert batch.load_once(spark, log, jobs, target) == 1


def test_task_retries_do_not_change_output(spark, odd_data, tmp_path, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    dataset = Dataset(spark, odd_data)
    log_df = dataset.read("tracking").mapInArrow(fail_first_attempt, LOG_SCHEMA)
    facts = open_facts(spark, target)
    assert (
        batch.load_new_events(log_df, dataset.read("job"), facts)
        == facts.read().count()
    )
    assert_matches_sql(facts.read(), render_sql("batch_full_rebuild"), odd_data)
    log_copy = VersionedTable(spark, str(tmp_path / "copy"))
    assert (
        log_copy.append(log_df)
        == log_copy.read().count()
        == dataset.read("tracking").count()
    )


@pytest.mark.parametrize(
    "send", [senders.produce_continuously, senders.export_continuously]
)
def test_senders_publish_new_events_on_each_poll(spark, tmp_path, target, send):
    log = add_file(tmp_path, "tracking", [make_event("24 10:00")])
    late_and_new = [make_event("24 09:00"), make_event("24 11:00")]
    stop_event = ScriptedStopEvent(
        lambda: None, lambda: add_file(tmp_path, "tracking", late_and_new)
    )
    send(spark, log, target, interval=ZERO_INTERVAL, stop=stop_event)
    offsets = (
        read_table(spark, target, TOPIC_SCHEMA)
        .select("msg_partition", "msg_offset")
        .collect()
    )
    assert len(set(offsets)) == len(offsets) == 2


def test_connector_skips_and_logs_non_timeuuid_keys(spark, tmp_path, target, reports):
    rows = [
        make_event("24 10:00"),
        *[make_event("24 10:00", create_time="import-1")] * 2,
    ]
    assert senders.export_once(spark, add_file(tmp_path, "tracking", rows), target) == 1
    assert "1 keys are no TimeUUIDs" in reports.text


def test_connector_rereads_files_only_when_an_older_file_arrives(
    spark, tmp_path, target, reports
):
    def add_file_and_export(mtime: int, event_time: str) -> int:
        log = add_file(
            tmp_path,
            "tracking",
            [make_event(event_time), make_event(event_time, create_time=event_time)],
        )
        os.utime(max(Path(log).iterdir()), (mtime, mtime))
        return senders.export_once(spark, log, target)

    files = {10: "24 10:00", 20: "24 11:00", 15: "24 12:00"}
    assert [add_file_and_export(*file) for file in files.items()] == [1, 1, 1]
    assert re.findall(r"(\d+) keys are no", reports.text) == ["1", "1", "3"]


def test_empty_extract_overwrites_previous_and_preserves_schema(
    spark, tmp_path, target
):
    log = add_file(tmp_path, "tracking", [make_event("24 10:00")])
    first = extracts.extract_events(
        spark, log, add_file(tmp_path, "fact_history", []), target
    )
    history = add_file(tmp_path, "fact_history", [make_fact("2025-03-24")])
    second = extracts.extract_events(spark, log, history, target)
    assert (first.read().count(), second.read().count()) == (1, 0)
    assert second.read().schema == first.read().schema


def test_log_upsert_ignores_stale_messages_and_quarantines_invalid_ones(
    spark, tmp_path, target
):
    row = make_event("24 10:00")
    rejects = str(tmp_path / "rejects")
    log = add_file(tmp_path, "tracking", [row])
    topic = add_file(
        tmp_path, "connector_topic", [make_message(2, connector_payload(row, bid=9))]
    )
    initial_rows = (
        keyed_log.upsert_log(spark, log, topic, target, rejects).read().collect()
    )
    add_file(
        tmp_path,
        "connector_topic",
        [make_message(1, connector_payload(row)), make_message(3, None)],
    )
    assert (
        keyed_log.upsert_log(spark, log, topic, target, rejects).read().collect()
        == initial_rows
    )
    assert [stored.bid for stored in initial_rows] == [9]
    assert [
        rejected.msg_offset
        for rejected in read_table(spark, rejects, TOPIC_SCHEMA).collect()
    ] == [3]


def test_interrupted_archival_preserves_rows_added_after_crash(
    spark, tmp_path, monkeypatch
):
    def crash(*args, **kwargs):
        raise Crash

    log = str(tmp_path / "log")
    archive_path = str(tmp_path / "archive")
    cutoff = parse_ts("24 12:00")
    rows = [make_event("24 10:00"), make_event("24 10:00"), make_event("24 12:00")]
    table = archive.import_log(spark, add_file(tmp_path, "tracking", rows), log)
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(VersionedTable, "replace", crash)
        archive.archive_log(spark, log, archive_path, cutoff)
    table.append(
        make_df(
            spark, "tracking", [make_event("23 09:00", written_at=parse_ts("24 11:00"))]
        )
    )
    assert [
        archive.archive_log(spark, log, archive_path, cutoff) for _ in range(2)
    ] == [1, 0]
    archive_table = archive.open_archive_table(spark, archive_path)
    assert [archive_table.read([date(2025, 3, day)]).count() for day in (23, 24)] == [
        1,
        2,
    ]
    assert [row.written_at for row in read_table(spark, log, LOG_SCHEMA).collect()] == [
        cutoff
    ]


def test_offset_gaps_are_found_across_days_and_slices(spark):
    times = {0: "24 10:00", 3: "25 10:00", 4: "24 11:00", 17: "25 11:00"}
    rows = [make_message(offset, b"ab", time) for offset, time in times.items()]
    messages_df = make_df(spark, "tracking_topic", rows)
    gaps_df = find_offset_gaps(
        messages_df.withColumn("topic", lit("t")), slice_bits=2
    ).orderBy("msg_date")
    assert [row[3:] for row in gaps_df.collect()] == [
        (2, 0, 4, 4, 0, 0, 1),
        (2, 3, 17, 4, 2, 14, 1),
    ]


def test_upsert_resumes_partially_processed_day(spark, tmp_path, target):
    history = add_file(
        tmp_path, "fact_history", [make_fact("2025-02-25", hours=9, clicks=2)]
    )
    log = add_file(
        tmp_path,
        "tracking",
        [make_event("2025-02-25 09:10", written_at=parse_ts("24 10:00"))],
    )
    late_events.upsert_facts(spark, log, history, target)
    add_file(
        tmp_path,
        "tracking",
        [make_event("2025-02-25 09:20", written_at=parse_ts("24 11:00"))],
    )
    table = late_events.upsert_facts(spark, log, history, target)
    assert [row.clicks for row in table.read().collect()] == [4]


def test_restatement_rewrites_only_partitions_with_late_rows(spark, tmp_path, target):
    log = add_file(
        tmp_path, "tracking", [make_event("20 10:00"), make_event("21 10:00")]
    )
    args = (log, target, str(tmp_path / "restatements"), parse_ts("24 00:00"))
    assert late_events.restate_facts(spark, *args).read().isEmpty()
    initial_version = open_daily_table(spark, target).version
    add_file(
        tmp_path, "tracking", [make_event("21 10:30", written_at=parse_ts("25 08:00"))]
    )
    late_events.restate_facts(spark, *args)
    table = open_daily_table(spark, target)
    rewritten_df = table.read_since(initial_version).select("dates", "clicks")
    assert rewritten_df.collect() == [(date(2025, 3, 21), 2)]
    assert table.read().count() == 2


def test_in_place_compaction_rewrites_only_partitions_with_new_loads(spark, target):
    rows = [make_fact("2025-02-24"), make_fact("2025-02-25"), make_fact("2025-02-25")]
    open_daily_table(spark, target).append(make_df(spark, "fact_history", rows))
    table = upkeep.compact_facts(spark, target)
    table.append(
        make_df(
            spark, "fact_history", [make_fact("2025-02-25", clicks=4, spend_hour=5.0)]
        )
    )
    compacted = upkeep.compact_facts(spark, target)
    rewritten_df = compacted.read_since(table.version).select(
        "clicks", "bid_set", "merged_rows"
    )
    assert rewritten_df.collect() == [(8, 3.13, 3)]
    assert compacted.read().count() == 2
    assert upkeep.compact_facts(spark, target).version == compacted.version


def test_drop_retries_rewrites_only_affected_partitions(spark, target):
    rows = [make_fact("2025-02-24"), make_fact("2025-02-25"), make_fact("2025-02-25")]
    open_daily_table(spark, target).append(make_df(spark, "fact_history", rows))
    assert upkeep.drop_retries(spark, target).read().count() == 2
    assert upkeep.drop_retries(spark, target).version == 2
    replaced = upkeep.replaced_folders(spark, target).collect()
    assert replaced == [("version=0000000001/dates=2025-02-25",)]


def test_drop_retries_keeps_identical_rows_from_null_and_zero_ids(spark, target):
    def make_batch(hour: int, *job_ids: int) -> list[dict]:
        updated_at = parse_ts(f"2025-02-25 {hour}:00")
        return [
            make_fact(job_id=job_id, hours=hour, sources="Kafka", updated_at=updated_at)
            for job_id in job_ids
        ]

    single = make_batch(10, 0, 0, 1)
    retried = make_batch(11, 0, 0, 1) * 2
    ambiguous = make_batch(12, 0, 0)
    open_daily_table(spark, target).append(
        make_df(spark, "fact_history", single + retried + ambiguous)
    )
    expected = [(10, 0), (10, 0), (10, 1), (11, 0), (11, 0), (11, 1), (12, 0), (12, 0)]
    for _ in range(2):
        deduplicated_df = upkeep.drop_retries(spark, target).read()
        assert_same_rows(deduplicated_df.select("hours", "job_id").collect(), expected)


def test_backfill_is_idempotent(spark, odd_data, target):
    dataset = Dataset(spark, odd_data)
    initial_version = upkeep.copy_facts(
        spark, dataset.location("fact_history"), target
    ).version
    runs = [
        upkeep.backfill_companies(spark, target, dataset.location("job"))
        for _ in range(2)
    ]
    assert [table.version for table in runs] == [initial_version + 1] * 2


def test_statements_overwrite_only_months_in_input(spark, tmp_path, target):
    jobs = add_file(tmp_path, "job", [])
    both_months = add_file(
        tmp_path / "both",
        "fact_history",
        [make_fact("2025-01-31"), make_fact("2025-02-01")],
    )
    february = add_file(
        tmp_path / "february", "fact_history", [make_fact("2025-02-02", clicks=9)]
    )
    write_statements(spark, both_months, jobs, target)
    statements_df = write_statements(spark, february, jobs, target).read()
    assert_same_rows(
        statements_df.select(month("month_start"), "clicks").collect(), [(1, 2), (2, 9)]
    )


def test_validation_counts_events_per_reason(spark, tmp_path, target):
    multi_error_event = make_event("24 11:00", bid=0, job_id=None)
    rows = [
        make_event("24 10:00"),
        multi_error_event,
        multi_error_event,
        make_event("24 12:00", bid=0),
    ]
    log = add_file(tmp_path, "tracking", rows)
    quarantine = str(tmp_path / "quarantine")
    assert validate_log(spark, log, target, quarantine) == {"bad_bid": 2, "no_job": 1}
    assert [
        read_table(spark, table, LOG_SCHEMA).count() for table in (target, quarantine)
    ] == [1, 2]


def test_unreadable_master_data_is_logged_and_returns_no_rows(spark, tmp_path, reports):
    # Simulate a corrupt Parquet file.
    (tmp_path / "master_publisher.parquet").write_text("this is not Parquet")
    result_df = master_publishers(spark, str(tmp_path))
    assert result_df.columns == [
        "publisher_id",
        "publisher_name",
        "master_rows",
        "distinct_names",
    ]
    assert result_df.isEmpty()
    assert "master data is unreadable" in reports.text
