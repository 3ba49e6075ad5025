"""Test that incremental jobs give the same result regardless of input batching or crashes."""

import inspect

import pytest

from clickledger.catalog import QUERIES, render_sql
from tests import odd_rows
from tests.support import add_file, assert_matches_sql, retry_on_crash, write_dataset

# Maps each streaming query to its streaming source table.
STREAMS = {
    "stream_facts_load": "tracking_topic",
    "stream_hourly_state": "tracking_topic",
    "stream_company_enrichment": "tracking_topic",
    "stream_parse_messages": "tracking_topic",
    "stream_dead_letter_split": "tracking_topic",
    "stream_late_routing": "tracking_topic",
    "stream_sliding_traffic": "tracking_topic",
    "stream_marketing_roi": "tracking_topic",
    "stream_top_jobs": "tracking_topic",
    "stream_campaign_spend_alerts": "tracking_topic",
    "stream_dedup": "connector_topic",
    "stream_connector_facts": "connector_topic",
    "stream_click_bursts": "tracking",
    "stream_click_application_join": "tracking",
    "stream_publisher_silence": "tracking",
}
RESUMING_JOBS = [
    "batch_polling_loads",
    "cdc_overlap_dedup",
    "connector_incremental_export",
    "dead_letter_replay",
    "facts_incremental_upsert",
    "facts_late_restatement",
    "log_to_funnel_stream",
    "producer_polling_progress",
    "producer_publish_messages",
    "raw_log_archive",
    "stream_recent_dedup",
]

pytestmark = pytest.mark.usefixtures("crash_after_commits")


@pytest.fixture
def query(name, tmp_path, monkeypatch):
    """Return the named query, patched to reuse its output and checkpoint paths across runs."""
    module = inspect.getmodule(QUERIES[name])
    monkeypatch.setattr(
        module, "scratch_folder", lambda spark, label: str(tmp_path / label)
    )
    return QUERIES[name]


@pytest.mark.parametrize(("name", "table"), STREAMS.items())
def test_stream_recovers_with_out_of_order_batches(spark, tmp_path, query, name, table):
    rows = odd_rows.tables()[table]
    data_dir = write_dataset(
        tmp_path / "data", **odd_rows.tables() | {table: rows[::2]}
    )
    retry_on_crash(lambda: query(spark, data_dir))
    add_file(tmp_path / "data", table, rows[1::2])
    assert_matches_sql(
        retry_on_crash(lambda: query(spark, data_dir)), render_sql(name), data_dir
    )


@pytest.mark.parametrize("name", RESUMING_JOBS)
def test_batch_job_resumes_and_is_idempotent(spark, odd_data, query, name):
    assert_matches_sql(
        retry_on_crash(lambda: query(spark, odd_data)), render_sql(name), odd_data
    )
