"""Test the physical plan properties that job performance depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from clickledger.operators.hourly import (
    batch_facts,
    event_hour,
    stream_facts,
    track_measures,
)
from clickledger.operators.messages import parse_tracking, valid_events
from clickledger.schemas import ID_COLUMNS, TRACKS
from clickledger.sources.dataset import Dataset
from tests.support import assert_same_rows, physical_plan


def plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_batch_facts_shuffle_once_and_prune_columns(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    facts_df = batch_facts(dataset.read("tracking"), dataset.read("job"))
    assert plan_operators(facts_df).count("Exchange") == 1
    assert "BroadcastHashJoin" in plan_operators(facts_df)
    assert "create_time" not in physical_plan(facts_df)


def test_batch_facts_scan_events_once_with_large_lookup_table(
    spark, odd_data, limit_broadcasts
):
    limit_broadcasts(10)
    dataset = Dataset(spark, odd_data)
    plan = physical_plan(batch_facts(dataset.read("tracking"), dataset.read("job")))
    assert plan.count("tracking.parquet") == 1
    assert "Broadcast" not in plan


def test_conditional_aggregates_match_pivot(spark, odd_data):
    events_df = Dataset(spark, odd_data).read("tracking").dropna(subset="created_at")
    by_track = events_df.groupBy(*event_hour(), *ID_COLUMNS).pivot(
        "custom_track", list(TRACKS)
    )
    pivoted_df = by_track.agg(count("custom_track"), F.sum("bid"), avg("bid"))
    assert_same_rows(track_measures(events_df).collect(), pivoted_df.collect())


def test_filters_and_aggregates_do_not_reparse_messages(spark, odd_data):
    parsed_df = parse_tracking(Dataset(spark, odd_data).read("tracking_topic"))
    facts_df = stream_facts(valid_events(parsed_df).filter("bid > 0"))
    assert (
        physical_plan(facts_df).count("from_json")
        == physical_plan(parsed_df).count("from_json")
        == 2
    )
