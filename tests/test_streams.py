"""Test streaming jobs across micro-batches: late data, corrections and day boundaries."""

import os
import random
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickledger.catalog import render_sql
from clickledger.functions.times import HOUR, SECOND
from clickledger.operators.merge import Periods
from clickledger.sources.versioned import VersionedTable
from clickledger.streaming import (
    ad_activity,
    changes,
    facts,
    monitors,
    routing,
    silence,
)
from clickledger.streaming.runner import Pace
from tests import odd_rows
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    connector_payload,
    make_event,
    make_df,
    make_message,
    tracking_payload,
    write_dataset,
)

ONE_FILE_PER_BATCH = Pace(batch_size=1)


@pytest.fixture
def in_batches(tmp_path):
    """Return a function that writes batches of rows as files that a stream reads in order."""

    def write_batches(
        table: str, first_batch: list[dict], *later_batches: list[dict]
    ) -> str:
        write_dataset(tmp_path, **{table: first_batch})
        for rows in later_batches:
            add_file(tmp_path, table, rows)
        location = tmp_path / f"{table}.parquet"
        for mtime, file in enumerate(sorted(location.iterdir()), start=1):
            os.utime(file, (mtime, mtime))
        return str(location)

    return write_batches


@pytest.fixture
def outputs(tmp_path) -> tuple[str, str]:
    """Return the output table and checkpoint paths."""
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


def make_tracking_message(offset: int, time: str, **overrides) -> dict:
    return make_message(offset, tracking_payload(make_event(time, **overrides)))


def test_appends_once_per_non_empty_micro_batch(spark, in_batches, outputs, reports):
    first_batch = [
        make_tracking_message(0, "24 10:00", bid=1),
        make_tracking_message(1, "24 10:01", bid=2),
    ]
    topic = in_batches(
        "tracking_topic",
        first_batch,
        [],
        [make_tracking_message(2, "24 10:02", bid=None)],
    )
    load_times = [parse_ts("24 10:01:30"), parse_ts("24 10:02:30")]
    table = facts.append_facts(
        spark, topic, *outputs, ONE_FILE_PER_BATCH, iter(load_times).__next__
    )
    assert_same_rows(
        table.read().select("updated_at", "clicks", "bid_set").collect(),
        [(load_times[0], 2, 1.5), (load_times[1], 1, 0.0)],
    )
    assert reports.text.count("appended 1 fact rows") == 2


def test_dead_letter_replay_preserves_raw_payloads(
    spark, in_batches, outputs, tmp_path
):
    # Both payloads are synthetic.
    malformed = b"\xff{"
    iso_payload = tracking_payload(
        make_event("24 10:00"), created_at="2025-03-24T10:00:00Z"
    )
    topic = in_batches(
        "tracking_topic", [make_message(0, malformed), make_message(1, iso_payload)]
    )
    (events_path, checkpoint), dlq_path = outputs, str(tmp_path / "letters")
    events_table, dlq_table = routing.split_dead_letters(
        spark, topic, events_path, dlq_path, checkpoint
    )
    assert [
        routing.replay_dead_letters(spark, dlq_path, events_path) for _ in range(2)
    ] == [1, 0]
    events_table.refresh()
    dlq_table.refresh()
    assert events_table.read().select("msg_offset", "ts").collect() == [
        (1, parse_ts("24 10:00"))
    ]
    assert dlq_table.read().select("payload", "status").collect() == [
        (malformed, "bad_json")
    ]


def test_in_order_duplicates_do_not_trigger_rewrites(spark, in_batches, outputs):
    old = connector_payload(make_event("24 10:00"))
    new = connector_payload(make_event("24 11:00"))
    topic = in_batches(
        "connector_topic",
        [make_message(0, old)],
        [make_message(1, old), make_message(2, new)],
    )
    table = changes.keep_first_deliveries(spark, topic, *outputs, ONE_FILE_PER_BATCH)
    assert sorted(row.msg_offset for row in table.read().collect()) == [0, 2]
    assert [row.msg_offset for row in table.read_since(1).collect()] == [2]


def test_recent_duplicates_are_dropped_after_restart(
    spark, in_batches, outputs, tmp_path
):
    old = connector_payload(make_event("24 10:00"))
    new = connector_payload(make_event("24 11:00"))
    topic = in_batches("connector_topic", [make_message(0, old)])
    changes.drop_recent_repeats(spark, topic, *outputs, horizon=HOUR)
    add_file(
        tmp_path,
        "connector_topic",
        [make_message(1, old, "25 12:30"), make_message(2, new)],
    )
    table = changes.drop_recent_repeats(spark, topic, *outputs, horizon=HOUR)
    assert sorted(row.msg_offset for row in table.read().collect()) == [0, 2]


def test_duplicates_refresh_state_ttl_and_expired_keys_are_evicted(
    spark, in_batches, outputs
):
    payload = connector_payload(make_event("24 10:00"))
    other_payload = connector_payload(make_event("24 11:00"))
    times = ["25 12:00", "25 13:00", "25 14:00", "25 15:00:00.000001"]
    first_batch, *later_batches = (
        [make_message(offset, payload, time)] for offset, time in enumerate(times)
    )
    topic = in_batches(
        "connector_topic",
        [*first_batch, make_message(9, other_payload)],
        *later_batches,
    )
    table = changes.drop_recent_repeats(
        spark, topic, *outputs, HOUR, ONE_FILE_PER_BATCH
    )
    assert sorted(row.msg_offset for row in table.read().collect()) == [0, 3, 9]
    state_df = VersionedTable(spark, f"{outputs[1]}/recent").read()
    assert state_df.select("create_time").distinct().count() == 1


def test_inactivity_alert_opens_closes_and_is_split_by_late_event(
    spark, outputs, tmp_path
):
    def ingest_and_get_alerts(*rows: dict) -> list[tuple]:
        table = silence.keep_silence_alerts(
            spark, add_file(tmp_path, "tracking", rows), *outputs
        )
        return sorted(row[1:] for row in table.read().collect())

    ten_am = parse_ts("24 10:00")
    noon = parse_ts("24 12:00")
    one_pm = parse_ts("24 13:00")
    assert ingest_and_get_alerts(
        make_event(ten_am), make_event(noon, publisher_id=None)
    ) == [(ten_am, None, 7200)]
    assert ingest_and_get_alerts(make_event(one_pm)) == [(ten_am, one_pm, 10800)]
    assert ingest_and_get_alerts(make_event(noon)) == [(ten_am, noon, 7200)]


def test_applies_latest_correction_and_ignores_stale_versions(
    spark, in_batches, outputs, tmp_path
):
    row = make_event("24 10:00")
    versions = {
        1: row,
        3: row | {"created_at": parse_ts("26 08:00"), "bid": 9},
        2: row | {"bid": 7},
    }
    batches = (
        [make_message(offset, connector_payload(values))]
        for offset, values in versions.items()
    )
    (target_path, checkpoint), rejects_path = outputs, str(tmp_path / "rejects")
    topic = in_batches("connector_topic", *batches)
    table = changes.keep_corrected_facts(
        spark, topic, target_path, rejects_path, checkpoint, ONE_FILE_PER_BATCH
    )
    assert table.read().select("hours", "clicks", "spend_hour").collect() == [
        (8, 1, 9.0)
    ]


def test_late_click_moves_spend_alert_earlier(spark, in_batches, outputs):
    first_batch = [
        make_tracking_message(hour, f"24 {hour}:00", bid=60)
        for hour in (10, 12, 14, 16)
    ]
    later_batches = [
        [make_tracking_message(0, "24 18:00", bid=1)],
        [make_tracking_message(1, "24 11:00", bid=40)],
    ]
    topic = in_batches("tracking_topic", first_batch, *later_batches)
    alerts_df = monitors.keep_spend_alerts(
        spark, topic, *outputs, pace=ONE_FILE_PER_BATCH
    ).read()
    assert alerts_df.drop("campaign_id", "dates").collect() == [
        (parse_ts("24 11:00"), 100.0, 281.0)
    ]


@pytest.mark.parametrize("cuts", [(0, 1000), (0, 333, 999, 1000)])
def test_fractional_bids_reach_spend_cap_without_rounding_error(
    spark, in_batches, outputs, cuts
):
    clicks = [
        make_tracking_message(n, parse_ts("24 10:00") + n // 3 * SECOND, bid=0.1)
        for n in range(1000)
    ]
    topic = in_batches(
        "tracking_topic", *(clicks[start:end] for start, end in pairwise(cuts))
    )
    alerts_df = monitors.keep_spend_alerts(
        spark, topic, *outputs, pace=ONE_FILE_PER_BATCH
    ).read()
    assert alerts_df.drop("campaign_id", "dates").collect() == [
        (parse_ts("24 10:05:33"), 100.0, 100.0)
    ]


def test_extreme_bids_count_towards_spend_cap(spark, in_batches, outputs):
    bids = {"24 10:00": 2e-30, "24 11:00": 2e-30, "24 12:00": 1e200}
    topic = in_batches(
        "tracking_topic",
        [make_tracking_message(0, time, bid=bid) for time, bid in bids.items()],
    )
    alerts_df = monitors.keep_spend_alerts(spark, topic, *outputs, cap=3e-30).read()
    assert alerts_df.drop("campaign_id", "dates").collect() == [
        (parse_ts("24 11:00"), 4e-30, 1e200)
    ]


def test_small_batches_do_not_rewrite_large_partition(spark, in_batches, outputs):
    large_batch = [
        make_tracking_message(job, "24 10:00", job_id=job * 7919)
        for job in range(20_000)
    ]
    small_batches = (
        [make_tracking_message(0, "24 10:30", job_id=job, bid=16) for job in (0, -n)]
        for n in range(1, 11)
    )
    topic = in_batches("tracking_topic", large_batch, *small_batches)
    table = facts.keep_hourly_facts(spark, topic, *outputs, ONE_FILE_PER_BATCH)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in Path(outputs[0]).rglob("*.parquet")
    )
    assert rows_written == 20_000 + 10 * 2 + 9
    assert table.read().count() == 20_010
    assert table.read().filter("job_id = 0").select("clicks", "bid_set").collect() == [
        (11, 15.0)
    ]


def test_periods_cover_batch_hours_plus_margin(spark):
    times = ["24 10:59", "24 11:00", "24 23:30", None]
    events_df = make_df(
        spark,
        "tracking",
        [make_event(time, written_at=parse_ts("25 00:00")) for time in times],
    )
    periods = Periods.around(events_df, "created_at", margin=SECOND)
    assert periods.bounds == [
        (parse_ts("24 09:59:59"), parse_ts("24 12:00:00.999999")),
        (parse_ts("24 22:59:59"), parse_ts("25 00:00:00.999999")),
    ]
    assert periods.days() == {
        parse_ts("24 00:00").date(),
        parse_ts("25 00:00").date(),
        None,
    }
    assert events_df.filter(periods.overlap("created_at")).count() == 4


@pytest.mark.parametrize(("lateness", "clicks"), [(None, 2), (HOUR, 1)])
def test_windows_drop_late_events_only_when_lateness_is_set(
    spark, in_batches, outputs, lateness, clicks
):
    times = ["24 10:00", "24 20:00", "24 20:01", "24 10:01"]
    topic = in_batches(
        "tracking_topic",
        *([make_tracking_message(*offset_time)] for offset_time in enumerate(times)),
    )
    table = monitors.keep_traffic(
        spark, topic, *outputs, HOUR, HOUR, lateness, ONE_FILE_PER_BATCH
    )
    assert table.read().orderBy("window_start").first().clicks == clicks


def test_late_clicks_merge_and_extend_multi_day_burst(spark, in_batches, outputs):
    clicks = [make_event(parse_ts("20 23:00") + hours * HOUR) for hours in range(100)]
    late_batches = [[clicks.pop(index)] for index in (50, -1, 0)]
    source_path = in_batches("tracking", clicks, *late_batches)
    bursts = ad_activity.keep_click_bursts(
        spark, source_path, *outputs, gap=HOUR, pace=ONE_FILE_PER_BATCH
    )
    assert bursts.read().collect() == [
        (1, 10, parse_ts("20 23:00"), parse_ts("25 02:00"), 100, 500)
    ]


@pytest.mark.parametrize(
    ("job", "query", "spread"),
    [
        (ad_activity.keep_click_bursts, "stream_click_bursts", 150 * SECOND),
        (
            ad_activity.keep_application_matches,
            "stream_click_application_join",
            20 * HOUR,
        ),
    ],
)
def test_out_of_order_events_across_midnight_match_sql(
    spark, in_batches, outputs, tmp_path, job, query, spread
):
    rng, seconds = random.Random(3), spread // SECOND
    rows = [
        make_event(
            parse_ts("25 00:00") + timedelta(seconds=rng.randint(-seconds, seconds)),
            rng.choice(["click", "click", "conversion"]),
            serial,
            job_id=rng.choice([1, 1, 1, 2, 10, None]),
            publisher_id=rng.choice([10, 10, 10, None]),
        )
        for serial in range(300)
    ]
    source_path = in_batches(
        "tracking", rows[:270], rows[270:280], rows[275:290], rows[290:]
    )
    table = job(spark, source_path, *outputs, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(table.read(), render_sql(query), str(tmp_path))


@pytest.mark.parametrize(
    ("job", "query", "table"),
    [
        (facts.keep_hourly_facts, "stream_hourly_state", "tracking_topic"),
        (monitors.keep_spend_alerts, "stream_campaign_spend_alerts", "tracking_topic"),
        (changes.keep_first_deliveries, "stream_dedup", "connector_topic"),
        (ad_activity.keep_click_bursts, "stream_click_bursts", "tracking"),
    ],
)
def test_merges_small_batch_into_large_table(
    spark, in_batches, outputs, tmp_path, limit_broadcasts, job, query, table
):
    limit_broadcasts(1000)
    rows = odd_rows.tables()[table]
    result = job(
        spark,
        in_batches(table, rows[40:], rows[:40]),
        *outputs,
        pace=ONE_FILE_PER_BATCH,
    )
    assert_matches_sql(result.read(), render_sql(query), str(tmp_path))
