"""Test timestamp arithmetic and TimeUUIDs against the Python standard library."""

import uuid
from datetime import datetime

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from clickledger.functions import times, timeuuid
from clickledger.plans.capture.keyed_log import generate_event_keys, timeuuid_encode
from clickledger.schemas import TEXT, TIME, make_schema
from clickledger.session import create_local_df
from clickledger.sources.facts import next_watermark
from tests.support import (
    assert_same_rows,
    parse_ts,
    read_distinct_events,
    make_event,
    make_df,
    make_timeuuid,
)

# A pre-epoch timestamp, one in New York's DST gap and one in its DST overlap.
EDGE_CASE_TIMES = [
    parse_ts("1969-12-31 23:59:59.5"),
    parse_ts("2025-03-09 02:30"),
    parse_ts("2025-11-02 01:30"),
]

few_examples = settings(max_examples=5, deadline=None, database=None)


def collect_function_results(spark, data_type, values, function) -> list:
    df = create_local_df(
        spark, [(value,) for value in values], make_schema(value=data_type)
    )
    return [row[0] for row in df.select(function(df.value)).collect()]


@few_examples
@example(moments=EDGE_CASE_TIMES)
@given(moments=st.lists(st.datetimes(), min_size=20))
def test_timestamp_truncation_and_round_trips(spark, moments):
    def apply_conversions(ts_col):
        millis = times.epoch_steps(ts_col, times.MILLISECOND)
        return array(
            times.floor_time(ts_col, times.HOUR),
            times.parse_timestamp(times.format_timestamp(ts_col)),
            times.from_epoch_steps(millis, times.MILLISECOND),
            times.as_utc(times.as_zoned(ts_col)),
        )

    assert collect_function_results(spark, TIME, moments, apply_conversions) == [
        [
            ts.replace(minute=0, second=0, microsecond=0),
            ts.replace(microsecond=0),
            ts.replace(microsecond=ts.microsecond // 1000 * 1000),
            ts,
        ]
        for ts in moments
    ]


def test_watermark_is_always_the_next_full_second():
    assert next_watermark(parse_ts("24 14:30:16.123")) == parse_ts("24 14:30:17")
    assert next_watermark(parse_ts("24 14:30:16")) == parse_ts("24 14:30:17")


@few_examples
@example(moments=[timeuuid.MIN_UUID_TIME, timeuuid.MAX_UUID_TIME, *EDGE_CASE_TIMES])
@given(
    moments=st.lists(
        st.datetimes(timeuuid.MIN_UUID_TIME, timeuuid.MAX_UUID_TIME), min_size=20
    )
)
def test_timeuuid_decoding_rounds_down_and_is_case_insensitive(spark, moments):
    keys = [make_timeuuid(ts, extra_ticks=5) for ts in moments]
    keys += [key.upper() for key in keys]
    assert (
        collect_function_results(spark, TEXT, keys, timeuuid.timeuuid_time)
        == moments * 2
    )


def test_malformed_timeuuids_decode_to_null(spark):
    key = make_timeuuid(parse_ts("24 10:00"))
    # The malformed keys are synthetic.
    keys = [
        None,
        "",
        "no-key",
        f" {key}",
        f"{key}\n",
        key[1:],
        f"g{key[1:]}",
        f"٣{key[1:]}",
    ]
    keys += [key.replace("-", ""), str(uuid.UUID(key, version=4))]
    assert collect_function_results(spark, TEXT, keys, timeuuid.timeuuid_time) == [
        None
    ] * len(keys)


def test_generated_keys_are_unique_deterministic_and_encode_event_time(spark, any_data):
    events = read_distinct_events(any_data)
    rows = timeuuid_encode(spark, any_data).collect()
    assert len({row.new_key for row in rows}) == len(rows) == len(events)
    for row in rows:
        event = events[row.create_time]
        key = uuid.UUID(row.new_key)
        assert row.event_time == (event["created_at"] or event["written_at"])
        assert row.new_key[:18] == row.time_groups == make_timeuuid(row.event_time)[:18]
        assert (str(key), key.variant, key.version) == (row.new_key, uuid.RFC_4122, 1)
    assert_same_rows(timeuuid_encode(spark, any_data).collect(), rows)


def test_timestamps_outside_60_bit_range_produce_null_keys(spark):
    timestamps = [
        timeuuid.MIN_UUID_TIME - times.MICROSECOND,
        datetime.min,
        datetime.max,
    ]
    rows = [
        make_event("24 10:00", serial=n, created_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    keys_df = generate_event_keys(make_df(spark, "tracking", rows)).select(
        "time_groups", "new_key"
    )
    assert keys_df.collect() == [(None, None)] * 3
