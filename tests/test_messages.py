"""Tests comparing message parsing with Python's JSON parser on valid, edge-case and fuzzed input.

All payloads are synthetic.
"""

import json
import random
import re
from collections import Counter
from datetime import datetime

import pytest

from clickledger.functions.times import EPOCH, MILLISECOND
from clickledger.operators import messages
from clickledger.plans.audits.topics import count_field_types
from clickledger.schemas import EVENT_VALUE_COLUMNS, ID_COLUMNS
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    connector_payload,
    make_event,
    make_df,
    make_message,
    tracking_payload,
)

EDGE_CASE_PAYLOADS = [
    *odd_rows.INVALID_PAYLOADS,
    b'{"job_id":1,"job_id":2}',
    b'{"job_id":"x","job_id":2}',
    b'{"job_id":2,"job_id":"x"}',
    b'{"job_id":2,"job_id":null}',
    b'{"job\\u005fid":3,"custom_track":"cl\\u0069ck \\ud83d\\ude42"}',
    b'{"job_id":9223372036854775807,"group_id":-9223372036854775808,"campaign_id":-0}',
    b'{"job_id":1e2}',
    b'{"job_id":01}',
    b'{"bid":1E+2,"custom_track":"1E+2"}',
    b'{"bid":2147483648}',
    b'{"bid":NaN}',
    b'{"bid":"NaN"}',
    b'{"bid":""}',
    b'{"bid":true,"job_id":[1],"group_id":{"group_id":1}}',
    b'{"custom_track":"~click","~job_id":4,"_damaged":"x","end":""}',
    b'{"custom_track":"tab\there"}',
    b'{"job_id":1},{"end":""}]}',
    b'{"job_id":1,}',
    b'{"job_id":1}}',
    b',"job_id":1}',
    b"{'job_id':1}",
    b"{job_id:1}",
    b'{"job_id":1 /* note */}',
    b'\xef\xbb\xbf{"job_id":1}',
    b'"{}"',
    b" ",
]
JSON_FRAGMENTS = [
    *(bytes([byte]) for byte in b'{}[]",:\\ \n.-+e07~\xff'),
    b"null",
    b'"a":1',
    b'\\"',
    b"",
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def payloads(encode) -> list[bytes | None]:
    rng = random.Random(2)
    log = odd_rows.tables()["tracking"]
    edge_cases = [encode(log[0], **changes) for changes in odd_rows.INVALID_FIELDS]
    edge_cases += [encode(log[0], created_at=time) for time in odd_rows.EDGE_CASE_TIMES]
    fuzzed = []
    for row in log * 5:
        payload = encode(row)
        for _ in range(rng.choice([0, 1, 1, 2])):
            start = rng.randrange(len(payload) + 1)
            end = start + rng.choice([0, 1, 1, 3])
            payload = payload[:start] + rng.choice(JSON_FRAGMENTS) + payload[end:]
        # Skip surrogate escapes, since a lone surrogate cannot be encoded as UTF-8.
        if rb"\ud" not in payload:
            fuzzed.append(payload)
    return EDGE_CASE_PAYLOADS + edge_cases + fuzzed


def json_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(value):
    return value if isinstance(value, str) else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def integer(value, bits=64):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def reference_parse(payload: bytes | None, field_parsers: dict) -> tuple[dict, str]:
    fields = json_object(payload)
    if fields is None:
        return dict.fromkeys(field_parsers), "bad_json"
    values = {name: parse(fields.get(name)) for name, parse in field_parsers.items()}
    is_valid = all(
        values[name] is not None or fields.get(name) is None for name in field_parsers
    )
    return values, "ok" if is_valid else "bad_field"


def tracking_event(payload: bytes | None) -> tuple:
    field_parsers = {
        "custom_track": text,
        "bid": number,
        **dict.fromkeys(ID_COLUMNS, integer),
    }
    values, status = reference_parse(payload, field_parsers)
    raw_created_at = text((json_object(payload) or {}).get("created_at")) or ""
    match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", raw_created_at)
    try:
        created_at = match and datetime(*map(int, match.groups()))
    except ValueError:
        created_at = None
    return (
        created_at,
        *values.values(),
        "bad_created_at" if status == "ok" and not created_at else status,
    )


def connector_event(payload: bytes | None) -> tuple:
    field_parsers = {"create_time": text, "created_at": integer, "custom_track": text}
    field_parsers |= {
        "bid": lambda value: integer(value, 32),
        **dict.fromkeys(ID_COLUMNS, integer),
    }
    values, status = reference_parse(payload, field_parsers)
    try:
        values["created_at"] = EPOCH + values["created_at"] * MILLISECOND
    except (TypeError, OverflowError):
        values["created_at"] = None
    is_key_missing = status == "ok" and values["create_time"] is None
    return *values.values(), "no_key" if is_key_missing else status


def make_topic_df(spark, raw_payloads):
    return make_df(
        spark,
        "tracking_topic",
        [make_message(*args) for args in enumerate(raw_payloads)],
    )


@pytest.mark.parametrize(
    ("encode", "parse", "expected", "key"),
    [
        (tracking_payload, messages.parse_tracking, tracking_event, ()),
        (
            connector_payload,
            messages.parse_connector,
            connector_event,
            ("create_time",),
        ),
    ],
)
def test_parsing_matches_python_reference(spark, encode, parse, expected, key):
    raw_payloads = payloads(encode)
    parsed_df = parse(make_topic_df(spark, raw_payloads)).select(
        "msg_offset", *key, *EVENT_VALUE_COLUMNS, "status"
    )
    rows = {offset: tuple(values) for offset, *values in parsed_df.collect()}
    mismatches = {
        payload: rows[offset]
        for offset, payload in enumerate(raw_payloads)
        if rows[offset] != expected(payload)
    }
    assert mismatches == {}
    assert len({row[-1] for row in rows.values()}) == 4


def test_field_type_counts_match_python_reference(spark):
    raw_payloads = payloads(tracking_payload) + payloads(connector_payload)
    expected = Counter()
    for fields in map(json_object, raw_payloads):
        if fields is None:
            expected[None, "unreadable"] += 1
        else:
            expected.update(
                (name, JSON_TYPES[type(value)]) for name, value in fields.items()
            )
    counts_df = count_field_types({"any": make_topic_df(spark, raw_payloads)}).drop(
        "topic", "msg_date"
    )
    assert {
        (name, json_type): count for name, json_type, count in counts_df.collect()
    } == expected


def test_events_round_trip_through_connector_format(spark):
    log_df = make_df(spark, "tracking", odd_rows.tables()["tracking"]).drop(
        "written_at"
    )
    payloads_df = log_df.select(
        messages.connector_payload().cast("binary").alias("payload")
    )
    assert_same_rows(
        messages.valid_events(messages.parse_connector(payloads_df)).collect(),
        log_df.collect(),
    )


def test_tracking_payload_includes_nulls_and_truncates_fractional_seconds(spark):
    log_df = make_df(
        spark, "tracking", [make_event("24 10:00:59.999", bid=None, group_id=None)]
    )
    assert list(
        json.loads(log_df.select(messages.tracking_payload()).first()[0]).items()
    ) == [
        ("created_at", "2025-03-24 10:00:59"),
        ("job_id", 1),
        ("custom_track", "click"),
        ("bid", None),
        ("campaign_id", 100),
        ("group_id", None),
        ("publisher_id", 10),
    ]
