"""Small tables sampled from a few edge-case values, so that ties and boundary cases are common.

All rows, names and corrupted payloads are synthetic test data.
"""

import random
from datetime import timedelta
from functools import cache

from tests.support import (
    parse_ts,
    connector_payload,
    make_event,
    make_fact,
    make_message,
    tracking_payload,
)

BIG_ID = 2**62 + 1
JOB_IDS = [1, 1, 1, 1, 2, 3, 4, 6, 99, 0, -3, BIG_ID, None]
PUBLISHER_IDS = [10, 10, 10, 10, 11, 12, 13, 14, 77, 0, None]
TRACKS = [
    *["click"] * 12,
    *["conversion"] * 4,
    *["qualified", "unqualified"] * 2,
    *[
        "CLICK",
        " click",
        "",
        "7",
        "true",
        'say "hi"\\ {x}\n',
        "việc 求人 🙂",
        "x" * 3000,
        None,
    ],
]
BIDS = [5, 5, 5, 5, 6, 6, 10, 11, 40, 0, -4, 2**31 - 1, None]

# The default cutoffs, a midnight, and a time in New York's daylight saving time gap.
BASE_TIMES = ["09 02:30", "10 00:00", "24 00:00", "25 00:00", "25 09:00"]
TIME_OFFSETS = [
    0,
    0,
    0.001,
    -0.001,
    0.5,
    1,
    -1,
    10,
    -10,
    10.001,
    20,
    -25,
    60,
    -61,
    -1800,
    -1800.001,
]
DELAYS = [0, 0, 0, 0, 0.25, 2, -60, -60.001, 3600, 3601, 86_400]
OLD_TIMES = [
    "1969-12-31 23:59:59.5",
    "2022-01-01",
    "2022-07-26 15:58:36",
    "2023-05-05 05:05",
]

INVALID_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"\x00\xff\xfe",
    b"[]",
    b"null",
    b"7",
    b"{}",
    b'{"a":"\xff"}',
]
INVALID_FIELDS = [
    {"job_id": "7"},
    {"group_id": 2.5},
    {"campaign_id": 2.0},
    {"publisher_id": 2**63},
    {"bid": "3"},
    {"bid": 7.5},
    {"custom_track": 7},
    {"custom_track": {"kind": "click"}},
    {"device": {"job_id": 5}, "tags": ["a"], "test": False},
    {"Job_ID": 5},
    {"create_time": None},
    {"create_time": 12},
]
EDGE_CASE_TIMES = [
    *[
        None,
        "",
        "unknown",
        "2025-02-30 10:00:00",
        "2025-03-24 24:00:00",
        " 2025-03-24 10:00:00",
    ],
    *["2025-03-24T10:00:00", "2025-03-24 10:00:00.5", "2025-03-09T02:30:00.123456Z"],
    *["2025-03-24T10:00:00+01:00", "1742810400000", 1742810400123, 0, -1, 1.5e12],
]


@cache
def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of a test dataset, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_log(rng)
    return {
        "tracking": events,
        "tracking_topic": _topic(rng, events, tracking_payload),
        "connector_topic": _topic(
            rng, events + _generate_corrections(rng, events), connector_payload
        ),
        "fact_history": _generate_facts(rng),
        "job": [
            {"id": 0, "company_id": 9, "campaign_id": 100, "group_id": 1000},
            {"id": 1, "company_id": 7, "campaign_id": 100, "group_id": 1000},
            {"id": 2, "company_id": 7, "campaign_id": 101},
            {"id": 3, "company_id": 7, "group_id": 1001},
            {"id": 4},
            {"id": 6, "company_id": 7, "campaign_id": 100, "group_id": 0},
            {"id": BIG_ID, "company_id": BIG_ID},
        ],
        "master_publisher": [
            {"id": publisher_id, "publisher_name": name}
            for publisher_id, name in [
                *[
                    (10, "Alpha"),
                    (10, "Alpha"),
                    (10, "ALPHA"),
                    (11, None),
                    (11, "Émile "),
                ],
                *[(12, None), (13, "Alpha"), (14, "🙂"), (14, "ｚ"), (15, "Idle")],
            ]
        ],
        "publisher_profile": [
            _make_profile(10, 5, 6, "LOW", "HIGH"),
            _make_profile(11, 10, 40, "HIGH", "LOW"),
            _make_profile(12, 6, 6, "MED", "MED"),
            _make_profile(77, 1, 3, "HIGH", "HIGH"),
        ],
    }


def _make_profile(
    publisher_id: int, bid_low: int, bid_high: int, quality: str, traffic: str
) -> dict:
    return {
        "publisher_id": publisher_id,
        "profile_name": f"Profile {publisher_id}",
        "bid_low": bid_low,
        "bid_high": bid_high,
        "quality": quality,
        "traffic": traffic,
    }


def _random_ids(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 0.35
    return {
        "job_id": 1 if is_hot_key else rng.choice(JOB_IDS),
        "publisher_id": 10 if is_hot_key else rng.choice(PUBLISHER_IDS),
        "campaign_id": rng.choice([100, 100, 100, 101, 0, None]),
        "group_id": rng.choice([1000, 1000, 1000, 0, None]),
    }


def _generate_log(rng: random.Random) -> list[dict]:
    rows = []
    for serial in range(700):
        event_time = parse_ts(rng.choice(BASE_TIMES)) + timedelta(
            seconds=rng.choice(TIME_OFFSETS)
        )
        written_at = event_time + timedelta(seconds=rng.choice(DELAYS))
        if rng.random() < 0.04:
            event_time = rng.choice([None, None, *OLD_TIMES])
        track, bid = rng.choice(TRACKS), rng.choice(BIDS)
        row = make_event(
            event_time,
            track,
            serial,
            written_at=written_at,
            bid=bid,
            **_random_ids(rng),
        )
        key = row["create_time"]
        edge_case_keys = [
            key.upper(),
            key + "\n",
            key[5:],
            f"{key[:14]}4{key[15:]}",
            f"import-{serial}",
        ]
        row["create_time"] = rng.choice([key] * 40 + edge_case_keys)
        rows += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    rekeyed_duplicates = [
        row | {"create_time": f"twin-{index}"} for index, row in enumerate(rows[:12])
    ]
    return rows + rekeyed_duplicates


def _generate_corrections(rng: random.Random, events: list[dict]) -> list[dict]:
    changes = [
        {"bid": 77},
        {"created_at": parse_ts("28 08:00")},
        {"created_at": None},
        {"job_id": None},
    ]
    corrected = [row | rng.choice(changes) for row in rng.sample(events, 120)]
    return corrected + [make_event("31 10:00", serial=serial) for serial in range(5)]


def _topic(rng: random.Random, events: list[dict], encode) -> list[dict]:
    messages = []
    for row in events:
        payload = encode(row)
        edge_case_payloads = [
            rng.choice(INVALID_PAYLOADS),
            rng.choice(
                [payload[:-9], payload + b" x", payload * 2, b"[" + payload + b"]"]
            ),
            b" \n" + payload.replace(b', "', b',\n "') + b"\r\n",
            encode(row, **rng.choice(INVALID_FIELDS)),
            encode(row, created_at=rng.choice(EDGE_CASE_TIMES)),
        ]
        payload = rng.choice([payload] * 12 + edge_case_payloads)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            sent_at = row["written_at"] + timedelta(seconds=rng.choice([0, 0, 30]))
            messages.append(
                make_message(
                    2**33 + len(messages), payload, sent_at, partition=rng.randrange(3)
                )
            )
    rng.shuffle(messages)
    return messages


def _generate_facts(rng: random.Random) -> list[dict]:
    days = ["2025-01-05", "2025-01-06", "2025-01-31", "2025-03-02", "2025-03-03", None]
    days += [f"2025-02-{day}" for day in range(19, 27)]
    timestamps = ["2025-02-16 23:59:59.999999", "2025-02-17", "2025-02-25 10:00:00.25"]
    timestamps += ["2025-02-25 10:20", "2025-03-03", "2025-03-03 00:00:00.000001"]
    rows = []
    for _ in range(500):
        source = rng.choice(["Cassandra", "Kafka"])
        row = make_fact(
            rng.choice(days),
            hours=rng.choice([0, 9, 9, 23]),
            spend_hour=rng.choice([None, 0.0, -3.0, 1.0, 10.0, 10.0, 12.5, 201.0]),
            clicks=rng.choice([None, 0, 1, 2, 8, 200]),
            conversion=rng.choice([None, None, None, None, 0, 0, 0, 1, 2]),
            qualified_application=rng.choice([None, None, 0, 1, 3]),
            disqualified_application=rng.choice([None, 0, 1]),
            company_id=rng.choice([None, None, 7, 8]),
            updated_at=parse_ts(
                rng.choice(timestamps + ["2025-03-10"] * (source == "Kafka"))
            ),
            sources=source,
            **_random_ids(rng),
        )
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    return rows
