"""Generators for small input tables with many edge cases.

All values, including the malformed JSON, are synthetic. Timestamps fall on a coarse grid with one
microsecond of jitter, so that ties and exact boundaries (a minute, half an hour, a day, a week) are
common. The data is skewed: one user and one session each account for a third of the rows.
"""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_MAP = pa.map_(_TEXT, _TEXT)


def _texts(names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), _TEXT)


SCHEMAS = {
    "raw_lines": {"object_key": _TEXT, "line_no": pa.int64(), "line": _TEXT},
    "raw_events": {
        **_texts("event_time user_id session_id action page_url user_agent ip"),
        "attributes": _MAP,
        **_texts("year month day hour"),
    },
    "stored_facts": {
        "click_id": _TEXT,
        "event_time": _TIME,
        **_texts("user_id session_id action page_url"),
        "attrs": _MAP,
        **_texts("year month day"),
    },
    "stored_users": {
        "user_id": _TEXT,
        "first_seen": _TIME,
        "last_seen": _TIME,
        **_texts("user_agent ip year month day"),
    },
    "object_notices": {
        "notice_id": pa.int64(),
        "notice_time": _TIME,
        **_texts("event_name bucket_name object_key"),
        "size_bytes": pa.int64(),
    },
    "raw_files": {"file_id": pa.int64(), "object_key": _TEXT, "landed_at": _TIME},
    "run_requests": {
        "request_id": pa.int64(),
        "requested_at": _TIME,
        "args": pa.list_(_TEXT),
    },
    "allowed_actions": {"action": _TEXT},
}

ALLOWED_ACTIONS = "add_to_cart checkout click error purchase search signup view".split()

# U+FF5A sorts before U+1F600 by code point, but after it in UTF-16.
_USERS = [
    None,
    "",
    " ",
    "10",
    "2",
    "007",
    "Ana",
    "ana",
    "ana ",
    "ｚ",
    "\U0001f600",
    'a,"b"',
]
_USERS += ["null", "\U0001f600" * 64, "x" * 64 + " ", *(f"u{n}" for n in range(25))]
_SESSIONS = [None, "", "S1", *(f"s{n}" for n in range(70))]
_ACTIONS = ["view"] * 9 + ["click", "add_to_cart", "checkout", "purchase"] * 3
_ACTIONS += [None, "", "Purchase", " VIEW ", "view\t", "clicK", "a>b"]
_ACTIONS += ["search"] * 4 + ["error"] * 2
_URLS = [
    None,
    "",
    "?q=1",
    "/",
    "/?a#b",
    "/#x?y",
    "/P/1",
    "/ｚ",
    "/\U0001f600",
    "/" + "l" * 2048,
]
_URLS += [f"/p/{n}" for n in range(14)]
_AGENTS = [
    None,
    "",
    "/1",
    "Solo",
    "Alpha/1",
    "Alpha/2",
    "Beta/1 (x/y)",
    "Long/" + "g" * 1020,
]
_IPS = [None, "", "192.0.2.1", "192.0.2.2", "2001:db8::1", "9" * 65]
_AMOUNTS = [None, "", "5", "5.5", "5.50", "-3.25", "9999999999.99"]
_AMOUNTS += ["1e3", " 5", "5\n", "1.234", "٥"]
_TIME_OFFSETS = [
    timedelta(seconds=n) for n in (0, 0, 30, 60, 60, 120, 1800, 1860, 3600, 5400)
]
_DAYS_BACK = (0, 0, 1, 1, 1, 2, 6, 7, 8, 9, 14, 15, 16, 22, 29, 30, 31, 37)
_LATEST_TIME = datetime(2025, 10, 5, 18, tzinfo=UTC)

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0",
    "-1",
    "+17.9",
    "-0.5",
    "2025",
    "9999999999",
    "12345678901",
    "1759600000123",
    "1759600000\n",
    " 1759600000",
    "1.",
    "١٢٣",
    "2025-10-04",
    "2025-10-04Z",
    "2025-10-4",
    "2025-02-29",
    "2024-02-29T23:59:59.999999999-18:00",
    "1969-12-31T23:59:59.5Z",
    "2025-10-04T24:00:00",
    "2025-10-04T23:59:60Z",
    "2025-10-04T05:30",
    "2025-10-04t05:30:00",
    "2025-10-04T05:30:00+18:01",
    "2025-10-04T05:30:00+0200",
    "2025-10-04T05:30:00-00:30",
    "2025-10-04T05:30:00.1234567890Z",
    "2025-10-04 05:30:00 UTC",
    "05:30:00",
]

EDGE_CASE_LINES = [
    "",
    "  ",
    "null",
    "17",
    '"purchase"',
    "{}",
    ' \t{"action":"purchase"} ',
    '[{"action":"purchase"}]',
    '{"action":"purchase"',
    '{"action":"purchase"} trailing',
    '{"action":"purchase"}{"action":"purchase"}',
    '{"action":"purchase"},{"action":"purchase"}',
    '{"action":"purchase"}]',
    '{"action":"purchase"},1]',
    "{'action':'purchase'}",
    '{"action":"p\\u0075rchase","user_id":42,"event_time":1759600000,"attributes":{"amount":5.5}}',
    '{"\\u0061ction":"purchase","Action":"view","user_id":true,"ip":["a","b"],"attributes":null}',
    '{"action":"purchase","user_id":"u1","event_time":"0","attributes":"{\\"amount\\":\\"1\\"}"}',
    '{"action":"purchase","attributes":[],"a.b":1,"":2,"é":{"action":"view"}}',
    '{"attributes":{"action":"purchase","amount":null,"cart":{"n":2}}}',
    '{"action":["purchase"],"user_id":"\\ud83d\\ude00\\n","page_url":"\\/p\\/1 "}',
]

EDGE_CASE_ARGS = [
    None,
    [],
    ["2025", "10", "04"],
    ["2025", "10", "04", "05", "--force"],
    ["2025", "10", "4", "05"],
    ["2025", "10", "04", None],
    ["2025", None, "10", "04", "05"],
    ["2025 10", "04", "05"],
    ["2025/10", "04", "05", ""],
    ["2025", "10", "04", "24"],
    ["2025", "02", "30", "00"],
    ["0000", "10", "04", "05"],
    ["2025", "10", "04", "05\n"],
    ["2025", "10", "04", "٠٥"],
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1, size: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = _generate_raw_lines(rng, size // 3)
    return {
        "raw_lines": lines,
        "raw_events": _with_duplicates(
            rng, [_generate_raw_event(rng) for _ in range(size)], "attributes"
        ),
        "stored_facts": _with_duplicates(
            rng, [_generate_fact(rng) for _ in range(size)], "attrs"
        ),
        "stored_users": _generate_daily_users(rng, size // 4),
        "object_notices": _notices(rng, sorted({line["object_key"] for line in lines})),
        "raw_files": _generate_file_listing(
            rng, sorted({line["object_key"] for line in lines})
        ),
        "run_requests": _generate_requests(),
        "allowed_actions": [{"action": action} for action in ALLOWED_ACTIONS],
    }


def _generate_file_listing(rng: random.Random, keys: list[str]) -> list[dict]:
    """Sample keys with replacement, so the listing has both duplicate and missing files."""
    return [
        {
            "file_id": file_id,
            "object_key": key,
            "landed_at": _generate_timestamp(rng, rng.choice((0, 1, 2))),
        }
        for file_id, key in enumerate(rng.choices(keys, k=len(keys)))
    ]


def _generate_timestamp(rng: random.Random, days_back: int) -> datetime:
    jitter = timedelta(microseconds=rng.choice((0, 0, 0, 0, 1, -1)))
    return _LATEST_TIME - timedelta(days=days_back) - rng.choice(_TIME_OFFSETS) + jitter


def _arrival_partition(arrival_time: datetime) -> dict[str, str]:
    return dict(
        zip(("year", "month", "day", "hour"), f"{arrival_time:%Y %m %d %H}".split())
    )


def _generate_attributes(rng: random.Random) -> dict | None:
    choices = {
        "amount": _AMOUNTS,
        "Amount": ["1"],
        "category": [None, "", "tools", "Tools"],
        "campaign": [None, "", "ads", "Ads", "mail"],
        "referrer": [None, "https://a.example/", "https://b.example/"],
        "query": [None, "", "pan", "Pan", "pot"],
        "code": [None, "404", "500"],
    }
    keys = rng.sample(list(choices), rng.randint(0, len(choices)))
    return (
        None if rng.random() < 0.1 else {key: rng.choice(choices[key]) for key in keys}
    )


def _generate_event(rng: random.Random) -> tuple[dict, datetime]:
    """Return an event's fields and timestamp. A non-hot session mostly has one user and day."""
    session_id = "hot" if rng.random() < 1 / 3 else rng.choice(_SESSIONS)
    session_rng = (
        rng
        if session_id == "hot" or rng.random() < 0.03
        else random.Random(repr(session_id))
    )
    fields = {
        "user_id": "guest" if session_id == "hot" else session_rng.choice(_USERS),
        "session_id": session_id,
        "action": rng.choice(_ACTIONS),
        "page_url": rng.choice(_URLS),
    }
    return fields, _generate_timestamp(rng, session_rng.choice(_DAYS_BACK))


def _generate_fact(rng: random.Random) -> dict:
    fields, event_time = _generate_event(rng)
    partition = _arrival_partition(
        min(_LATEST_TIME, event_time + timedelta(days=rng.choice((0, 0, 0, 1))))
    )
    if rng.random() < 0.06:
        event_time = rng.choice(
            [None, event_time.replace(year=1969), event_time.replace(year=2035)]
        )
    hash_input = rng.randint(0, 3) if rng.random() < 0.03 else (fields, event_time)
    click_id = hashlib.sha256(repr(hash_input).encode()).hexdigest()
    return (
        {
            "click_id": click_id,
            "event_time": event_time,
            "attrs": _generate_attributes(rng),
        }
        | fields
        | partition
    )


def _generate_raw_event(rng: random.Random) -> dict:
    fields, event_time = _generate_event(rng)
    time_strings = [
        event_time.isoformat(),
        f"{event_time:%Y-%m-%d %H:%M:%S.%f}",
        f"{event_time.timestamp():.3f}",
    ]
    return {
        "event_time": rng.choice(
            EDGE_CASE_TIMESTAMPS if rng.random() < 0.2 else time_strings
        ),
        **fields,
        "user_agent": rng.choice(_AGENTS),
        "ip": rng.choice(_IPS),
        "attributes": _generate_attributes(rng),
        **_arrival_partition(
            event_time
            + timedelta(hours=rng.choice((-1, 0, 0, 1, 2, 3, 23, 24, 24 * 14)))
        ),
    }


def _with_duplicates(
    rng: random.Random, rows: list[dict], attrs_col: str
) -> list[dict]:
    """Append duplicates that are exact, arrive on the last day, or have different attributes."""
    overrides = [
        {},
        {},
        _arrival_partition(_LATEST_TIME),
        {attrs_col: {"amount": "7"}},
        {attrs_col: None},
    ]
    return rows + [
        row | rng.choice(overrides) for row in rng.choices(rows, k=len(rows) // 5)
    ]


def _generate_daily_users(rng: random.Random, size: int) -> list[dict]:
    keys = {
        (rng.choice([*_USERS[:-3], "guest"]), rng.choice(_DAYS_BACK))
        for _ in range(size)
    }

    def generate_seen_time(days_back: int) -> datetime | None:
        return (
            None
            if rng.random() < 0.15
            else _generate_timestamp(rng, days_back + rng.choice((0, 0, 1)))
        )

    return [
        {
            "user_id": user_id,
            "first_seen": generate_seen_time(days_back),
            "last_seen": generate_seen_time(days_back),
            "user_agent": rng.choice(_AGENTS),
            "ip": rng.choice(_IPS),
            **_arrival_partition(_LATEST_TIME - timedelta(days=days_back)),
        }
        for user_id, days_back in sorted(keys, key=repr)
    ]


def _generate_raw_lines(rng: random.Random, size: int) -> list[dict]:
    hours = ("03/23", "04/00", "04/05", "04/06", "05/01")
    file_names = ("a.json", "b.json.gz", "_hidden.json", "50% +é:[x].json.gz")
    lines_by_key = {
        f"weblog/2025/10/{hour}/{name}": [] for hour in hours for name in file_names
    }
    records = [
        json.dumps({name: event[name] for name in rng.sample(list(event), 11)})
        for event in (_generate_raw_event(rng) for _ in range(size))
    ]
    for line in [*records, *records[:30], *EDGE_CASE_LINES, *EDGE_CASE_LINES]:
        lines_by_key[rng.choice(list(lines_by_key))].append(line)
    lines_by_key["weblog/2025/10/02/07/only-bad.json"] = ["", "not json", ""]
    return [
        {"object_key": key, "line_no": line_no, "line": line}
        for key, lines in lines_by_key.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _notices(rng: random.Random, keys: list[str]) -> list[dict]:
    hour_starts = {
        key: datetime.strptime(key[7:20], "%Y/%m/%d/%H").replace(tzinfo=UTC)
        for key in keys
    }
    unmatched_keys = ["weblog/2025/10/04/03/deep/x.json", "weblog/2025/10/04/99/x.json"]
    unmatched_keys += ["weblog/2025/10/04/03", "other/2025/10/04/05/a.json", "x.json"]
    unmatched_keys += ["weblog/2025/10/04/05/gone.json"]
    event_bucket_pairs = [("PutObject", "site-raw")] * 3 + [
        ("CompleteMultipartUpload", "site-raw")
    ]
    event_bucket_pairs += [
        ("PutObject", "site-backup"),
        ("putobject", "site-raw"),
        ("DeleteObject", "site-raw"),
    ]
    delays = [
        timedelta(hours=1),
        timedelta(hours=2),
        timedelta(hours=2, microseconds=1),
    ]
    delays += [timedelta(days=2)]
    notifications = [
        {
            "notice_id": notice_id,
            "notice_time": hour_starts.get(key, _LATEST_TIME) + rng.choice(delays),
            **dict(zip(("event_name", "bucket_name"), rng.choice(event_bucket_pairs))),
            "object_key": key,
        }
        for notice_id, key in enumerate((keys + unmatched_keys) * 2)
    ]
    return notifications + notifications[::7]


def _generate_requests() -> list[dict]:
    hours = ("02 07", "03 23", "04 05", "04 06", "04 05", "04 07", "09 00")
    valid_args = [["2025", "10", *hour.split()] for hour in hours]
    return [
        {"request_id": request_id, "requested_at": _LATEST_TIME, "args": args}
        for request_id, args in enumerate(valid_args + EDGE_CASE_ARGS)
    ]
