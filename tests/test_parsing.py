"""Test parsing of JSON lines, timestamps, IDs and amounts. The malformed JSON is synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from tests.samples import count_values, events, facts, line, records, utc
from trailhouse.functions.events import amount, browser, page
from trailhouse.operators.parsing import (
    parse_lines,
    profile_time_formats,
    with_event_ts,
)
from trailhouse.operators.star import to_daily_users, to_facts
from trailhouse.periods import Hour, UsageError
from trailhouse.schemas import TEXT, columns
from trailhouse.sources.literals import literal_dataframe


def lines(spark, *texts):
    return literal_dataframe(spark, [(text,) for text in texts], columns(line=TEXT))


def test_parses_timestamp_formats(spark):
    expected = {
        "2025-01-04": ("iso", utc("2025-01-04 00:00")),
        "2025-01-04 05:11:00": ("iso", utc("2025-01-04 05:11")),
        "2025-01-04T07:10:00.1234569+02:00": ("iso", utc("2025-01-04 05:10:00.123456")),
        "1735966800.9": ("epoch", utc("2025-01-04 05:00")),
        "2025": ("epoch", utc("1970-01-01 00:33:45")),
        "-1": ("epoch", utc("1969-12-31 23:59:59")),
        "1735966800000": ("unreadable", None),
        "2025-02-29": ("unreadable", None),
        "2025-01-04T05:11": ("unreadable", None),
        " 2025-01-04": ("unreadable", None),
        None: ("missing", None),
    }
    parsed = records(
        profile_time_formats(
            events(spark, *({"event_time": text} for text in expected))
        )
    )
    assert {
        row["event_time"]: (row["form"], row["event_ts"]) for row in parsed
    } == expected


def test_valid_line_must_be_single_json_object(spark):
    valid = ["{}", ' {"a": 1}\t', '{"a": 1, "a": 2}']
    malformed = [
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} {}",
        "{},1]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    lines_df = lines(spark, *valid, *malformed)
    assert set(count_values(parse_lines(lines_df).filter("malformed"), "line")) == set(
        malformed
    )
    assert set(
        count_values(parse_lines(lines_df, keep_malformed=False), "line")
    ) == set(valid)


def test_non_string_json_values_are_parsed_as_strings(spark):
    text = line(
        user_id=42, ip=["a"], attributes={"amount": 5.5, "cart": {"n": 2}, "gift": None}
    )
    [row] = parse_lines(lines(spark, text)).drop("record").collect()
    assert (row.user_id, row.ip, row.session_id) == ("42", '["a"]', None)
    assert row.attributes == {"amount": "5.5", "cart": '{"n":2}', "gift": None}


def test_click_id_hashes_non_null_fields(spark):
    all_null = dict.fromkeys(
        ("event_time", "user_id", "session_id", "action", "page_url")
    )
    raw_df = events(
        spark,
        {"event_time": "2025-01-04T07:00:00.120+02:00"},
        {"user_id": None},
        all_null,
    )
    hash_inputs = [
        "u1::s1::2025-01-04 05:00:00.12::view::/",
        "s1::2025-01-04 05:00:00::view::/",
        "",
    ]
    expected = {hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs}
    assert set(count_values(to_facts(with_event_ts(raw_df)), "click_id")) == expected


def test_daily_users_keep_latest_non_null_user_agent_and_ip(spark):
    raw_df = events(
        spark,
        {"event_time": "2025-01-04 05:30:00", "user_agent": "new"},
        {"event_time": "2025-01-04 05:00:00", "user_agent": "old", "ip": "192.0.2.1"},
        {"event_time": None, "user_agent": "undated", "ip": "192.0.2.9"},
    )
    users_df = to_daily_users(with_event_ts(raw_df))
    assert count_values(users_df, "first_seen", "last_seen", "user_agent", "ip") == {
        (utc("2025-01-04 05:00"), utc("2025-01-04 05:30"), "new", "192.0.2.1"): 1
    }


def test_amount_parses_only_plain_decimals(spark):
    texts = [
        "5",
        "-3.2",
        "9999999999.99",
        "1e3",
        " 5",
        "5\n",
        "1.234",
        "12345678901",
        None,
    ]
    facts_df = facts(
        spark, *({"attrs": {"amount": text}} for text in texts), {"attrs": None}
    )
    actual = count_values(facts_df.select(amount().cast("string").alias("sum")), "sum")
    assert actual == {"5.00": 1, "-3.20": 1, "9999999999.99": 1, None: 7}


def test_extracts_page_and_browser(spark):
    exprs = (
        page(lit("/a#x?y")),
        page(lit("?q")),
        browser(lit("A/1 B/2")),
        browser(lit("C")),
    )
    assert tuple(spark.range(1).select(*exprs).first()) == ("/a", "", "A", "C")


@pytest.mark.parametrize(
    "text", ["2025/1/04/05", "2025/02/30/00", "2025/01/04/24", "2025/01/04"]
)
def test_invalid_hour_raises_usage_error(text):
    with pytest.raises(UsageError):
        Hour.parse(text)
