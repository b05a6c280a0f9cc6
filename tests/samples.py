"""Synthetic test data builders and shared test helpers."""

import gzip
import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from trailhouse.schemas import FACT_CLICKS, RAW_EVENTS
from trailhouse.sources.literals import literal_dataframe

_EVENT_DEFAULTS = {
    "user_id": "u1",
    "session_id": "s1",
    "action": "view",
    "page_url": "/",
}
_EVENT_DEFAULTS |= {"year": "2025", "month": "01", "day": "04", "hour": "05"}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def events(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw events DataFrame with one row per dict of overrides to the defaults."""
    rows = [
        _EVENT_DEFAULTS | {"event_time": "2025-01-04T05:00:00Z"} | override
        for override in overrides
    ]
    return literal_dataframe(
        spark, [tuple(map(row.get, RAW_EVENTS.names)) for row in rows], RAW_EVENTS
    )


def facts(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a fact DataFrame with one row per dict of overrides, each with a unique default ID."""
    defaults = _EVENT_DEFAULTS | {"event_time": utc("2025-01-04 05:00")}
    rows = [
        defaults | {"click_id": f"id{n}"} | override
        for n, override in enumerate(overrides)
    ]
    values = [tuple(map(row.get, FACT_CLICKS.names)) for row in rows]
    return literal_dataframe(spark, values, FACT_CLICKS)


def line(**overrides: object) -> str:
    defaults = {"event_time": "2025-01-04T05:00:00Z", "user_id": "u1", "action": "view"}
    return json.dumps(defaults | overrides)


def drop(raw_dir: Path, key: str, *lines: str) -> None:
    """Simulate a producer by writing ``lines`` to ``raw_dir / key``, gzipped for ``.gz`` keys."""
    path = raw_dir / key
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{text}\n" for text in lines).encode()
    path.write_bytes(gzip.compress(content) if key.endswith(".gz") else content)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def count_values(df: DataFrame, *expressions: str) -> Counter:
    """Count rows by the value of one expression, or by the tuple of values of several."""
    rows = (tuple(row.values()) for row in records(df.selectExpr(*expressions)))
    return Counter(row if len(expressions) > 1 else row[0] for row in rows)


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the Parquet files under ``directory``, skipping ``_``-prefixed paths as readers do."""
    return {
        path
        for path in Path(directory).rglob("*.parquet")
        if not any(part.startswith("_") for part in path.relative_to(directory).parts)
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(target: object, name: str, fail_on_call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise ``SimulatedCrash`` on call number ``fail_on_call``."""
    original = getattr(target, name)
    call_counter = iter(range(1, 2**31))

    def call_or_crash(*args, **kwargs):
        if next(call_counter) == fail_on_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(target, name, call_or_crash):
        yield
