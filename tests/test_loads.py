"""Test the star schema load jobs: reruns, crash recovery and late-arriving files."""

import pyarrow.parquet as pq
import pytest

from tests.samples import SimulatedCrash, count_values, drop, events, line, stopping_at
from trailhouse.jobs.compaction import compact
from trailhouse.jobs.current_users import current_user_table, merge_users
from trailhouse.jobs.zones import LakeZones
from trailhouse.operators.parsing import with_event_ts
from trailhouse.operators.star import events_to_observations
from trailhouse.periods import Day, Hour
from trailhouse.sources import files
from trailhouse.sources.batches import BatchTable
from trailhouse.sources.partitioned import PartitionedTable
from trailhouse.sources.raw_tree import RawTree

FIVE, SIX, NEXT_DAY = map(
    Hour.parse, ("2025/01/04/05", "2025/01/04/06", "2025/01/05/00")
)
JANUARY_RANGE = Day.parse("2025-01-01"), Day.parse("2025-01-31")


@pytest.fixture
def tree(spark, tmp_path):
    """Build a raw tree whose second hour has a late event with a newer IP than any in the first."""
    raw_dir = tmp_path / "raw"
    early_event = line(event_time="2025-01-04 05:00:00", ip="early")
    drop(
        raw_dir,
        "2025/01/04/05/a.json",
        early_event,
        line(event_time="2025-01-04 05:50:00"),
        "not json",
    )
    drop(
        raw_dir,
        "2025/01/04/06/b.json.gz",
        line(event_time="2025-01-04 05:20:00", ip="late"),
    )
    drop(raw_dir, "2025/01/05/00/c.json", early_event, line(user_id=None))
    return RawTree(spark, str(raw_dir))


@pytest.mark.parametrize("write", [2, 3, 4])
def test_zone_refresh_recovers_after_crash(tree, tmp_path, write):
    zones = LakeZones(tree, str(tmp_path / "zones"), ["view"])
    with stopping_at(PartitionedTable, "_write", write), pytest.raises(SimulatedCrash):
        zones.refresh()
    zones.refresh()
    zones.refresh(since=NEXT_DAY.arrival_day)
    assert count_values(zones.quarantine.read(), "reason") == {
        "malformed": 1,
        "null_user": 1,
    }
    assert count_values(zones.clean.read(), "hour") == {"05": 2, "06": 1, "00": 1}
    assert count_values(zones.facts.read(), "day") == {"04": 3}
    assert count_values(zones.users.read(), "day") == {"04": 1, "05": 1}


def test_reprocessing_corrected_file_clears_quarantine(tree, tmp_path):
    zones = LakeZones(tree, str(tmp_path / "zones"), ["view"])
    zones.validate([NEXT_DAY.arrival_day])
    drop(tmp_path / "raw", "2025/01/05/00/c.json", line(), line(user_id="u2"))
    zones.validate([NEXT_DAY.arrival_day])
    assert zones.quarantine.read().isEmpty()
    assert count_values(zones.clean.read(), "user_id") == {"u1": 1, "u2": 1}


def test_merge_users_is_idempotent_and_atomic(spark, tmp_path):
    table = current_user_table(spark, str(tmp_path))

    def merge(*overrides):
        merged_df = merge_users(
            table, events_to_observations(with_event_ts(events(spark, *overrides)))
        )
        return count_values(merged_df, "ip", "outcome")

    assert merge({"event_time": "10", "ip": "a"}, {"event_time": "30"}) == {
        ("a", "inserted"): 1
    }
    with stopping_at(BatchTable, "append"), pytest.raises(SimulatedCrash):
        merge({"event_time": "20", "ip": "b"})
    assert count_values(table.read(), "ip") == {"a": 1}
    assert merge({"event_time": "20", "ip": "b"}) == {("b", "updated"): 1}
    assert merge({"event_time": "20", "ip": "b"}) == {("b", "unchanged"): 1}
    assert merge({"event_time": "15", "ip": "c"}) == {("b", "unchanged"): 1}
