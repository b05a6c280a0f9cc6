"""Detect which arrival-day partitions of a table have changed since they were copied.

A day's *version* is a fingerprint of its row count and file names, computed without reading any
data columns. Spark gives every file a unique name, so each write to a day changes its version.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, input_file_name, substring_index

from trailhouse.periods import Day
from trailhouse.schemas import ARRIVAL_DAY
from trailhouse.sources.catalog import quote_literal

_VERSION_SQL = "concat_ws(':', count(*), sum(xxhash64({file_name}) & 16777215))"
_DAY_SQL = f"concat_ws('-', {', '.join(ARRIVAL_DAY)})"


def of(df: DataFrame) -> dict[Day, str]:
    """Compute the version of each arrival day. ``df`` must be read directly from a table."""
    with_file_df = df.withColumn("file", substring_index(input_file_name(), "/", -1))
    versions_df = with_file_df.groupBy(*ARRIVAL_DAY).agg(
        expr(_VERSION_SQL.format(file_name="file"))
    )
    return {Day(*day): version for *day, version in versions_df.collect()}


def is_unchanged_sql(table: str, versions: Mapping[Day, str]) -> str:
    """Build a SQL predicate for arrival days whose version in ``table`` matches ``versions``.

    Spark evaluates it before the main scan and prunes the partitions that do not match.
    """
    versions_sql = f"from_json({quote_literal(serialize_versions(versions))}, 'map<string, string>')"
    unchanged_days_sql = f"""
        SELECT {_DAY_SQL} AS name
        FROM {table}
        WHERE map_contains_key({versions_sql}, {_DAY_SQL})
        GROUP BY {", ".join(ARRIVAL_DAY)}
        HAVING {_VERSION_SQL.format(file_name="_metadata.file_name")} = {versions_sql}[name]"""
    return f"array_contains((SELECT collect_list(name) FROM ({unchanged_days_sql})), {_DAY_SQL})"


def serialize_versions(versions: Mapping[Day, str]) -> str:
    return json.dumps(
        {"-".join(day): version for day, version in sorted(versions.items())}
    )


def deserialize_versions(versions_json: str) -> dict[Day, str]:
    return {
        Day.parse(day): version for day, version in json.loads(versions_json).items()
    }
