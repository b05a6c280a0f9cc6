"""Process a scheduler's queued hourly load requests in a single run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnotnull, lit, when
from pyspark.sql.types import LongType

from trailhouse.jobs.star_load import StarLoader
from trailhouse.operators.requests import with_requested_hour
from trailhouse.periods import Hour, days_of
from trailhouse.schemas import ARRIVAL_DAY, ARRIVAL_HOUR, TEXT, columns
from trailhouse.sources.literals import literal_dataframe

_RECORD_COUNTS_SCHEMA = columns(
    **dict.fromkeys(ARRIVAL_HOUR, TEXT), n_records=LongType()
)


def process_load_requests(loader: StarLoader, requests_df: DataFrame) -> DataFrame:
    """Load each distinct hour requested in ``args`` and return a status row per request.

    ``status`` is ``usage_error``, ``no_data`` or ``loaded``. Loaded requests also include the
    hour's record count and the day's current row counts in the fact and user tables.
    """
    parsed_df = with_requested_hour(requests_df)
    is_valid = isnotnull("hour")
    requested_hours = (
        parsed_df.filter(is_valid).select(*ARRIVAL_HOUR).distinct().collect()
    )
    counts_by_hour = loader.load([Hour(*row) for row in requested_hours])
    days = days_of(list(counts_by_hour))

    record_counts = [
        (*hour, counts.n_records) for hour, counts in counts_by_hour.items()
    ]
    report_df = parsed_df.join(
        literal_dataframe(
            requests_df.sparkSession, record_counts, _RECORD_COUNTS_SCHEMA
        ),
        list(ARRIVAL_HOUR),
        "left",
    )
    is_loaded = isnotnull("n_records")
    for name, table in {"day_facts": loader.facts, "day_users": loader.users}.items():
        counts = table.read(days).groupBy(*ARRIVAL_DAY).agg(count("*").alias(name))
        report_df = report_df.join(counts, list(ARRIVAL_DAY), "left")
        report_df = report_df.withColumn(name, when(is_loaded, coalesce(name, lit(0))))

    status = (
        when(~is_valid, "usage_error").when(is_loaded, "loaded").otherwise("no_data")
    )
    return report_df.select(
        "request_id", status.alias("status"), "n_records", "day_facts", "day_users"
    )
