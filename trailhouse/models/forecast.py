"""Forecast hourly event volume."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_trunc,
    dayofweek,
    explode,
    get,
    lit,
    nvl2,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from trailhouse.operators.calendars import each_hour


def forecast_hourly_volume(
    timed_events: DataFrame,
    actions: Sequence[str],
    train_from: datetime,
    train_until: datetime,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return hourly ``actual`` and ``forecast`` counts per action, starting at ``train_until``.

    The forecast for each hour of the week is the median of its training counts and one smoothed
    estimate. The median is robust to one-off spikes but preserves weekly peaks. The smoothed
    estimate stabilizes rare actions: it multiplies the action's level by hour-of-day and
    day-of-week seasonal factors shared across all actions. The first aggregation reduces the data
    to one row per action and hour.
    """
    end = train_until + horizon
    counts = (
        timed_events.filter(col("action").isin(list(actions)))
        .groupBy("action", date_trunc("hour", "event_ts").alias("event_hour"))
        .agg(count("*").alias("actual"))
    )
    time_ranges = timed_events.sparkSession.range(1).select(
        explode(lit(list(actions)).cast("array<string>")).alias("action"),
        lit(train_from).alias("first"),
        lit(end - timedelta(hours=1)).alias("last"),
    )
    hourly = (
        each_hour(time_ranges, "event_hour")
        .join(counts, ["action", "event_hour"], "left")
        .fillna(0)
    )

    hour = col("event_hour")
    is_training = hour < train_until
    season_keys = (F.hour(hour), dayofweek(hour))
    hour_of_week_window = Window.partitionBy("action", *season_keys)
    training_counts = collect_list(when(is_training, col("actual").cast("double")))

    def seasonal_factor(season_key: Column) -> Column:
        window = Window.partitionBy(season_key)
        expected = nvl2("usual", "level", lit(None))
        ratio = try_divide(F.sum("usual").over(window), F.sum(expected).over(window))
        return coalesce(ratio, lit(1))

    smoothed = (
        coalesce("level", lit(0))
        * seasonal_factor(season_keys[0])
        * seasonal_factor(season_keys[1])
    )
    return (
        hourly.withColumn("weeks", training_counts.over(hour_of_week_window))
        .withColumn("usual", _median(col("weeks")))
        .withColumn("level", avg("usual").over(Window.partitionBy("action")))
        .withColumn("smooth", smoothed)
        .filter(~is_training)
        .select(
            *hourly.columns,
            _median(array_append("weeks", col("smooth"))).alias("forecast")
        )
    )


def _median(values: Column) -> Column:
    ordered, n = sort_array(values), size(values)
    return (get(ordered, shiftright(n - 1, 1)) + get(ordered, shiftright(n, 1))) / 2
