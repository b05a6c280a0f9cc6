"""Skew-aware window functions that distribute hot keys across tasks.

``Window.partitionBy("user_id")`` sorts a user's entire history in a single task, and a shared ID
such as ``guest`` can account for a third of the table. ``apply_per_key`` therefore processes regular
and hot keys separately. Regular keys are shuffled once and use standard windows. Hot key rows are
range-partitioned into evenly sized slices. Windows then run within each slice, with one or two
boundary rows added to carry state from the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    desc,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from trailhouse.operators.skew import HotKeys
from trailhouse.session import overridden, parallelism
from trailhouse.workspace import materialized

# Also bounds the number of rows in a window across a key's slices.
MAX_SLICES = 4096
_SLICES_PER_TASK = 4

# Spark samples three times this many rows per partition to determine the range boundaries.
_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class KeyWindows:
    """Window functions partitioned by non-null key, as provided by ``apply_per_key``.

    ``KeyWindows()`` has no keys and slices all rows in one global order. Only identical rows must
    share a slice, so callers should deduplicate or aggregate them first.
    """

    keys: Sequence[str] = ()
    sliced: bool = True

    def with_total(
        self, df: DataFrame, name: str, value: Column, aggregate: Aggregate = F.sum
    ) -> DataFrame:
        """Add column ``name`` with the aggregate of ``value`` over all rows of each key."""
        if not self.sliced:
            return df.withColumn(
                name, aggregate(value).over(Window.partitionBy(*self.keys))
            )
        totals = df.groupBy(*self.keys).agg(aggregate(value).alias(name))
        # Safe to broadcast: there is one row per hot key, so at most MAX_HOT_KEYS rows.
        return df.join(broadcast(totals), list(self.keys))

    def with_neighbours(
        self, df: DataFrame, order_by: Sequence[str], *extra_cols: str
    ) -> DataFrame:
        """Add ``previous`` and ``next`` structs with the ``order_by`` columns of adjacent rows.

        A struct is null if the key has no such row. The ordering must be unique within a key.
        ``extra_cols`` are included in the structs but are not part of the slicing order.
        """
        current = struct(*order_by, *extra_cols)

        def get_adjacent_rows(slices: GroupedData) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy("_slice")
            bounds = array(
                lag(F.max(current)).over(window), lead(F.min(current)).over(window)
            )
            slice_bounds = slices.agg(bounds.alias("ends"))
            return slice_bounds.select(
                *self.keys, "_slice", inline(array_compact("ends"))
            )

        row_window = Window.partitionBy(*self._parts).orderBy(*order_by)
        window_cols = {
            "previous": lag(current).over(row_window),
            "next": lead(current).over(row_window),
        }
        return self._with_columns(df, window_cols, order_by, get_adjacent_rows)

    def with_running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        name: str,
        value: Column,
        aggregate: Aggregate = F.sum,
        descending: bool = False,
    ) -> DataFrame:
        """Add column ``name`` with the running sum, maximum or minimum of ``value`` per key.

        ``descending`` applies only to the first ``order_by`` column.
        """
        sort_cols = [desc(order_by[0]) if descending else order_by[0], *order_by[1:]]

        def get_prior_totals(slices: GroupedData) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy("_slice")
            preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
            return slices.agg(
                aggregate(aggregate(name)).over(preceding_slices).alias(name)
            )

        boundary_rows_first = ["_is_row"] if self.sliced else []
        running_window = (
            Window.partitionBy(*self._parts)
            .orderBy(*boundary_rows_first, *sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        window_cols = {name: aggregate(name).over(running_window)}
        return self._with_columns(
            df.withColumn(name, value), window_cols, sort_cols, get_prior_totals
        )

    @property
    def _parts(self) -> list[str]:
        return [*self.keys, "_slice"] if self.sliced else list(self.keys)

    def _with_columns(
        self,
        df: DataFrame,
        window_cols: dict[str, Column],
        order_by: Sequence[Column | str],
        build_boundary_rows: Callable[[GroupedData], DataFrame],
    ) -> DataFrame:
        if not self.sliced:
            return df.withColumns(window_cols)
        df = _with_slice(df, [*self.keys, *order_by])
        boundary_rows = build_boundary_rows(df.groupBy(*self._parts)).withColumn(
            "_is_row", lit(False)
        )
        return (
            df.withColumn("_is_row", lit(True))
            .unionByName(boundary_rows, allowMissingColumns=True)
            .withColumns(window_cols)
            .filter("_is_row")
            .drop("_slice", "_is_row")
        )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame, KeyWindows], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``func`` to regular and hot keys separately and union the results.

    ``func`` must process each key independently. ``df`` is read more than once, so it should come
    directly from a table or a checkpoint.
    """
    if hot_keys is None:
        hot_keys = HotKeys.find(df, keys)
    result = func(
        df.filter(~hot_keys.is_hot).repartition(*keys), KeyWindows(keys, sliced=False)
    )
    return (
        result.unionByName(func(df.filter(hot_keys.is_hot), KeyWindows(keys)))
        if hot_keys
        else result
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its time.

    With ``forward``, match the earliest row at or after its time instead.

    Both sides must have ``keys`` and a non-null ``time_col``, and either may have hot keys. The new
    column ``name`` is a struct of the matched row's time and other non-key columns, which also break
    ties, or null if there is no match. Duplicate rows are removed. The sides are unioned and
    processed in one sorted pass, so no row pairs are generated.
    """
    right_struct = struct(time_col, *right.drop(*keys, time_col).columns).alias(name)
    combined = left.withColumn("_asks", lit(True)).unionByName(
        right.select(*keys, time_col, right_struct, lit(False).alias("_asks")),
        allowMissingColumns=True,
    )

    def fill_nearest_match(df: DataFrame, windows: KeyWindows) -> DataFrame:
        aggregate = F.min if forward else F.max
        order_by = [time_col, "_asks"]
        return windows.with_running(
            df.distinct(), order_by, name, col(name), aggregate, forward
        )

    return (
        apply_per_key(combined, keys, fill_nearest_match).filter("_asks").drop("_asks")
    )


def quantile_boundaries(df: DataFrame, value: Column, n_buckets: int) -> list[float]:
    """Return distinct approximate quantiles that split ``value`` into ``n_buckets`` even buckets.

    ``value`` may be numeric or a timestamp, which is converted to epoch seconds.
    """
    if n_buckets == 1:
        return []
    values = df.select(value.cast("double").alias("number"))
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    return sorted(
        set(values.approxQuantile("number", probabilities, min(0.01, 0.5 / n_buckets)))
    )


def _with_slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add each row's partition ID as ``_slice``.

    The total sample size is capped, regardless of table or cluster size. Even at ``MAX_SLICES``
    there are six sampled rows per slice, and each task handles several slices to balance the load.
    """
    spark = df.sparkSession
    n_slices = min(MAX_SLICES, _SLICES_PER_TASK * parallelism(spark))
    tie_breaker = xxhash64(*(name for name, dtype in df.dtypes if "map<" not in dtype))
    sliced = df.repartitionByRange(n_slices, *order_by, tie_breaker)
    sliced = sliced.withColumn("_slice", spark_partition_id())
    samples_per_slice = min(
        int(spark.conf.get(_SAMPLE_SIZE_CONF)), 2 * MAX_SLICES // n_slices
    )
    with overridden(spark, {_SAMPLE_SIZE_CONF: str(samples_per_slice)}):
        return materialized(sliced.coalesce(parallelism(spark)), "hot_rows")
