"""Hot key detection and skew-aware joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trailhouse.session import parallelism

# A key is hot if, estimated from a sample, it has at least this many rows and at least
# 1 / MAX_HOT_KEYS of all rows. This caps the number of hot keys at MAX_HOT_KEYS.
HOT_FROM_ROWS = 100_000
SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 4096

SALT = "_salt"
_SALTS_AT_HOT_THRESHOLD = 10


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of the ``keys`` columns. Falsy if there are none.

    ``salts`` maps each hot key's hash to its number of salt buckets. Classifying a key as hot only
    affects how work is distributed, never the result.
    """

    keys: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample, reading only the key columns."""
        sample = df.sample(SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy(xxhash64(*keys).alias("hash")).count()
        min_count = counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS
        skew_ratio = col("count") / greatest(
            lit(HOT_FROM_ROWS * SAMPLE_FRACTION), min_count
        )
        n_salts = least(
            ceil(skew_ratio * _SALTS_AT_HOT_THRESHOLD),
            lit(parallelism(df.sparkSession)),
        )
        return cls(
            keys, dict(counts.filter(skew_ratio >= 1).select("hash", n_salts).collect())
        )

    def __bool__(self) -> bool:
        return bool(self.salts)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys. Never null."""
        return xxhash64(*self.keys).isin(list(self.salts)) if self else lit(False)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column that distributes each hot key's rows across tasks.

        The salt is derived from the input partition ID. Unlike a row hash, this spreads out exact
        duplicates; unlike a random number, it is stable across task retries.
        """
        return df.withColumn(SALT, spark_partition_id() % self._n_salts)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per ``SALT`` value that ``scatter`` can assign."""
        return lookup.withColumn(SALT, explode(sequence(lit(0), self._n_salts - 1)))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``df`` to a ``lookup`` with few rows per key, salting the hot keys."""
        join_keys = [*self.keys, *also_on, SALT]
        return self.scatter(df).join(self.replicate(lookup), join_keys, how).drop(SALT)

    @cached_property
    def _n_salts(self) -> Column:
        entries = ", ".join(f"{key_hash}L, {n}" for key_hash, n in self.salts.items())
        salts_by_hash = expr(f"CAST(map({entries}) AS map<bigint, int>)")
        return when(self.is_hot, salts_by_hash[xxhash64(*self.keys)]).otherwise(1)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, detecting and salting hot keys.

    Suited to tables that may be mostly duplicates. Adaptive query execution (AQE) measures skew in
    compressed bytes, so it misses skew caused by identical rows.
    """
    return HotKeys.find(df, keys).join(df, lookup, how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a deduplicated, possibly skewed ``df`` to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions of ``df`` across tasks. Splitting requires both sides to come directly from a
    shuffle, which is not the case for a lookup just aggregated by the same keys. Adding the key
    hash to the join keys forces that shuffle and gives the sort a cheap leading column.
    """
    key_hash = xxhash64(*keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the value of its ``count_col``, splitting large counts across tasks."""
    chunk_starts = sequence(lit(1), col(count_col), lit(HOT_FROM_ROWS))
    copy_ids = sequence(
        "_start", least(col("_start") + HOT_FROM_ROWS - 1, col(count_col))
    )
    return (
        df.withColumn("_start", explode(chunk_starts))
        .repartition(parallelism(df.sparkSession), *df.columns, "_start")
        .withColumn("_copy", explode(copy_ids))
        .drop(count_col, "_start", "_copy")
    )
