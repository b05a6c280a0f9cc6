"""Spark session settings that the library's results depend on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Event IDs hash the formatted timestamp and reports split days at midnight, both in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has the statistics needed for data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON records with duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Adaptive query execution (AQE) sizes output files and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let reruns reuse generated code. By default the codegen cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # By default, Spark launches one task per path when listing many paths.
    if not spark.conf.get(_LISTING_PARALLELISM_CONF, None):
        spark.conf.set(_LISTING_PARALLELISM_CONF, parallelism(spark))
    return spark


def build_session(
    app_name: str = "trailhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the target task count, which is the shuffle partition count if explicitly set.

    Otherwise use the core count. Clusters may scale up, so they get at least Spark's default.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None):
        return shuffle_partitions
    return cores if is_local_mode(spark) else max(cores, shuffle_partitions)
