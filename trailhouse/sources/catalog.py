"""Register databases, external tables and their partitions in the session catalog.

Registration is idempotent and never copies data.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trailhouse.functions.records import PARSING_STEPS
from trailhouse.periods import Hour
from trailhouse.schemas import ARRIVAL_HOUR, EVENT_FIELDS, TEXT, columns
from trailhouse.sources import files
from trailhouse.sources.partitioned import Partition, PartitionedTable
from trailhouse.sources.raw_tree import RawTree


def quote_identifier(name: str) -> str:
    """Quote a database name or qualified table name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_literal(location)}"
    )


def create_external_table(
    spark: SparkSession,
    table_name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Create an external table over the files at ``location`` if it does not exist."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(table_name)} ({schema.toDDL()})"
        f" USING {file_format} {partition_clause} LOCATION {quote_literal(location)}"
    )


def create_partitioned_table(table: PartitionedTable, table_name: str) -> None:
    """Create a partitioned table if needed. It is empty until partitions are registered."""
    files.make_folder(table.spark, table.path)
    create_external_table(
        table.spark, table_name, table.path, table.schema, table.partition_by
    )


def register_table(table: PartitionedTable, table_name: str) -> None:
    """Create a partitioned table if needed and discover its new partitions."""
    create_partitioned_table(table, table_name)
    table.spark.catalog.recoverPartitions(quote_identifier(table_name))


def register_partition(
    table: PartitionedTable, table_name: str, partition: Partition
) -> None:
    """Register one partition of an existing table without listing the other directories."""
    _add_partitions(
        table.spark,
        table_name,
        table.partition_by,
        {partition: table.folder(partition)},
    )


def create_raw_tables(tree: RawTree, database: str) -> None:
    """Create the ``lines`` text table over the hourly directories and its typed ``events`` view.

    The view has one row per line; its ``malformed`` column flags lines that are not valid records.
    """
    files.make_folder(tree.spark, tree.root)
    schema = columns(line=TEXT, **dict.fromkeys(ARRIVAL_HOUR, TEXT))
    create_external_table(
        tree.spark, f"{database}.lines", tree.root, schema, ARRIVAL_HOUR, "text"
    )
    relation = quote_identifier(f"{database}.lines")
    for step in PARSING_STEPS:
        relation = f"(SELECT {', '.join(step)} FROM {relation})"
    tree.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {quote_identifier(f'{database}.events')} AS"
        f" SELECT {', '.join((*EVENT_FIELDS, 'malformed', *ARRIVAL_HOUR))} FROM {relation}"
    )


def register_hours(tree: RawTree, database: str, hours: Sequence[Hour]) -> None:
    """Register the given hours as partitions of the raw ``lines`` table."""
    locations = {hour: tree.folder(hour) for hour in hours}
    _add_partitions(tree.spark, f"{database}.lines", ARRIVAL_HOUR, locations)


def discover_hours(tree: RawTree, database: str) -> list[Hour]:
    """Register the hourly directories that are missing from the catalog and return their hours.

    Spark's partition recovery cannot do this, as it only supports ``name=value`` directories.
    """
    registered_hours = set(list_partitions(tree.spark, f"{database}.lines"))
    new_hours = [hour for hour in tree.hours() if hour not in registered_hours]
    register_hours(tree, database, new_hours)
    return new_hours


def list_partitions(spark: SparkSession, table_name: str) -> list[Partition]:
    """Return the partitions registered in the catalog for a table."""
    specs = spark.sql(f"SHOW PARTITIONS {quote_identifier(table_name)}").collect()
    return [
        tuple(part.partition("=")[2] for part in row[0].split("/")) for row in specs
    ]


def get_table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(table_name)}").collect()
    )


def set_table_property(
    spark: SparkSession, table_name: str, key: str, value: str
) -> None:
    assignment = f"{quote_literal(key)} = {quote_literal(value)}"
    spark.sql(
        f"ALTER TABLE {quote_identifier(table_name)} SET TBLPROPERTIES ({assignment})"
    )


def drop_partitions(
    spark: SparkSession,
    table_name: str,
    partition_by: Sequence[str],
    partitions: Sequence[Partition],
) -> None:
    """Drop the given partitions from a table if they exist."""
    if partitions:
        specs = ", ".join(
            _partition_spec(partition_by, partition) for partition in partitions
        )
        spark.sql(f"ALTER TABLE {quote_identifier(table_name)} DROP IF EXISTS {specs}")


def _add_partitions(
    spark: SparkSession,
    table_name: str,
    partition_by: Sequence[str],
    locations: dict[Partition, str],
) -> None:
    if locations:
        partition_clauses = " ".join(
            f"{_partition_spec(partition_by, partition)} LOCATION {quote_literal(location)}"
            for partition, location in locations.items()
        )
        spark.sql(
            f"ALTER TABLE {quote_identifier(table_name)} ADD IF NOT EXISTS {partition_clauses}"
        )


def _partition_spec(partition_by: Sequence[str], partition: Partition) -> str:
    assignments = (
        f"{column} = {quote_literal(value)}"
        for column, value in zip(partition_by, partition)
    )
    return f"PARTITION ({', '.join(assignments)})"
