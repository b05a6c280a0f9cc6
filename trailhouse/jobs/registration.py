"""Keep the catalog in sync with the raw and processed directories."""

from trailhouse.jobs.tables import fact_table, user_table
from trailhouse.periods import Hour
from trailhouse.sources import catalog, files
from trailhouse.sources.raw_tree import RawTree


class CatalogRegistrar:
    """Registers ``raw_tree`` in one database, and the star schema under ``root`` in another.

    Files are queried in place, and every operation is idempotent.
    """

    def __init__(
        self, raw_tree: RawTree, root: str, raw_database: str, processed_database: str
    ):
        self._tree = raw_tree
        self._root = root
        self._raw_database = raw_database
        self._processed_database = processed_database
        self._tables = {
            f"{processed_database}.fact_clicks": fact_table(raw_tree.spark, root),
            f"{processed_database}.dim_users": user_table(raw_tree.spark, root),
        }

    def declare(self) -> None:
        """Create both databases and their tables if they do not exist."""
        for database in (self._raw_database, self._processed_database):
            catalog.create_database(
                self._tree.spark, database, f"{self._root}/catalog/{database}"
            )
        catalog.create_raw_tables(self._tree, self._raw_database)
        for name, table in self._tables.items():
            catalog.create_partitioned_table(table, name)

    def register(self, hour: Hour) -> None:
        """Register the partitions for an hour and its day, if present, without listing others."""
        if self._tree.has_landed(hour):
            catalog.register_hours(self._tree, self._raw_database, [hour])
        for name, table in self._tables.items():
            if files.exists(table.spark, table.folder(hour.arrival_day)):
                catalog.register_partition(table, name, hour.arrival_day)

    def discover(self) -> None:
        """Discover and register all partitions missing from the catalog."""
        catalog.discover_hours(self._tree, self._raw_database)
        for name, table in self._tables.items():
            catalog.register_table(table, name)
