"""The root folder for a deployment's tables, streaming checkpoints and models."""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventweir.sources.files import Folder
from eventweir.sources.scratch import scratch_folder
from eventweir.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")
# Namespaces of the tables that analysts query, including all tables derived from another table.
TABLE_NAMESPACES = (*LAYERS, "quarantine")


class Warehouse:
    """Stores tables at `<root>/<namespace>/<name>`, or in scratch storage if no root is given."""

    def __init__(self, spark: SparkSession, root: str = "") -> None:
        self.spark = spark
        self.root = Folder(spark, root) if root else scratch_folder(spark, "warehouse")
        self._tables: dict[str, Table] = {}

    def path(self, *parts: str) -> str:
        return "/".join([self.root.path, *parts])

    def table(self, namespace: str, name: str, date_column: str | None = None) -> Table:
        path = self.path(namespace, name)
        if path not in self._tables:
            self._tables[path] = Table(self.spark, path, date_column)
        return self._tables[path]

    def stored_tables(self, namespace: str) -> dict[str, Table]:
        """Return the namespace's tables that have a committed version, keyed by name."""
        tables = {
            name: self.table(namespace, name) for name in self.root.entries(namespace)
        }
        return {name: table for name, table in tables.items() if table.exists}

    @property
    def tables_in_use(self) -> list[Table]:
        """The tables opened through this instance."""
        return list(self._tables.values())
