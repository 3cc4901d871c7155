"""Merge-on-read tables that store updates as appended partial aggregates.

Updating a row in Parquet means rewriting its whole file. When a table's columns are associative
aggregates, a batch can instead append the aggregates of its own events, writing one row per
changed key without reading existing data. Compaction merges those rows back into one per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eventweir.sources.tables import CommitMetadata, Table


@dataclass(frozen=True)
class AggregationSpec:
    """Defines how to merge rows with equal `keys`. `columns` maps each non-key column to a SQL aggregate."""

    keys: Sequence[str]
    columns: Mapping[str, str]

    @classmethod
    def of(cls, table: Table) -> AggregationSpec | None:
        """Load the spec from the table's commit metadata, if present."""
        stored_spec = table.mark("fold")
        return stored_spec and cls(**stored_spec)

    @property
    def marks(self) -> CommitMetadata:
        return {"fold": {"keys": list(self.keys), "columns": dict(self.columns)}}

    def apply(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.keys).agg(
            *[expr(sql).alias(name) for name, sql in self.columns.items()]
        )

    def sql(self, relation: str) -> str:
        """Return the SQL query that applies this aggregation to `relation`."""
        columns = [
            *self.keys,
            *[f"{sql} AS {name}" for name, sql in self.columns.items()],
        ]
        return f"SELECT {', '.join(columns)} FROM {relation} GROUP BY {', '.join(self.keys)}"


def aggregate_each(template: str, *column_names: str) -> dict[str, str]:
    """Map each column to a SQL aggregate by substituting its name for `{}` in `template`."""
    return {name: template.format(name) for name in column_names}


def read_current_rows(table: Table) -> DataFrame:
    """Read a table's current rows, merging partial aggregates if it has an aggregation spec."""
    spec = AggregationSpec.of(table)
    return spec.apply(table.read()) if spec else table.read()
