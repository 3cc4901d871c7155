"""Incremental updates for tables derived from another stored table.

A derived table commits the last processed source version atomically with its rows, so each
change is processed exactly once, even across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventweir.sources.tables import CommitMetadata, Table, folder_date

Transformation = Callable[[DataFrame], DataFrame]


def get_source_position(source: Table) -> CommitMetadata:
    """Return commit metadata that records the current version of `source` as processed."""
    return {source.name: source.current.number}


def require_same_source(table: Table, source_name: str) -> None:
    """Raise if the table was built from another source, since mixing sources would double-count events."""
    if table.exists and table.mark(source_name) is None:
        raise ValueError(
            f"{table.path} is not built from {source_name}; use another warehouse"
        )


def process_source_changes(
    source: Table,
    target: Table,
    apply_changes: Callable[[DataFrame, CommitMetadata], None],
) -> None:
    """Call `apply_changes` with any source changes `target` has not processed and the metadata to commit."""
    processed_version = target.mark(source.name, 0)
    if processed_version < source.current.number:
        apply_changes(source.changes(processed_version), get_source_position(source))


def refresh_derived_table(
    source: Table,
    target: Table,
    recompute_partitions: Transformation,
    transform_new_rows: Transformation,
    commit_metadata: CommitMetadata | None = None,
) -> None:
    """Refresh a table in which each date partition depends only on the source rows for that date.

    For append-only changes, `transform_new_rows` produces the rows to append. In the rare case that
    source rows were replaced, `recompute_partitions` rebuilds the affected dates.
    """
    require_same_source(target, source.name)
    processed_version = target.mark(source.name, 0)
    commit_metadata = {**get_source_position(source), **(commit_metadata or {})}
    if not processed_version:
        target.append(recompute_partitions(source.read()), commit_metadata)
        return
    new_versions = [
        source.version(number)
        for number in range(processed_version + 1, source.current.number + 1)
    ]
    changed_dates = {
        folder_date(folder) for version in new_versions for folder in version.changed
    }
    if any(set(version.changed) - set(version.folders) for version in new_versions):
        target.replace(
            target.folders(changed_dates),
            recompute_partitions(source.read(source.folders(changed_dates))),
            commit_metadata,
        )
    elif changed_dates:
        target.append(
            transform_new_rows(source.changes(processed_version)), commit_metadata
        )
    elif new_versions:
        target.set_marks(commit_metadata)
