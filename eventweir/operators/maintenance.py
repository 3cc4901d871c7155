"""Table maintenance: small-file compaction, partition expiration and unreferenced file detection."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, pmod

from eventweir.functions.columns import nested_literal
from eventweir.operators.folds import AggregationSpec, read_current_rows
from eventweir.settings import require_at_least
from eventweir.sources.tables import Table, folder_date, load_prefix
from eventweir.sources.warehouse import TABLE_NAMESPACES, Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Maps each folder to (file count, total bytes).
FolderUsage = dict[str, tuple[int, int]]


def _get_usage_by_date(table: Table) -> dict[str, FolderUsage]:
    usage_by_date: dict[str, FolderUsage] = defaultdict(dict)
    for folder in table.folders():
        usage_by_date[folder_date(folder)][folder] = table.data.usage(folder)
    return usage_by_date


def count_files_per_date(table: Table) -> dict[str, int]:
    usage_by_date = _get_usage_by_date(table)
    return {
        date: sum(file_count for file_count, _ in usage.values())
        for date, usage in usage_by_date.items()
    }


def _select_compaction_candidates(usage: FolderUsage, target_bytes: int) -> FolderUsage:
    """Select folders whose files average under half the target size, or all if the date fits in one file."""
    if sum(size for _, size in usage.values()) <= target_bytes:
        return usage
    return {
        f: (file_count, size)
        for f, (file_count, size) in usage.items()
        if 2 * size < file_count * target_bytes
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small files into files of about `target_bytes`, skipping already compact partitions.

    For merge-on-read tables, the aggregation is also applied to the rewritten rows.
    """
    require_at_least(1, target_bytes=target_bytes)
    _require_date_partitioning(table)
    folders: list[str] = []
    tasks_by_date, task_count = {}, 0
    for date, usage in _get_usage_by_date(table).items():
        candidates = _select_compaction_candidates(usage, target_bytes)
        target_file_count = math.ceil(
            sum(size for _, size in candidates.values()) / target_bytes
        )
        if target_file_count < sum(file_count for file_count, _ in candidates.values()):
            folders += candidates
            tasks_by_date[date] = {"first": task_count, "count": target_file_count}
            task_count += target_file_count
    if not folders:
        return
    task_range = element_at(
        nested_literal(tasks_by_date, "map<string, struct<first: int, count: int>>"),
        col(table.date_column).cast("string"),
    )
    # Hashing file path and row index distributes duplicate rows evenly and is deterministic on retry.
    df = table.read(folders)
    hash_columns = ["_metadata.file_path", "_metadata.row_index"]
    if aggregation := AggregationSpec.of(table):
        df = aggregation.apply(df)
        hash_columns = aggregation.keys
    task_offset = pmod(F.hash(*hash_columns), task_range["count"])
    table.rearrange(
        folders, df.repartitionById(task_count, task_range["first"] + task_offset)
    )


def expire_partitions(table: Table, last_expired_date: datetime.date) -> None:
    """Drop partitions on or before `last_expired_date` without reading or writing any others."""
    _require_date_partitioning(table)
    expired = [
        f
        for f in table.folders()
        if _is_on_or_before(folder_date(f), last_expired_date)
    ]
    if expired:
        table.forget(expired)


def find_unreferenced_paths(table: Table, keep_versions: int) -> list[str]:
    """Return the data folders and version files of a warehouse table that are safe to delete.

    Retains the latest `keep_versions` versions for in-flight readers, plus every version that a
    downstream table has not yet consumed, however far it lags.
    """
    require_at_least(1, keep_versions=keep_versions)
    latest = table.current.number
    warehouse = Warehouse(table.spark, table.path.rsplit("/", 2)[0])
    tables = (
        other
        for namespace in TABLE_NAMESPACES
        for other in warehouse.stored_tables(namespace).values()
    )
    min_retained = (
        max(
            min(
                [
                    latest - keep_versions,
                    *(other.mark(table.name, latest) for other in tables),
                ]
            ),
            0,
        )
        + 1
    )
    retained = [
        table.version(number)
        for number in table.version_numbers()
        if min_retained <= number <= latest
    ]
    referenced = {f for v in retained for f in (*v.folders, *v.changed)}
    # Skip loads numbered above the latest version, as they may still be in progress.
    loads = [
        load
        for load in table.data.entries("")
        if load_prefix(0) < load < load_prefix(latest + 1)
    ]
    folders = [
        f"{table.data.path}/{f}"
        for load in loads
        for f in table.folders_of(load)
        if f not in referenced
    ]
    return folders + [
        f"{table.versions.path}/{n}.json"
        for n in sorted(table.version_numbers())
        if n < min_retained
    ]


def export_to_catalog(table: Table, name: str, table_format: str = "parquet") -> None:
    """Copy a table to a new Spark catalog table, in any format the cluster supports."""
    read_current_rows(table).write.saveAsTable(
        name, format=table_format, partitionBy=table.date_column
    )


def _require_date_partitioning(table: Table) -> None:
    if not table.date_column:
        raise ValueError(f"the table {table.path} is not partitioned by date")


def _is_on_or_before(date: str, cutoff: datetime.date) -> bool:
    """Compare dates lexicographically, allowing for the plus sign Spark adds to years after 9999."""
    return not date.startswith("+") and date <= cutoff.isoformat()
