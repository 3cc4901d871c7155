"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from eventweir.functions.columns import alias_columns
from eventweir.sources.files import TemporaryFolder

# By default, Parquet buffers 100 rows before its first size check.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder that is removed when the enclosing `scratch_scope` exits, or else when Spark does."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"eventweir-{label}")
    scope = _scope.get()
    if scope is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch folders on exit, so long-running streams don't accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the row `count` and the given aggregates in the same pass."""
    return IterationCheckpointer().advance(rows, **aggregates)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(rows)
    return materialized, metrics["count"]


def materialize_bucketed(
    rows: DataFrame, key: str, num_buckets: int, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_with_metrics`, but bucketed so joins on `key` don't shuffle megabyte-sized rows.

    Spark keeps bucketing metadata only in its catalog, so the table is briefly registered there.
    """
    spark = rows.sparkSession
    folder = scratch_folder(rows.sparkSession, "buckets")
    observation = Observation()
    table_name = f"eventweir_scratch_{uuid.uuid4().hex}"
    writer = rows.observe(
        observation, *alias_columns(count=count("*"), **aggregates)
    ).write.options(**_LARGE_ROW_WRITE_OPTIONS)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer.bucketBy(min(num_buckets, max_buckets), key).saveAsTable(
        table_name, "parquet", path=f"{folder.path}/rows"
    )
    materialized = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return materialized, observation.get


class IterationCheckpointer:
    """Materializes each state of an iterative algorithm and deletes the previous one.

    Checkpoints belong to the scratch scope where the iteration began, so each step can use its own scope.
    """

    def __init__(self) -> None:
        self._context = copy_context()
        self._folder: TemporaryFolder | None = None

    def advance(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the materialized rows with their `count` and aggregates. The previous state becomes unreadable."""
        previous_folder, self._folder = self._folder, self._context.run(
            scratch_folder, rows.sparkSession, "rows"
        )
        observation = Observation()
        materialized = _write_and_reload(
            rows.observe(observation, *alias_columns(count=count("*"), **aggregates)),
            self._folder,
        )
        if previous_folder:
            previous_folder.remove()
        return materialized, observation.get


def _write_and_reload(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame in compressed form for the duration of the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
