"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, inline, row_number, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventweir.functions.columns import ColumnOrName, alias_columns


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row even if they are filtered on later.

    Catalyst inlines an ordinary column's expression into every filter that references it, but does
    not inline the output of a generator.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows per group.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_column) <= n)
