"""Exact percentiles for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from eventweir.operators.skew import join_lookup
from eventweir.operators.timeline import Timeline, running_sum
from eventweir.sources.scratch import materialize


def describe_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute summary statistics of a bigint column per group. Grouping keys must be non-null.

    Returns `rows`, `min`, `mean`, `max`, a `p<percent>` column per percentile with the value at
    rank ceil(percent * rows / 100), and the number of rows matching each of `count_conditions`.

    Spark's exact percentile holds all values of a group in one task's memory. This builds a
    histogram instead and finds the ranks with a skew-aware running sum over its counts.
    """
    histogram = materialize(
        df.groupBy(*keys, value_column).agg(
            count("*").alias("_rows"),
            *[count_if(c).alias(n) for n, c in count_conditions.items()],
        )
    )
    group_stats = histogram.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.min(value_column).alias("min"),
        (F.sum(col(value_column).cast("double") * col("_rows")) / F.sum("_rows")).alias(
            "mean"
        ),
        F.max(value_column).alias("max"),
        *[F.sum(name).alias(name) for name in count_conditions],
    )
    timeline = Timeline.of(
        histogram.select(*keys, value_column, "_rows"),
        keys,
        [value_column],
        like=histogram,
    )
    cumulative = timeline.running(_up_to=running_sum("_rows")).rows

    def percentile(percent: int) -> Column:
        reaches_rank = col("_up_to") * 100 >= col("rows") * percent
        return F.min(when(reaches_rank, col(value_column))).alias(f"p{percent}")

    with_stats = join_lookup(cumulative, group_stats, keys)
    return with_stats.groupBy(*group_stats.columns).agg(*map(percentile, percentiles))
