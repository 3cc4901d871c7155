"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and a chain of n nodes converges in about log n steps of each kind.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from eventweir.functions.columns import alias_columns
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a two-column edge DataFrame with the minimum node ID in its component.

    The result has `node` and `component` columns. Each component's minimum node is omitted.
    """
    endpoints = edges.columns
    oriented_df = edges.select(
        *alias_columns(high=greatest(*endpoints), low=least(*endpoints))
    )
    checkpointer = IterationCheckpointer()
    edges, metrics = checkpointer.advance(oriented_df.filter("high > low").distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while metrics["count"] and unchanged_steps < 2:
        updated_df = next(steps)(edges.select("high", "low"), metrics["count"])
        deduplicated_df = updated_df.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = checkpointer.advance(deduplicated_df, moved=count_if("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.select(*alias_columns(node=col("high"), component=col("low")))


def _with_min_neighbour(edges: DataFrame, count: int, endpoint: str) -> DataFrame:
    """Add `least`, the minimum neighbour of each edge's `endpoint`, or null if it has no smaller neighbour."""
    min_neighbours_df = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return join_lookup(
        edges,
        min_neighbours_df,
        [endpoint],
        "left",
        fact_count=count,
        lookup_count=count,
    )


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, count, "low").select(
        "high",
        *alias_columns(low=coalesce("least", "low"), moved=col("least").isNotNull()),
    )


def _small_star(edges: DataFrame, count: int) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    is_moved = col("low") != col("least")
    high = when(is_moved, col("low")).otherwise(col("high"))
    return _with_min_neighbour(edges, count, "high").select(
        *alias_columns(high=high, low=col("least"), moved=is_moved)
    )
