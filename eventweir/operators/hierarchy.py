"""Traverse parent-child hierarchies of any depth in O(log depth) iterations using pointer jumping.

The input is an `edges` DataFrame with the columns `node` and `parent`, at most one row per node.
Edges may form cycles. Each iteration doubles the distance of every node's ancestor pointer, so the
state stays at one row per node and the transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.operators.frames import union_all
from eventweir.operators.skew import join_lookup
from eventweir.operators.timeline import Timeline, running_max
from eventweir.sources.scratch import IterationCheckpointer, materialize_with_count


def _join_ancestor(
    df: DataFrame, ancestors: DataFrame, row_count: int, *columns: str
) -> DataFrame:
    """Add `target`, a struct of `columns` from the ancestor referenced by `up`, or null if unmatched."""
    lookup = ancestors.select(col("node").alias("up"), struct(*columns).alias("target"))
    return join_lookup(
        df, lookup, ["up"], "left", fact_count=row_count, lookup_count=row_count
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root, the ancestor that has no parent edge.

    Returns `node`, `end` (the root), `before_end` (the root's child on the path) and `steps` (the
    path length). The last three are null if the path leads into a cycle.
    """
    checkpointer = IterationCheckpointer()
    paths, metrics = checkpointer.advance(
        edges.select(
            "node",
            *alias_columns(
                up=col("parent"),
                before_up=col("node"),
                steps=lit(1).cast("bigint"),
                ended=lit(False),
            ),
        )
    )
    node_count = metrics["count"]
    # Depths are contiguous, so if an iteration resolves no path, all remaining paths lead into cycles.
    active_count, prev_active_count = node_count, None
    while active_count not in (0, prev_active_count):
        advanced = _join_ancestor(
            paths.filter("not ended"), paths, node_count, *paths.columns[1:]
        ).select(
            "node",
            *alias_columns(
                up=coalesce("target.up", "up"),
                before_up=coalesce("target.before_up", "before_up"),
                steps=col("steps") + zero_if_null("target.steps"),
                ended=coalesce("target.ended", lit(True)),
            ),
        )
        paths, metrics = checkpointer.advance(
            paths.filter("ended").unionByName(advanced), going=count_if(~col("ended"))
        )
        active_count, prev_active_count = metrics["going"], active_count
    output_columns = {"end": "up", "before_end": "before_up", "steps": "steps"}
    reached_root = col("ended")
    return paths.select(
        "node",
        *[when(reached_root, col(c)).alias(n) for n, c in output_columns.items()],
    )


def aggregate_descendants(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over all descendants of each `node` that is the parent of another node.

    `edges` holds each child's own `measures`, which must be integers or decimals. Returns their sums
    and `generations`, the distance to the farthest descendant. In a cycle, each node is a descendant
    of all the others but never of itself.
    """
    edges = edges.filter(col("node") != col("parent"))
    subtrees, cycle_node_count = _aggregate_subtrees(edges, measures)
    results = subtrees.filter("generations > 0 and not unfinished")
    results = results.select("node", "generations", *measures)
    if cycle_node_count:
        results = results.unionByName(_aggregate_cycles(subtrees, measures))
    return results


def _own_measure(measure: str) -> Column:
    return col("own")[measure]


def _aggregate_subtrees(
    edges: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return subtree totals and the number of nodes on cycles, which remain `unfinished`.

    Loop invariant: each node holds the totals of descendants fewer than `stride` steps away, and `up`
    is its ancestor `stride` steps away. Each iteration propagates those totals, plus the node's own
    measures, to that ancestor.
    """
    sum_types = {
        name: _widen_sum_type(dtype) for name, dtype in edges.select(*measures).dtypes
    }
    checkpointer = IterationCheckpointer()
    nodes, metrics = checkpointer.advance(
        edges.select(
            "node",
            struct("parent", *measures).alias("own"),
            *alias_columns(
                up=col("parent"),
                generations=lit(0).cast("bigint"),
                unfinished=lit(True),
            ),
            *[lit(0).cast(dtype).alias(name) for name, dtype in sum_types.items()],
        )
    )
    stride, prev_unfinished_count = 1, None
    while True:
        senders = nodes.filter("up is not null")
        state = nodes.select("node", "own", "generations", *measures)
        advanced = _join_ancestor(
            senders.select("node", "up"), senders, metrics["count"], "up"
        )
        messages = senders.select(
            col("up").alias("node"),
            *alias_columns(
                generations=col("generations") + stride, unfinished=lit(True)
            ),
            *[
                (col(name) + _own_measure(name)).cast(dtype).alias(name)
                for name, dtype in sum_types.items()
            ],
        )
        grouped = union_all(
            [state, advanced.select("node", "target.up"), messages]
        ).groupBy("node")
        nodes, metrics = checkpointer.advance(
            grouped.agg(
                *[F.max(name).alias(name) for name in ("own", "up", "generations")],
                (count("unfinished") > 0).alias("unfinished"),
                *[
                    F.sum(name).cast(dtype).alias(name)
                    for name, dtype in sum_types.items()
                ],
            ),
            unfinished=count_if("unfinished"),
        )
        # Heights are contiguous, so if an iteration finishes no node, all remaining nodes are on cycles.
        if metrics["unfinished"] in (0, prev_unfinished_count):
            return nodes, metrics["unfinished"]
        stride = stride * 2
        prev_unfinished_count = metrics["unfinished"]


def _widen_sum_type(data_type: str) -> str:
    """Return a type wide enough to hold sums of `data_type` values."""
    return (
        f"decimal(37,{data_type.rpartition(',')[2]}"
        if "decimal" in data_type
        else "bigint"
    )


def _aggregate_cycles(subtrees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each node on a cycle, aggregate the cycle and its attached trees, excluding the node itself."""
    cycle_nodes = subtrees.filter("unfinished").select(
        "node", "own", *[_own_measure(m).alias(m) for m in measures]
    )
    branches = subtrees.filter("not unfinished and own is not null").select(
        col("own.parent").alias("node"),
        (col("generations") + 1).alias("height"),
        *[(col(name) + _own_measure(name)).alias(name) for name in measures],
    )
    sums = [F.sum(name).alias(name) for name in measures]
    tree_totals = (
        union_all([cycle_nodes, branches])
        .groupBy("node")
        .agg(
            F.max("own").alias("own"),
            zero_if_null(F.max("height")).alias("height"),
            *sums,
        )
    )
    positions, node_count = materialize_with_count(
        _find_cycle_positions(cycle_nodes.select("node", "own.parent"))
        .join(tree_totals, "node")
        .withColumn("deepest", col("place") + col("height"))
    )
    cycle_totals = positions.groupBy("cycle").agg(
        count("*").alias("length"), F.max("deepest").alias("deepest_of_all"), *sums
    )
    # A tree at an earlier position is only reachable by wrapping around the cycle.
    running_depths = (
        Timeline.of(positions.drop(*measures), ["cycle"], ["place"], like=positions)
        .running(deepest_so_far=running_max("deepest"))
        .previous(deepest_before="deepest_so_far")
        .rows
    )
    max_depth = greatest("deepest_of_all", col("deepest_before") + col("length"))
    return join_lookup(
        running_depths,
        cycle_totals,
        ["cycle"],
        fact_count=node_count,
        lookup_count=node_count,
    ).select(
        "node",
        (max_depth - col("place")).alias("generations"),
        *[(col(name) - _own_measure(name)).alias(name) for name in measures],
    )


def _find_cycle_positions(edges: DataFrame) -> DataFrame:
    """Return each node's `cycle` (the smallest node in it) and `place` (the distance to that node).

    Every edge must be part of a cycle.
    """
    checkpointer = IterationCheckpointer()
    nodes, metrics = checkpointer.advance(
        edges.select(
            "node",
            *alias_columns(
                up=col("parent"), cycle=col("node"), place=lit(0).cast("bigint")
            ),
        )
    )
    stride, updated_count = 1, metrics["count"]
    while updated_count:
        has_smaller_id = col("target.cycle") < col("cycle")
        advanced = _join_ancestor(
            nodes, nodes, metrics["count"], "up", "cycle", "place"
        ).select(
            "node",
            *alias_columns(
                up=col("target.up"),
                cycle=least("cycle", "target.cycle"),
                place=when(has_smaller_id, col("target.place") + stride).otherwise(
                    col("place")
                ),
                improved=has_smaller_id,
            ),
        )
        nodes, metrics = checkpointer.advance(advanced, improved=count_if("improved"))
        stride = stride * 2
        updated_count = metrics["improved"]
    return nodes.select("node", "cycle", "place")
