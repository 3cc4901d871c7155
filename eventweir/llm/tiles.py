"""Compare rows pairwise in bounded-size tiles, and group the matches into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from eventweir.functions.columns import alias_columns
from eventweir.operators.components import connected_components
from eventweir.operators.skew import join_lookup, with_group_aggregates
from eventweir.session import get_parallelism
from eventweir.sources.scratch import materialize


def build_tile_pairs(
    df: DataFrame, row_count: int, tile_size: int, neighbour_cells: Column
) -> DataFrame:
    """Hash-partition each `cell` into tiles, and return the tile pairs to compare.

    `df` must have a `cell` (the blocking key), a `node` unique within it, and a `member` to store in the tile.
    `neighbour_cells` is the array of cells to compare with `cell`, including itself. Each pair of distinct
    cells must be listed in one direction only. The result has the member arrays `left` and `right`, and
    a `same` flag for tiles paired with themselves. Pairs are built from tile ids alone and members are
    joined afterwards, which spreads the work of a skewed cell across all tasks.
    """
    tiles_per_cell = df.groupBy("cell").agg(ceil(count("*") / tile_size).alias("tiles"))
    with_tile_counts = join_lookup(df, tiles_per_cell, ["cell"], fact_count=row_count)
    tiles = with_tile_counts.groupBy("cell", pmod(xxhash64("node"), "tiles")).agg(
        collect_list("member").alias("members")
    )
    tiles = materialize(
        tiles.select("cell", "members", monotonically_increasing_id().alias("tile"))
    )

    left_tiles = tiles.select(
        *alias_columns(
            home=col("cell"), left_tile=col("tile"), partner=explode(neighbour_cells)
        )
    )
    right_tiles = tiles.select(
        *alias_columns(partner=col("cell"), right_tile=col("tile"))
    )
    pairs = left_tiles.join(right_tiles, "partner").filter(
        "home != partner or left_tile <= right_tile"
    )
    pairs = pairs.select("left_tile", "right_tile").repartition(
        get_parallelism(df.sparkSession), "left_tile"
    )
    pairs = pairs.join(
        tiles.select(*alias_columns(left_tile=col("tile"), left=col("members"))),
        "left_tile",
    )
    pairs = pairs.repartition(get_parallelism(df.sparkSession), "right_tile")
    pairs = pairs.join(
        tiles.select(*alias_columns(right_tile=col("tile"), right=col("members"))),
        "right_tile",
    )
    return pairs.select(
        "left", "right", (col("left_tile") == col("right_tile")).alias("same")
    )


def find_local_roots(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in `range(node_count)`, given the edges (`src`, `dst`).

    Linking each node to its root preserves the connected components with fewer edges than nodes,
    whereas a clique of near duplicates has a quadratic number of edges.
    """
    roots = np.arange(node_count, dtype=np.int32)
    while len(src):
        np.minimum.at(
            roots, np.maximum(src, dst), np.minimum(src, dst).astype(np.int32)
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component` and `component_id`, the component's minimum `least_id`.

    `nodes` has one row per `node`, and `edges` has two columns of nodes.
    """
    components = connected_components(edges)
    with_roots = components.union(
        components.select("component", "component").distinct()
    )
    linked_nodes = with_roots.join(nodes.select("node", "least_id"), "node")
    return with_group_aggregates(
        linked_nodes, ["component"], component_id=F.min("least_id")
    ).drop("least_id")
