"""Near-duplicate vector detection using collision counting over random projections.

Unit vectors are projected onto random directions and sorted along each. A vector collides with a
query on a projection if it falls in a window centred on the query. Similar vectors collide on almost
all projections and dissimilar ones on few, so cosine similarity is computed only for pairs that reach
a minimum collision count. That count is derived from the target recall (Huang et al., "Query-Aware
Locality-Sensitive Hashing", 2015).

Large groups are partitioned into cells by splitting additional projections at zero. Vectors near a
split boundary spill to both sides. Each split reduces the number of pairs to compare, and the recall
target accounts for the false negatives that splitting introduces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.llm.ragged import RaggedArray
from eventweir.llm.tiles import assign_component_ids, find_local_roots, build_tile_pairs
from eventweir.llm.vectors import as_matrix, is_valid_vector
from eventweir.llm.workers import prepare_workers
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_MAX_SPLITS = 62
# Window half-width, in standard deviations of the projected difference between two vectors at the threshold.
_WINDOW_DEVIATIONS = 2.0
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class LinkSettings:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    A pair exactly at the threshold is found with probability `recall` regardless of the data
    distribution, and more similar pairs with higher probability. A lower recall replicates fewer
    vectors across splits, which is much cheaper for large groups. A tile holds about `tile_size`
    vectors; reduce it for very high-dimensional embeddings.
    """

    threshold: float = 0.98
    recall: float = 0.999_99
    projections: int = 32
    tile_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and recall lie between 0 and 1, and projections between 1 and 255"
            )

    @property
    def distance(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision cutoff that uses at most half the false-negative budget for a pair at the threshold."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        binomial_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2, "right")
        )


def link_embeddings(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group: str | None = "label",
    settings: LinkSettings = LinkSettings(),
) -> DataFrame:
    """Link near-duplicate embeddings and return each row's id, `n_links`, `component_id` and `kept`.

    Rows are compared only within the same non-null `group`; with `group=None`, all rows are compared.
    `n_links` counts the other directly linked rows, `component_id` is the minimum id in the connected
    component, and `kept` flags the rows with that id. Cosine similarity is computed in double
    precision, and no pair below the threshold is linked.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other. Null ids are ignored when
    taking the minimum, so `component_id` is null only if every id in the component is null.
    """
    prepare_workers(df.sparkSession)
    df = df.select(
        *alias_columns(
            id=col(id_column),
            vector=col(vector_column),
            group=col(group) if group else lit(0),
        )
    )
    # Deduplicate on a 128-bit digest so identical vectors are compared only once.
    is_comparable = is_valid_vector("vector") & col("group").isNotNull()
    digest = struct(
        *(
            xxhash64(lit(salt), "group", "vector").alias(salt)
            for salt in ("high", "low")
        )
    )
    df = df.withColumn("digest", when(is_comparable, digest))
    distinct_df = (
        df.filter(is_comparable)
        .groupBy("digest", "group")
        .agg(
            *alias_columns(
                vector=first("vector"), copies=count("*"), least_id=F.min("id")
            )
        )
    )
    nodes_df, metrics = materialize_with_metrics(
        distinct_df.withColumn("node", monotonically_increasing_id()),
        dimensions=zero_if_null(F.max(F.size("vector"))),
    )

    assignments_df, assignment_count = materialize_with_count(
        _assign_cells(nodes_df, metrics["count"], metrics["dimensions"], settings)
    )
    tile_pairs_df = build_tile_pairs(
        assignments_df, assignment_count, settings.tile_size, array("cell")
    )
    compare_tiles = partial(
        _compare_tiles, dimensions=metrics["dimensions"], settings=settings
    )
    matches_df = materialize(
        tile_pairs_df.mapInArrow(compare_tiles, "node long, root long, links long")
    )

    linked_df = assign_component_ids(nodes_df, matches_df.select("node", "root"))
    linked_df = linked_df.join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    results_df = nodes_df.join(linked_df, "node", "left").select(
        "digest",
        (zero_if_null("links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "least_id").alias("component_id"),
    )
    joined_df = join_lookup(
        df.select("id", "digest"), results_df.filter("n_links > 0"), ["digest"], "left"
    )
    component_id = coalesce("component_id", "id")
    return joined_df.select(
        col("id").alias(id_column),
        *alias_columns(
            n_links=zero_if_null("n_links"),
            component_id=component_id,
            kept=col("id").eqNullSafe(component_id),
        ),
    )


def _generate_projections(
    dimensions: int, settings: LinkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return random directions, as columns, for collision counting and for splitting. Identical in every task."""
    projection_matrix = np.random.default_rng(settings.seed).standard_normal(
        (dimensions, settings.projections + _MAX_SPLITS)
    )
    return (
        projection_matrix[:, : settings.projections],
        projection_matrix[:, settings.projections :],
    )


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = as_matrix(vectors, dimensions)
    # Scale first to avoid overflow or underflow when squaring very large or small doubles.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@cache
def _compute_spill_margin(cuts: int, settings: LinkSettings) -> float:
    """Return the distance from a split boundary within which a vector spills to both sides.

    The margin is sized so that `cuts` splits together use half the false-negative budget.
    On a random projection, the midpoint and half-difference of two unit vectors are independent and
    normally distributed. A split separates the pair if half their projected distance exceeds the
    margin by more than the midpoint's absolute value.
    """
    half_distance = settings.distance / 2
    midpoint_density = 1 / math.sqrt(2 * math.pi * (1 - half_distance**2))
    for z_score in np.arange(0, 10, 0.01):
        tail_probability = math.erfc(z_score / math.sqrt(2)) / 2
        mean_excess = (
            2
            * half_distance
            * (
                math.exp(-(z_score**2) / 2) / math.sqrt(2 * math.pi)
                - z_score * tail_probability
            )
        )
        if cuts * 2 * midpoint_density * mean_excess <= (1 - settings.recall) / 2:
            break
    return z_score * half_distance


def _choose_split_count(group_size: int, settings: LinkSettings) -> int:
    """Return the split count at which a cell holds about one tile, or more splits stop reducing the pair count."""
    for num_splits in range(_MAX_SPLITS + 1):
        fraction_per_side = (
            1 + math.erf(_compute_spill_margin(num_splits + 1, settings) / math.sqrt(2))
        ) / 2
        if (
            group_size * fraction_per_side**num_splits <= settings.tile_size
            or 2 * fraction_per_side**2 >= 1
        ):
            break
    return num_splits


def _assign_cells(
    nodes_df: DataFrame, node_count: int, dimensions: int, settings: LinkSettings
) -> DataFrame:
    """Assign each vector to one or more cells and return one row per assignment.

    Bit n of `side` records the side of split n. Bit n of `guest` marks an upper-side replica of a
    vector that is also on the lower side. If both vectors in a pair are replicas at the same split,
    the pair is counted only on the lower side to avoid double counting.
    """

    @arrow_udf("array<struct<side: long, guest: long>>")
    def compute_cells(vectors: pa.Array, group_sizes: pa.Array) -> pa.Array:
        unique_sizes, size_idx = np.unique(group_sizes.to_numpy(), return_inverse=True)
        split_counts = [_choose_split_count(size, settings) for size in unique_sizes]
        margins, split_counts = (
            np.array([_compute_spill_margin(n, settings) for n in split_counts])[
                size_idx
            ],
            np.array(split_counts)[size_idx],
        )
        projected = (
            _normalize_vectors(vectors, dimensions)
            @ _generate_projections(dimensions, settings)[1]
        )
        row_idx = np.arange(len(vectors))
        side_bits = np.zeros_like(row_idx)
        replica_bits = np.zeros_like(row_idx)
        for split in range(split_counts.max(initial=0)):
            values = projected[row_idx, split]
            needs_split = split < split_counts[row_idx]
            below = ~needs_split | (values < margins[row_idx])
            above = needs_split & (values >= -margins[row_idx])
            replica_bits = np.concatenate(
                (
                    replica_bits[below],
                    replica_bits[above] | below[above].astype(np.int64) << split,
                )
            )
            side_bits = np.concatenate(
                (side_bits[below], side_bits[above] | 1 << split)
            )
            row_idx = np.concatenate((row_idx[below], row_idx[above]))
        sort_order = np.argsort(row_idx, kind="stable")
        cells = pa.StructArray.from_arrays(
            [side_bits[sort_order], replica_bits[sort_order]], ["side", "guest"]
        )
        return RaggedArray(
            cells, np.bincount(row_idx, minlength=len(vectors))
        ).to_lists(cells.type)

    with_group_size_df = join_lookup(
        nodes_df, nodes_df.groupBy("group").count(), ["group"], fact_count=node_count
    )
    return with_group_size_df.select(
        "*", inline(compute_cells("vector", "count"))
    ).select(
        "node",
        *alias_columns(
            cell=struct("group", "side"),
            member=struct("node", "copies", "guest", "vector"),
        ),
    )


class _Tile:
    def __init__(self, members: pa.StructArray, lines: np.ndarray) -> None:
        self.nodes, self.copies, self.guest = (
            members.field(name).to_numpy() for name in ("node", "copies", "guest")
        )
        self.directions = _normalize_vectors(members.field("vector"), len(lines))
        self.projected = (self.directions @ lines).T


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], dimensions: int, settings: LinkSettings
) -> Iterator[pa.RecordBatch]:
    """For each tile pair, yield every linked node with its linked row count and local component root."""
    projection_matrix = _generate_projections(dimensions, settings)[0]
    for batch in batches:
        for left, right, is_same_tile in zip(
            batch["left"], batch["right"], batch["same"].to_pylist()
        ):
            tiles = [
                _Tile(members.values, projection_matrix)
                for members in ([left] if is_same_tile else [left, right])
            ]
            nodes = np.concatenate([t.nodes for t in tiles])
            copies = np.concatenate([t.copies for t in tiles])
            left_idx, right_idx = _find_verified_pairs(tiles[0], tiles[-1], settings)
            right_idx += len(nodes) - len(tiles[-1].nodes)
            link_counts = np.bincount(
                left_idx, copies[right_idx], len(nodes)
            ) + np.bincount(right_idx, copies[left_idx], len(nodes))
            roots = nodes[find_local_roots(len(nodes), left_idx, right_idx)]
            yield pa.record_batch(
                {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
            ).filter(link_counts > 0)


def _find_verified_pairs(
    queries: _Tile, targets: _Tile, settings: LinkSettings
) -> tuple[np.ndarray, np.ndarray]:
    pairs = []
    min_collisions = settings.min_collisions
    radius = _WINDOW_DEVIATIONS * settings.distance
    for start, collisions in count_collisions(
        queries.projected, targets.projected, radius
    ):
        query_idx, target_idx = np.divmod(
            np.flatnonzero(collisions >= min_collisions), len(targets.nodes)
        )
        query_idx += start
        should_compare = (queries.guest[query_idx] & targets.guest[target_idx] == 0) & (
            (query_idx < target_idx) | (queries is not targets)
        )
        query_idx, target_idx = query_idx[should_compare], target_idx[should_compare]
        # Candidates form cliques, so one small matrix multiplication is cheaper than a dot product per pair.
        (rows, row_idx), (columns, column_idx) = (
            np.unique(indices, return_inverse=True)
            for indices in (query_idx, target_idx)
        )
        is_match = (queries.directions[rows] @ targets.directions[columns].T)[
            row_idx, column_idx
        ] >= settings.threshold
        pairs.append(
            (
                query_idx[is_match].astype(np.int32),
                target_idx[is_match].astype(np.int32),
            )
        )
    left_idx, right_idx = map(np.concatenate, zip(*pairs))
    return left_idx, right_idx


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Count the projections on which each target is within `radius` of each query.

    Both inputs have one row per projection. A window is a range of ranks in a projection's sorted
    order. Yields the start index and collision count matrix for each batch of queries.
    """
    rank_dtype = np.min_scalar_type(2 * targets.shape[1])
    sort_order = np.argsort(targets, axis=1)
    ranks = np.argsort(sort_order, axis=1).astype(rank_dtype)
    sorted_targets = np.take_along_axis(targets, sort_order, axis=1)
    lower_bounds = np.array(
        [
            values.searchsorted(centres - radius, "left")
            for values, centres in zip(sorted_targets, queries)
        ],
        rank_dtype,
    )
    upper_bounds = np.array(
        [
            values.searchsorted(centres + radius, "right")
            for values, centres in zip(sorted_targets, queries)
        ],
        rank_dtype,
    )
    for start in range(0, queries.shape[1], _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        collisions = np.zeros(
            (lower_bounds[:, batch_slice].shape[1], targets.shape[1]), np.uint8
        )
        for rank, lower, upper in zip(
            ranks,
            lower_bounds[:, batch_slice, None],
            upper_bounds[:, batch_slice, None],
        ):
            # Ranks below the window wrap around to large unsigned values, so one comparison checks both bounds.
            collisions += (rank - lower < upper - lower).view(np.uint8)
        yield start, collisions
