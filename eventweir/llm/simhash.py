"""Near-duplicate text detection using SimHash and an exact, tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. Each
tile therefore holds fingerprints with the same popcount, and tile pairs whose popcounts differ by
more than the radius are pruned. The bound also holds when the bits are split into parts, and the
per-part differences add up. Larger corpora use more parts, which keeps tiles roughly full and makes
the number of comparisons per tile grow polylogarithmically with corpus size rather than linearly.
Pruning produces no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)

from eventweir.functions.columns import ColumnOrName, nested_literal, alias_columns
from eventweir.llm.texts import split_lowercase_words, empty_if_null
from eventweir.llm.tiles import assign_component_ids, find_local_roots, build_tile_pairs
from eventweir.llm.workers import prepare_workers
from eventweir.operators.frames import top_n_per_group
from eventweir.operators.skew import broadcast_if_small, join_lookup
from eventweir.sources.scratch import materialize_with_count, materialize_with_metrics

FINGERPRINT_BITS = 64
_SEED = 42
_MAX_PARTS = 16
_MAX_NEIGHBOUR_CELLS = 10_000
_VOTE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 32


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Shingles have `shingle_words` words, and `radius` is the maximum Hamming distance for a match."""

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 2048


def fingerprint(
    spark: SparkSession, text: ColumnOrName, shingle_words: int = 3
) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    A text with fewer than `shingle_words` words is one shingle. Null texts and texts with no words hash to 0.
    """
    prepare_workers(spark)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(empty_if_null(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Texts with no words share fingerprint 0 and form one group. Duplicate rows and ids are preserved.
    The minimum ignores nulls, so `component_id` is null only if every id in the group is null.
    """
    return _assign_groups(docs, id_column, text_column, settings).select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the minimum id, with its columns unchanged.

    Null ids sort last. Ties are broken by fingerprint, then text, then the remaining values, all ascending.
    Rows are filtered by id, so texts are not shuffled as long as the ids to drop can be broadcast.
    Only rows with a null or duplicate id are fingerprinted a second time.
    """
    id_counts = (
        _assign_groups(docs, id_column, text_column, settings)
        .groupBy("id", "fingerprint", "component", "component_id")
        .count()
    )
    id_counts, _ = materialize_with_count(id_counts)
    has_min_id = col("id").eqNullSafe(col("component_id"))
    id_stats = id_counts.groupBy("id").agg(
        F.sum("count").alias("rows"), bool_and(has_min_id).alias("leads")
    )
    id_stats = id_stats.select(
        "id", "leads", (col("id").isNull() | (col("rows") > 1)).alias("ambiguous")
    )
    flagged_ids, metrics = materialize_with_metrics(
        id_stats.filter("ambiguous or not leads"), ambiguous=count_if("ambiguous")
    )

    rows = docs.select(
        *alias_columns(id=col(id_column), text=col(text_column), row=struct("*"))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(
            ids.select(col("id").alias("other")), metrics["count"]
        )
        return rows.join(join_keys, col("id").eqNullSafe(col("other")), how)

    deduplicated = filter_by_ids(flagged_ids, "left_anti").select("row.*")
    if not metrics["ambiguous"]:
        return deduplicated
    canonical_keys = id_counts.filter(has_min_id).groupBy(
        "component", col("id").alias("leader")
    )
    canonical_keys = canonical_keys.agg(F.min("fingerprint").alias("own"))
    ambiguous_rows = filter_by_ids(flagged_ids.filter("ambiguous"), "left_semi")
    ambiguous_rows = ambiguous_rows.withColumn(
        "fingerprint", fingerprint(docs.sparkSession, "text", settings.shingle_words)
    )
    candidates = top_n_per_group(
        ambiguous_rows,
        ["id", "fingerprint"],
        ["text", col("row").cast("string")],
        1,
        "place",
    )
    is_canonical = col("id").eqNullSafe(col("leader")) & (
        col("fingerprint") == col("own")
    )
    return deduplicated.union(
        candidates.join(canonical_keys, is_canonical, "left_semi").select("row.*")
    )


def link_fingerprints(
    nodes: DataFrame, node_count: int, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges between the distinct fingerprints in `node`, with the same connectivity as all pairs within the radius."""
    widths = _choose_part_widths(node_count, settings)
    # A cell key encodes the per-part popcounts as digits, in a base large enough for any neighbour offset.
    base = max(widths) + min(settings.radius, max(widths)) + 1
    starts = np.cumsum([0, *widths]).tolist()
    parts = [
        shiftrightunsigned(shiftleft("node", start), FINGERPRINT_BITS - width)
        for start, width in zip(starts, widths)
    ]
    cell_key = sum(
        bit_count(part).cast("bigint") * base**i for i, part in enumerate(parts)
    )
    offsets = [
        offset
        for offset in _neighbour_offsets(
            len(widths), settings.radius, max(widths), base
        )
        if offset >= 0
    ]
    neighbour_cells = transform(
        nested_literal(offsets, "array<bigint>"), lambda offset: col("cell") + offset
    )
    rows = nodes.select("node", *alias_columns(cell=cell_key, member=col("node")))
    prepare_workers(nodes.sparkSession)
    tile_pairs = build_tile_pairs(rows, node_count, settings.tile_size, neighbour_cells)
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=settings.radius), "node long, root long"
    )


def _assign_groups(
    docs: DataFrame, id_column: str, text_column: str, settings: SimHashSettings
) -> DataFrame:
    """Assign each row to a component. Identical fingerprints share a node, so exact duplicates add no comparisons."""
    node = fingerprint(docs.sparkSession, text_column, settings.shingle_words)
    rows, row_count = materialize_with_count(
        docs.select(*alias_columns(id=col(id_column), node=node))
    )
    nodes, node_count = materialize_with_count(
        rows.groupBy("node").agg(
            *alias_columns(least_id=F.min("id"), copies=count("*"))
        )
    )
    components = assign_component_ids(
        nodes, link_fingerprints(nodes, node_count, settings)
    )
    duplicate_nodes = (
        nodes.filter("copies > 1")
        .select("node", "least_id")
        .join(components, "node", "full")
    )
    return join_lookup(
        rows, duplicate_nodes, ["node"], "left", fact_count=row_count
    ).select(
        "id",
        col("node").alias("fingerprint"),
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "least_id", "id").alias("component_id"),
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = split_lowercase_words(text)
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _choose_part_widths(node_count: int, settings: SimHashSettings) -> list[int]:
    """Return bit widths for the fewest parts that keep a random fingerprint's expected cell size within two tiles."""
    for num_parts in range(1, _MAX_PARTS + 1):
        widths = [(FINGERPRINT_BITS + i) // num_parts for i in range(num_parts)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        is_sparse = node_count * collision_probability <= 2 * settings.tile_size
        if (
            is_sparse
            or _count_neighbour_offsets(num_parts + 1, settings.radius)
            > _MAX_NEIGHBOUR_CELLS
        ):
            break
    return widths


def _count_neighbour_offsets(num_parts: int, radius: int) -> int:
    return sum(
        2**k * math.comb(num_parts, k) * math.comb(radius, k)
        for k in range(num_parts + 1)
    )


def _neighbour_offsets(num_parts: int, radius: int, width: int, base: int) -> list[int]:
    """Return the key offsets between cells whose per-part popcounts are within L1 distance `radius`."""
    if not num_parts:
        return [0]
    max_delta = min(radius, width)
    deltas = range(-max_delta, max_delta + 1)
    return [
        prefix * base + delta
        for delta in deltas
        for prefix in _neighbour_offsets(
            num_parts - 1, radius - abs(delta), width, base
        )
    ]


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs within Hamming distance `radius`. Rows are batched to fit in the CPU cache."""
    matches = []
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        distances = np.bitwise_count(
            left[start : start + _ROW_BATCH_SIZE, None] ^ right
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right))
    return np.divmod(np.concatenate(matches), len(right))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, is_same_tile in zip(
            batch["left"], batch["right"], batch["same"].to_pylist()
        ):
            left = left.values.to_numpy().view(np.uint64)
            right = right.values.to_numpy().view(np.uint64)
            left_indices, right_indices = _find_pairs_within_radius(left, right, radius)
            nodes = (left if is_same_tile else np.concatenate((left, right))).view(
                np.int64
            )
            roots = nodes[
                find_local_roots(
                    len(nodes), left_indices, right_indices + len(nodes) - len(right)
                )
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "root": roots[is_non_root]}
                )
