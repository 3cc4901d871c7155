"""Approximate nearest neighbour search using multi-index hashing.

Every row is stored with its binary code. A query is routed to the buckets that can contain a code
within the Hamming radius of its own (see `binary_codes`), and the candidates found there are ranked
by exact distance. To handle skew, a bucket's rows are split into shards and its queries into blocks
of bounded size, so even a code shared by a third of the rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.llm.binary_codes import BinaryQuantizer, MultiIndex, BucketRouter
from eventweir.llm.vectors import as_matrix, is_valid_vector
from eventweir.llm.workers import share
from eventweir.operators.frames import top_n_per_group, union_all
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Search tasks are hash-partitioned, so extra partitions make it unlikely that two share one.
_PARTITIONS_PER_TASK, _MAX_PARTITIONS = 3, 50_000
# Estimated cost of searching one shard for one query, in units of shuffled rows.
_VISIT_COST = 20
_SEARCH_RESULT_SCHEMA = "query long, query_id long, id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Search settings, including the number of `neighbours` per query and the target `recall`.

    The rotation is fitted on at most `sample_size` vectors. For `calibration_queries` of them, the
    exact neighbours among all rows are found by brute force, and the smallest Hamming radius that
    meets the target recall is chosen. Each task handles about `shard_size` vectors and `block_size` queries.
    """

    neighbours: int = 10
    recall: float = 0.98
    sample_size: int = 10_000
    calibration_queries: int = 256
    shard_size: int = 16_384
    block_size: int = 16_384
    seed: int = 0


class NeighbourIndex:
    """An index for searching a table's vectors by Euclidean distance. Ids must be integers.

    A row is skipped if its id is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows are not deduplicated.
    `radius` is the calibrated Hamming radius, and `measured_recall` is the fraction of the
    calibration queries' exact neighbours that fall within it.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        settings: SearchSettings = SearchSettings(),
    ) -> None:
        self.settings = settings
        self._id_column = id_column
        self._vector = vector
        self._rows = self._usable(df)
        self._count, self._dimensions = self._rows.agg(
            count("*"), F.max(size("vector"))
        ).first()
        self.coder = BinaryQuantizer(np.zeros(1), np.eye(1))
        self.radius = 1
        self.measured_recall = 1.0
        if self._count:
            sample_key = xxhash64(lit(settings.seed), "id", "vector") / 2.0**64 + 0.5
            oversampled = self._rows.filter(
                sample_key <= (2 * settings.sample_size + 20) / self._count
            )
            sample = (
                oversampled.orderBy(sample_key).limit(settings.sample_size).toArrow()
            )
            sample = (
                sample
                if len(sample)
                else self._rows.orderBy(sample_key).limit(1).toArrow()
            )
            self.coder = BinaryQuantizer.fit(
                as_matrix(sample["vector"], self._dimensions), settings.seed
            )
            self.radius, self.measured_recall = self._calibrate(
                sample[: settings.calibration_queries]
            )
        self._index = materialize(self._coded(self._rows, "row"))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours as `query_id`, one-based `rank`, neighbour id and `score`.

        Queries use the same columns and validity rules as the indexed rows. The score is the exact
        distance in double precision, with ties broken by ascending id. A row with the query's own id
        is never returned. Queries with too few matches are retried with the radius doubled, so a
        query only gets fewer neighbours than requested when no more exist.
        The result does not depend on how rows and queries are partitioned.
        """
        max_dimensions = zero_if_null(F.max(size("vector")))
        pending, metrics = materialize_with_metrics(
            self._coded(self._usable(queries), "query"), longest=max_dimensions
        )
        pending_count = metrics["count"]
        dimensions = max(len(self.coder.centre), metrics["longest"])
        radius, completed_results = self.radius, []
        nearest = self._nearest_within(radius, pending, pending_count, dimensions)
        while radius < self.coder.bits:
            completed_queries = nearest.filter(col("rank") == self.settings.neighbours)
            pending, pending_count = materialize_with_count(
                pending.join(completed_queries, "query", "left_anti")
            )
            if not pending_count:
                break
            completed_results.append(nearest.join(pending, "query", "left_anti"))
            radius = min(2 * radius + 1, self.coder.bits)
            nearest = self._nearest_within(radius, pending, pending_count, dimensions)
        return union_all([*completed_results, nearest]).select(
            "query_id", "rank", col("id").alias(self._id_column), "score"
        )

    def routing(self, radius: int, query_count: int) -> BucketRouter:
        """Return the cheapest router, assuming uniformly distributed codes. Hash tables save less as the radius grows."""

        def estimate_cost(router: BucketRouter) -> float:
            total_rows = self._count * router.tables
            total_probes = query_count * router.probe_count
            shard_count = math.ceil(
                total_rows / router.bucket_count / self.settings.shard_size
            )
            block_count = math.ceil(
                total_probes / router.bucket_count / self.settings.block_size
            )
            return total_rows * block_count + _VISIT_COST * total_probes * shard_count

        # More buckets than shards would only make tasks too small.
        max_keys = max(2 * self._count / self.settings.shard_size, 1)
        return min(
            (
                r
                for r in BucketRouter.choices(radius, self.coder.bits)
                if 1 << r.width <= max_keys
            ),
            key=estimate_cost,
        )

    def _nearest_within(
        self, radius: int, queries: DataFrame, query_count: int, dimensions: int
    ) -> DataFrame:
        """Find the nearest neighbours within `radius`, using one task per (shard, block) pair in each bucket."""
        router = self.routing(radius, query_count)
        k = self.settings.neighbours
        index_rows = router.place(self._index)
        probes = router.send(queries)
        shards_per_bucket = index_rows.groupBy("bucket").agg(
            ceil(count("*") / self.settings.shard_size).alias("shards")
        )
        blocks_per_bucket = probes.groupBy("bucket").agg(
            ceil(count("*") / self.settings.block_size).alias("blocks")
        )
        shard_count = col("shards")
        block_count = col("blocks")
        task_grid, metrics = materialize_with_metrics(
            shards_per_bucket.join(blocks_per_bucket, "bucket"),
            tasks=zero_if_null(F.sum(shard_count * block_count)),
        )
        partition_count = (
            min(_PARTITIONS_PER_TASK * metrics["tasks"], _MAX_PARTITIONS) or 1
        )

        def group_by_task(
            df: DataFrame, row_count: int, task_ids: Column
        ) -> GroupedData:
            df = join_lookup(
                df,
                task_grid,
                ["bucket"],
                fact_count=row_count,
                lookup_count=metrics["count"],
            )
            # Rename to avoid ambiguous column references, since both cogroup sides derive from the task grid.
            df = df.withColumn("task", explode(task_ids)).withColumnRenamed(
                "bucket", "key"
            )
            return (
                df.drop("shards", "blocks")
                .repartition(partition_count, "key", "task")
                .groupBy("key", "task")
            )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, router, bits, dimensions, k)

        shard_id = pmod(xxhash64("row"), shard_count)
        block_id = pmod(xxhash64("query"), block_count)
        bits = self.coder.bits
        index_rows = group_by_task(
            index_rows,
            self._count * router.tables,
            sequence(shard_id * block_count, (shard_id + 1) * block_count - 1),
        )
        probes = group_by_task(
            probes,
            query_count * router.probe_count,
            sequence(block_id, shard_count * block_count - 1, block_count),
        )
        candidates = index_rows.cogroup(probes).applyInArrow(
            search_shard, _SEARCH_RESULT_SCHEMA
        )
        return materialize(
            top_n_per_group(candidates, ["query"], ["score", "id"], k, "rank")
        )

    def _coded(self, df: DataFrame, row_id_column: str) -> DataFrame:
        """Add each row's binary `code`, and a `row_id_column` that distinguishes even duplicate rows once materialized."""
        shared_quantizer = share(df.sparkSession, self.coder)
        dimensions = len(self.coder.centre)

        @arrow_udf("long")
        def binary_code(vectors: pa.Array) -> pa.Array:
            return pa.array(
                shared_quantizer.value.codes(as_matrix(vectors, dimensions)).view(
                    np.int64
                )
            )

        code = binary_code(F.slice("vector", 1, dimensions))
        return df.withColumns(
            {"code": code, row_id_column: monotonically_increasing_id()}
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        df = df.select(
            *alias_columns(
                id=col(self._id_column).cast("bigint"), vector=col(self._vector)
            )
        )
        return df.filter(col("id").isNotNull() & is_valid_vector("vector"))

    def _calibrate(self, queries: pa.Table) -> tuple[int, float]:
        """Return the Hamming radius and its measured recall, based on the brute-force neighbours of sample queries."""
        dimensions = self._dimensions
        k = self.settings.neighbours
        calibration_vectors = as_matrix(queries["vector"], dimensions)
        shared_inputs = share(
            self._rows.sparkSession,
            (self.coder, queries["id"].to_numpy(), calibration_vectors),
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            quantizer, query_ids, query_vectors = shared_inputs.value
            for batch in batches:
                ids = batch["id"].to_numpy()
                vectors = as_matrix(batch["vector"], dimensions)
                centred_vectors = vectors - quantizer.centre
                centred_queries = query_vectors - quantizer.centre
                scores = (centred_vectors**2).sum(
                    axis=1
                ) - 2 * centred_queries @ centred_vectors.T
                scores[query_ids[:, None] == ids] = np.inf
                nearest = np.argpartition(scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                query_indices = np.repeat(
                    np.arange(len(query_vectors)), nearest.shape[1]
                )
                row_indices = nearest.ravel()
                hamming_distances = np.bitwise_count(
                    quantizer.codes(query_vectors)[query_indices]
                    ^ quantizer.codes(vectors[row_indices])
                ).astype(np.int64)
                result = pa.record_batch(
                    {
                        "probe": query_indices,
                        "square": scores[query_indices, row_indices],
                        "bits": hamming_distances,
                    }
                )
                yield result.filter(query_ids[query_indices] != ids[row_indices])

        candidates = self._rows.mapInArrow(
            brute_force_search, "probe long, square double, bits long"
        )
        exact_neighbours = top_n_per_group(
            candidates, ["probe"], ["square", "bits"], k, "rank"
        )
        hamming_distances = exact_neighbours.select("bits").toArrow()["bits"].to_numpy()
        if not len(hamming_distances):
            return self.coder.bits, 1.0
        radius = int(
            np.quantile(hamming_distances, self.settings.recall, method="inverted_cdf")
        )
        return radius, float((hamming_distances <= radius).mean())


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    router: BucketRouter,
    bits: int,
    dimensions: int,
    k: int,
) -> pa.Table:
    """Return the shard's `k` nearest rows within the Hamming radius for each query in the block."""
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    if len(shard) and len(block):
        bucket = shard["key"][0].as_py()
        ids = shard["id"].to_numpy()
        vectors, query_vectors = (
            as_matrix(table["vector"], dimensions) for table in (shard, block)
        )
        codes, query_codes = (
            table["code"].to_numpy().view(np.uint64) for table in (shard, block)
        )
        index = MultiIndex(codes, bits)
        queries = zip(
            block["query"].to_numpy(),
            block["id"].to_numpy(),
            query_vectors,
            query_codes,
        )
        for query_row_id, query_id, query_vector, query_code in queries:
            candidates = index.within(query_code, router.radius)
            candidates = candidates[
                (ids[candidates] != query_id)
                & router.first_meet_in(bucket, codes[candidates] ^ query_code)
            ]
            diffs = vectors[candidates] - query_vector
            scores = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            top_k = np.lexsort((ids[candidates], scores))[:k]
            results.append(
                (
                    np.full(len(top_k), query_row_id),
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query", "query_id", "id", "score"]
    )
