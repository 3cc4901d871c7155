"""Test multi-index hashing against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest

from eventweir.llm.binary_codes import BinaryQuantizer, MultiIndex, BucketRouter
from eventweir.llm.neighbours import NeighbourIndex, SearchSettings
from eventweir.llm.queries import embedding_neighbours
from tests.helpers import LARGE_DATA_CONF, read_rows, collect_rows, session_settings
from tests.llm.corpus import make_dataframe, with_conflicting_columns

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, rows):
    return make_dataframe(
        spark,
        [{"vec_id": id_, "embedding": vector} for id_, vector in rows],
        VECTOR_SCHEMA,
    )


def compute_recall(result_df, vectors, query_ids):
    """Return recall@10, asserting that every query has ten ranked neighbours with exact distances."""
    rows = sorted(
        collect_rows(result_df), key=lambda row: (row["query_id"], row["rank"])
    )
    hits = 0
    assert [(row["query_id"], row["rank"]) for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for n, query_id in enumerate(query_ids):
        distances, neighbours = (
            np.linalg.norm(vectors - vectors[query_id], axis=1),
            rows[10 * n : 10 * n + 10],
        )
        distances[query_id] = np.inf
        assert [row["score"] for row in neighbours] == pytest.approx(
            sorted(distances[row["vec_id"]] for row in neighbours), rel=1e-12
        )
        hits += len(
            {row["vec_id"] for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(rows)


@pytest.mark.parametrize("bits", [3, 21, 64])
def test_probing_finds_all_codes_within_hamming_radius(bits):
    codes = np.random.default_rng(bits).integers(0, 2**bits, 3_000, np.uint64)
    index = MultiIndex(codes, bits)
    for radius, code in enumerate(codes[: bits + 1]):
        assert (
            index.within(code, radius).tolist()
            == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()
        )


@pytest.mark.parametrize(
    "routing",
    [
        BucketRouter(9),
        BucketRouter(9, 4, 16),
        BucketRouter(2, 5, 7),
        BucketRouter(6, 2, 10),
    ],
)
def test_routing_matches_each_code_within_radius_exactly_once(spark, routing):
    flipped_bits = (
        np.random.default_rng(0).random((300, 64)) < np.linspace(0, 0.2, 300)[:, None]
    )
    codes = ~np.packbits(flipped_bits, axis=1).view(np.uint64).ravel()
    codes_df = spark.createDataFrame(
        pa.table({"row": range(300), "code": codes.view(np.int64)})
    )
    probes_df = routing.send(codes_df.filter("row % 30 = 0")).selectExpr(
        "bucket", "row AS query"
    )
    matched_pairs = [
        (query, row)
        for bucket, query, row, _ in probes_df.join(
            routing.place(codes_df), "bucket"
        ).collect()
        if np.bitwise_count(codes[query] ^ codes[row]) <= routing.radius
        and routing.first_meet_in(bucket, codes[[query]] ^ codes[row])[0]
    ]
    expected_pairs = np.argwhere(
        np.bitwise_count(codes[::30, None] ^ codes) <= routing.radius
    )
    assert sorted(matched_pairs) == [(30 * query, row) for query, row in expected_pairs]


def test_quantizer_recovers_corners_of_rotated_cube():
    rng = np.random.default_rng(0)
    corners = rng.choice([-1.0, 1.0], (2_000, 3))
    vectors = (
        5
        + (corners + 0.1 * rng.standard_normal(corners.shape))
        @ np.linalg.qr(rng.standard_normal((3, 3))).Q
    )
    codes = BinaryQuantizer.fit(vectors, seed=0).codes(vectors)
    assert len(set(zip(map(tuple, corners), codes))) == 8


def test_recall_on_sample_data(spark, medium):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_rows(medium, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    result_df = embedding_neighbours(spark, medium)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df, vectors, range(0, len(vectors), 100)) >= 0.93


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (
        20
        + 3 * rng.standard_normal((30, 100))[rng.integers(30, size=1_500)]
        + rng.standard_normal((1_500, 100))
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors))
    index = NeighbourIndex(
        vectors_df,
        settings=SearchSettings(sample_size=400, shard_size=300, block_size=20),
    )
    assert index.measured_recall >= 0.98 and index.radius < 20
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 25 = 0")),
            vectors,
            range(0, 1_500, 25),
        )
        >= 0.95
    )


def test_routing_prunes_buckets_for_clustered_vectors_without_changing_results(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((100, 64))[
        np.arange(1_500) // 15
    ] + 0.02 * rng.standard_normal((1_500, 64))
    # This query is far from all clusters, so its radius must be widened.
    vectors[0] = rng.standard_normal(64)
    vectors_df = table(spark, enumerate(vectors))
    routed_index, single_shard_index = (
        NeighbourIndex(vectors_df, settings=SearchSettings(shard_size=size))
        for size in (150, 1_500)
    )
    router = routed_index.routing(routed_index.radius, 750)
    assert (
        router.probe_count <= router.bucket_count / 4
        and single_shard_index.routing(single_shard_index.radius, 750).bucket_count == 1
    )
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    with session_settings(spark, LARGE_DATA_CONF):
        result_df = routed_index.search(queries_df)
    assert compute_recall(result_df, vectors, range(0, 1_500, 2)) >= 0.95
    assert sorted(result_df.collect()) == sorted(
        single_shard_index.search(queries_df).collect()
    )


def test_handles_edge_case_rows_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (13, [1.0, 2.0]),
        (12, [1.0, -2.0]),
        (12, [1.0, -2.0]),
        (14, [-9.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows]),
        "id",
        "vector",
        "rank",
        "score",
        "query",
    )
    result_df = NeighbourIndex(vectors_df).search(vectors_df.filter("vec_id <= 10"))
    expected = [(10, 1, 12, 2.0), (10, 2, 12, 2.0), (10, 3, 13, 2.0), (10, 4, 14, 10.0)]
    assert sorted(tuple(row.values()) for row in collect_rows(result_df)) == expected


def test_search_returns_no_rows_without_candidates(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0, 2.0])])
    assert (
        NeighbourIndex(empty_df).search(single_row_df).count()
        == NeighbourIndex(single_row_df).search(single_row_df).count()
        == 0
    )
