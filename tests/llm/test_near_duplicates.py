"""Test near-duplicate grouping of texts and vectors against brute-force pairwise comparison."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from eventweir.llm.embedding_links import (
    LinkSettings,
    count_collisions,
    link_embeddings,
)
from eventweir.llm.queries import document_duplicates
from eventweir.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import get_executed_plan, read_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_dataframe,
    make_long_text,
    make_text,
    with_conflicting_columns,
)

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def compute_component_labels(adjacency):
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    while (
        labels
        != (next_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
    ).any():
        labels = next_labels
    return labels


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def within(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def test_sample_duplicate_groups_match_brute_force(spark, small):
    docs = sorted(read_rows(small, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [simhash(doc["text"]) for doc in docs]
    expected = {
        doc["doc_id"]: {
            "doc_id": doc["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": docs[component]["doc_id"],
        }
        for doc, fingerprint, component in zip(
            docs, fingerprints, compute_component_labels(within(fingerprints, 3))
        )
    }
    assert collect_by_key(document_duplicates(spark, small), "doc_id") == expected


def test_fingerprints_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(80_000),
        make_long_text(80_000) + " and more",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "id", "node", "fingerprint", "component_id"
    )
    groups = collect_by_key(find_near_duplicate_groups(docs_df), "doc_id")
    fingerprints = list(map(simhash, texts))
    assert [groups[n]["fingerprint"] % 2**64 for n in range(len(texts))] == fingerprints
    assert [
        groups[n]["component_id"] for n in range(len(texts))
    ] == compute_component_labels(within(fingerprints, 3)).tolist()
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("radius", "tile_size"), [(3, 2), (3, 40), (5, 16)])
def test_tiling_preserves_connected_components(spark, as_if_large, radius, tile_size):
    rng = np.random.default_rng(radius)
    fingerprints = [
        0,
        7,
        2**64 - 1,
        2**64 - 8,
        *rng.integers(0, 2**64, 100, np.uint64).tolist(),
    ]
    for _ in range(900):
        # A third of the fingerprints cluster around one value; the rest form chains, some with gaps beyond the radius.
        origin = (
            fingerprints[4]
            if rng.random() < 1 / 3
            else fingerprints[rng.integers(len(fingerprints))]
        )
        fingerprints.append(
            origin
            ^ sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, radius + 3), False)
            )
        )
    nodes = np.unique(np.array(fingerprints, np.uint64))
    nodes_df = spark.createDataFrame(pa.table({"node": nodes.view(np.int64)}))
    links = link_fingerprints(
        nodes_df, len(nodes), SimHashSettings(radius=radius, tile_size=tile_size)
    ).toArrow()
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[
        tuple(
            nodes.searchsorted(endpoints.to_numpy().view(np.uint64))
            for endpoints in links.columns
        )
    ] = True
    assert (
        compute_component_labels(adjacency | adjacency.T)
        == compute_component_labels(within(nodes, radius))
    ).all()


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (make_text("ka", 3_000, seed) for seed in range(4))
    ids_and_texts = [
        (5, text_a),
        (3, text_a + " ka"),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (9, text_c),
    ]
    ids_and_texts += [(None, text_d), (None, text_d), (11, None), (12, "")]
    docs_df = make_dataframe(
        spark, [{"doc_id": id_, "text": text} for id_, text in ids_and_texts]
    )
    docs_df = with_conflicting_columns(docs_df, "id", "row", "fingerprint", "other")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, text_a + " ka"),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (11, None),
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(expected)


def test_deduplication_avoids_shuffling_texts_when_ids_are_unique(spark, tiny):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        drop_near_duplicates(spark.read.parquet(f"{tiny}/documents.parquet"))
    )


def test_counts_collisions_within_window():
    queries, candidates = np.random.default_rng(0).standard_normal((2, 9, 300))
    collision_counts = np.concatenate(
        [counts for _, counts in count_collisions(queries, candidates, 0.4)]
    )
    assert (
        collision_counts
        == (np.abs(queries[:, :, None] - candidates[:, None, :]) <= 0.4).sum(axis=0)
    ).all()


@pytest.mark.parametrize("tile_size", [64, 2048])
def test_clustered_vector_links_match_brute_force(spark, as_if_large, tile_size):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 24))[
        np.where(rng.random(900) < 1 / 3, 0, rng.integers(60, size=900))
    ]
    vectors = (
        centres
        + rng.standard_normal(centres.shape) * rng.choice([0, 0.1, 0.15], (900, 1))
    ) * 3
    labels = rng.integers(2, size=900)
    rows = [
        {"vec_id": n, "embedding": vector, "label": label}
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    settings = LinkSettings(tile_size=tile_size, recall=0.999_999)
    actual = collect_by_key(
        link_embeddings(make_dataframe(spark, rows, VECTOR_SCHEMA), settings=settings),
        "vec_id",
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    for n, (degree, component) in enumerate(
        zip(adjacency.sum(axis=1) - 1, compute_component_labels(adjacency))
    ):
        assert actual[n] == {
            "vec_id": n,
            "n_links": degree,
            "component_id": component,
            "kept": n == component,
        }


def test_meets_recall_at_threshold_with_no_links_below_it(spark):
    rng, n_pairs = np.random.default_rng(2), 3_000
    planes = np.linalg.qr(rng.standard_normal((n_pairs, 48, 2))).Q
    cosines = np.where(np.arange(n_pairs) % 3, 0.980_001, 0.979_999)[:, None]
    vectors = np.concatenate(
        (
            planes[..., 0],
            cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1],
        )
    )
    vectors_df = make_dataframe(
        spark,
        [{"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)],
        VECTOR_SCHEMA,
    )
    actual = collect_by_key(
        link_embeddings(
            vectors_df, group=None, settings=LinkSettings(recall=0.99, tile_size=300)
        ),
        "vec_id",
    )
    assert not any(actual[n]["n_links"] for n in range(0, n_pairs, 3))
    assert np.mean([actual[n]["n_links"] for n in range(n_pairs) if n % 3]) >= 0.985


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [
        (31, [1e300, 0.0], 1),
        (30, [1e-300], 1),
        (30, [1e-300], 1),
        (None, [2.0, 0.0, 0.0], 1),
    ]
    vectors_df = make_dataframe(
        spark, [dict(zip(VECTOR_SCHEMA.names, row)) for row in rows], VECTOR_SCHEMA
    )
    result_df = link_embeddings(
        with_conflicting_columns(vectors_df, "id", "group", "vector", "n_links", "kept")
    )
    expected_singletons = [(id_, 0, id_, True) for id_, _, _ in rows[:15]]
    expected_linked = [
        (31, 3, 30, False),
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    assert Counter(tuple(row.values()) for row in collect_rows(result_df)) == Counter(
        expected_singletons + expected_linked
    )
    assert link_embeddings(make_dataframe(spark, [], VECTOR_SCHEMA)).count() == 0
