"""Test curriculum data mixing against a reference implementation."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventweir.llm.mixing import (
    MixSettings,
    build_round_robin_schedule,
    expand_to_training_order,
    plan_mix,
)
from eventweir.llm.queries import CURRICULUM, MIX, document_mix
from eventweir.llm.texts import word_count
from eventweir.operators.frames import create_small_dataframe
from tests.helpers import get_executed_plan, read_rows, collect_rows, session_settings
from tests.llm.corpus import (
    collect_by_key,
    make_dataframe,
    make_long_text,
    with_conflicting_columns,
)

SIZED_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source": pa.string(), "words": pa.int64()}
)
SCHEDULE_SCHEMA = "source string, progress double, weight double"


def compute_expected_targets(sizes):
    """Allocate 150% of the total size by weights 5, 2, 1, redistributing until no target exceeds twice its source's size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mixture_matches_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        sampled_size = sum(row["size"] * len(row["positions"]) for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            len(row["positions"]) <= 2
            and all(0 < position <= 1 for position in row["positions"])
            for row in source_rows
        )


def test_sample_mix_is_independent_of_partition_count(spark, small):
    result_df = document_mix(spark, small)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    mixed = collect_by_key(result_df, "doc_id")
    assert {id_: row["size"] for id_, row in mixed.items()} == {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_rows(small, "documents")
    }
    assert all(
        row["taken"] == row["size"] * len(row["positions"]) for row in mixed.values()
    )
    assert_mixture_matches_targets(mixed.values())
    with session_settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert collect_by_key(document_mix(spark, small), "doc_id") == mixed


def test_handles_edge_case_rows_and_skewed_source(spark, as_if_large):
    sources = ["hot"] * 4 + ["Zed", "alpha", "é", "😀", "\uffff", "", None]
    rows = [
        {
            "doc_id": n // 2,
            "source": sources[n // 2 % 11],
            "text": "word " * (n // 2 % 13),
        }
        for n in range(600)
    ]
    rows += [
        {},
        {"source": "wordless", "text": " "},
        {"source": "hot", "text": make_long_text(2_000)},
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows),
        "size",
        "target",
        "draw",
        "stretch",
        "area",
        "others",
        "position",
    )
    plan_df = plan_mix(
        docs_df,
        build_round_robin_schedule(docs_df, CURRICULUM),
        word_count("text"),
        MIX,
    )
    plan_rows = collect_rows(plan_df)
    ordered_rows = collect_rows(expand_to_training_order(plan_df))
    assert len(plan_rows) == len(rows) and all(
        row["draw"] == row["a.b c"] == "extra" for row in plan_rows
    )
    assert not any(row["positions"] for row in plan_rows if not row["size"])
    assert_mixture_matches_targets(plan_rows)
    assert [row["position"] for row in ordered_rows] == sorted(
        position for row in plan_rows for position in row["positions"]
    )


def test_training_order_prefixes_follow_schedule(spark):
    knots = {
        "fading": ([0, 1], [3, 0]),
        "late": ([0.5, 0.6, 1], [0, 4, 4]),
        "steady": ([0, 1], [1, 1]),
    }
    schedule = [
        (source, progress, weight)
        for source, curve in knots.items()
        for progress, weight in zip(*curve)
    ]
    schedule += [
        ("absent", 0, 9),
        ("absent", 1, 9),
        ("unweighted", 0, None),
        ("unweighted", 1, -2),
    ]
    sources = [*knots, "unweighted", "unscheduled"]
    docs_df = make_dataframe(
        spark,
        [
            {"doc_id": n, "source": sources[n % 5], "words": 1 + n % 7}
            for n in range(10_000)
        ],
        SIZED_DOCUMENT_SCHEMA,
    )
    plan_df = plan_mix(
        docs_df,
        create_small_dataframe(spark, schedule, SCHEDULE_SCHEMA),
        "words",
        MixSettings(volume=0.9, max_epochs=3),
    )
    ordered_rows = collect_rows(expand_to_training_order(plan_df))
    assert {row["source"] for row in ordered_rows} == set(knots)

    def integrate_weight(source, cutoff):
        points = np.linspace(0, cutoff, 10_001)
        return np.trapezoid(np.interp(points, *knots[source], left=0), points)

    words_per_area = (
        0.9
        * sum(1 + n % 7 for n in range(10_000))
        / sum(integrate_weight(source, 1) for source in knots)
    )
    for cutoff in (0.1, 0.4, 0.55, 0.8, 1.0):
        words_by_source = Counter()
        for row in ordered_rows:
            words_by_source[row["source"]] += row["size"] * (row["position"] <= cutoff)
        assert all(
            abs(
                words_by_source[source]
                - words_per_area * integrate_weight(source, cutoff)
            )
            <= 3.6
            for source in knots
        )
    epochs = [row["epoch"] for row in ordered_rows if row["source"] == "late"]
    assert epochs == sorted(epochs) and epochs[-1] == 1


@pytest.mark.parametrize("partitions", [1, 5])
def test_breaks_position_ties_by_source(spark, partitions):
    sources = [*"abcdefg", None]
    rows = [{"doc_id": -n, "source": sources[n % 8], "words": 3} for n in range(32)]
    docs_df = make_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA, partitions)
    ordered_rows = collect_rows(
        expand_to_training_order(
            plan_mix(docs_df, build_round_robin_schedule(docs_df, [(1, 1)]), "words")
        )
    )
    assert len({row["position"] for row in ordered_rows}) == 4
    assert [row["source"] for row in ordered_rows] == sources * 4


def test_handles_empty_input(spark):
    docs_df = make_dataframe(spark, [], SIZED_DOCUMENT_SCHEMA)
    assert (
        expand_to_training_order(
            plan_mix(docs_df, build_round_robin_schedule(docs_df, CURRICULUM), "words")
        ).count()
        == 0
    )
