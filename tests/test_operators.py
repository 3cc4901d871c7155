"""Test skew-resistant operators against brute-force references, forcing slicing and salting on small inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, lit

from eventweir.operators import baskets
from eventweir.operators.components import connected_components
from eventweir.operators.frames import create_small_dataframe
from eventweir.operators.hierarchy import aggregate_descendants, find_roots
from eventweir.operators.quantiles import describe_distribution
from eventweir.operators.ranges import RangeSum, join_asof
from eventweir.operators.skew import MAX_BROADCAST_BYTES, join_lookup, filter_by_keys
from eventweir.operators.timeline import (
    SLICE,
    Timeline,
    running_count,
    running_max,
    running_sum,
)
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_key(rng):
    return "hot" if rng.random() < 0.5 else f"key{rng.randrange(40)}"


@pytest.fixture
def series(spark):
    """Return (key, place, tie, value) rows and their DataFrame, skewed on one key, the null key and one `place`."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([generate_skewed_key(rng), generate_skewed_key(rng), None]),
            rng.choice([7, rng.randrange(-50, 50)]),
            f"é{index}",
            rng.choice([None, *range(9)]),
        )
        for index in range(900)
    ]
    return rows, create_small_dataframe(
        spark, rows, "key string, place int, tie string, value int"
    ).repartition(5)


def with_history(rows, keys):
    """Yield each row's tiebreaker, value and preceding values, per key or globally if `keys` is empty."""
    history_by_key = defaultdict(list)
    for key, _, tie, value in sorted(rows, key=lambda row: row[1:3]):
        history = history_by_key[key if keys else None]
        yield tie, value, list(history)
        history.append(value)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_and_lag_span_slices(series, keys):
    rows, df = series
    timeline = Timeline.of(df, keys, ["place", "tie"])
    result = timeline.running(
        n=running_count(), total=running_sum("value"), peak=running_max("value")
    )
    result = result.previous(before="value").preceding(earlier=running_count())
    expected = []
    for tie, value, history in with_history(rows, keys):
        non_null_values = [v for v in (*history, value) if v is not None]
        aggregates = {
            "n": len(history) + 1,
            "total": sum(non_null_values),
            "peak": max(non_null_values, default=None),
        }
        lagged = {
            "before": history[-1] if history else None,
            "earlier": len(history) or None,
        }
        expected.append({"tie": tie, **aggregates, **lagged})
    assert_same_rows(collect_rows(result.rows.select(*expected[0])), expected)


@pytest.mark.parametrize("count", [1, 5, 70])
def test_trailing_window_spans_multiple_slices(series, count):
    rows, df = series
    timeline = Timeline.of(df, ["key"], ["place", "tie"])
    result_df = timeline.trailing(count, seen=collect_list("value")).rows.select(
        "tie", "seen"
    )
    expected = [
        {"tie": tie, "seen": [v for v in history[-count:] if v is not None]}
        for tie, _, history in with_history(rows, ["key"])
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_slice_size_is_bounded_under_skew(series):
    rows, df = series
    slice_counts_df = (
        Timeline.of(df, ["key"], ["place", "tie"]).sliced.groupBy("key", SLICE).count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < len(rows) / 10


def test_slice_boundaries_from_another_dataframe_preserve_results(series):
    rows, df = series
    subset_df = df.filter("value = 3")
    numbered_df = (
        Timeline.of(subset_df, ["key"], ["place", "tie"], like=df)
        .running(n=running_count())
        .rows
    )
    expected = with_history([row for row in rows if row[3] == 3], ["key"])
    assert dict(numbered_df.select("tie", "n").collect()) == {
        tie: len(history) + 1 for tie, _, history in expected
    }


@pytest.mark.parametrize("ahead", [False, True])
def test_asof_join_matches_brute_force(spark, series, ahead):
    rows, events_df = series
    rng = random.Random(2)
    probes = [
        (n, generate_skewed_key(rng), rng.randrange(-55, 55), rng.randrange(-55, 55))
        for n in range(300)
    ]
    result_df = join_asof(
        create_small_dataframe(
            spark, probes, "id int, key string, near bigint, far bigint"
        ),
        events_df,
        ["key"],
        probe_at=col("near"),
        event_at=col("place").cast("bigint"),
        ahead=ahead,
        nearest={"closest": col("place")},
        totals={"within": RangeSum(col("value"), col("far")), "all": RangeSum(lit(1))},
    )
    sign, expected = 1 if ahead else -1, []
    for probe_id, key, near, far in probes:
        candidates = [
            row for row in rows if row[0] == key and sign * row[1] >= sign * near
        ]
        closest = min(
            (row[1] for row in candidates),
            key=lambda position: sign * position,
            default=None,
        )
        range_sum = sum(
            row[3] or 0 for row in candidates if sign * row[1] <= sign * far
        )
        expected.append(
            {
                "id": probe_id,
                "closest": closest,
                "within": range_sum,
                "all": len(candidates),
            }
        )
    assert_same_rows(collect_rows(result_df.select(*expected[0])), expected)


def test_percentiles_are_exact(series):
    rows, df = series
    percents = [1, 50, 95, 100]
    result_df = describe_distribution(
        df.dropna(subset="key"), ["key"], "place", percents, {"low": col("place") < 0}
    )
    assert result_df.count() == len({row[0] for row in rows} - {None})
    for group in result_df.collect():
        values = sorted(row[1] for row in rows if row[0] == group.key)
        assert [group[f"p{p}"] for p in percents] == [
            values[math.ceil(p * len(values) / 100) - 1] for p in percents
        ]
        assert (group.rows, group.low) == (
            len(values),
            sum(value < 0 for value in values),
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, series, how):
    _, fact_df = series
    dim_df = create_small_dataframe(
        spark,
        [("hot", 1), ("key1", 2), ("unused", 3), (None, 4)],
        "key string, label int",
    )
    joined_df = join_lookup(fact_df, dim_df, ["key"], how)
    assert re.search(r"SortMergeJoin \[key#\d+, _salt#", get_executed_plan(joined_df))
    assert_same_rows(
        collect_rows(joined_df), collect_rows(fact_df.join(dim_df, "key", how))
    )


@pytest.mark.parametrize("claimed_count", [0, 2])
def test_filter_by_keys_with_and_without_hash_filter(spark, series, claimed_count):
    rows, df = series
    result_df = filter_by_keys(
        df,
        create_small_dataframe(spark, [["key1"], ["key2"]], "key string"),
        ["key"],
        claimed_count,
    )
    assert ("Broadcast" in get_executed_plan(result_df)) == (claimed_count == 0)
    assert {row.tie for row in result_df.collect()} == {
        row[2] for row in rows if row[0] in ("key1", "key2")
    }


@pytest.fixture
def parents():
    """Map child to parent for a long chain, a star, 1-, 2- and 11-node cycles with attached trees, and random edges."""
    rng = random.Random(4)
    edges = {node: node + 1 for node in range(70)}
    edges |= {node: 100 for node in range(101, 200)}
    edges |= {200: 200, 201: 200, 210: 211, 211: 210}
    edges |= {220 + step: 220 + (step + 4) % 11 for step in range(11)}
    edges |= {
        node: rng.randrange(max(220, node - 12), node) for node in range(231, 280)
    }
    edges |= {node: rng.randrange(300, 400) for node in range(300, 398)}
    return {f"n{node}": f"n{parent}" for node, parent in edges.items()}


def get_ancestors(parents, node):
    """Return a node's ancestors, nearest first, stopping at the root or when a cycle is detected."""
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path[1:]


def test_find_roots_handles_deep_chains_and_cycles(spark, parents):
    expected = []
    for node in parents:
        path = [node, *get_ancestors(parents, node)]
        root_fields = (
            (None,) * 3 if path[-1] in parents else (path[-1], path[-2], len(path) - 1)
        )
        expected.append(
            dict(zip(("node", "end", "before_end", "steps"), (node, *root_fields)))
        )
    edges_df = create_small_dataframe(
        spark, parents.items(), "node string, parent string"
    )
    assert_same_rows(collect_rows(find_roots(edges_df)), expected)


def test_descendants_are_counted_once_in_cycles(spark, parents):
    totals = defaultdict(lambda: {"generations": 0, "weight": 0})
    for node in parents:
        for depth, ancestor in enumerate(get_ancestors(parents, node), start=1):
            totals[ancestor]["generations"] = max(
                totals[ancestor]["generations"], depth
            )
            totals[ancestor]["weight"] += int(node[1:])
    rows = [(node, parent, int(node[1:])) for node, parent in parents.items()]
    result_df = aggregate_descendants(
        create_small_dataframe(spark, rows, "node string, parent string, weight int"),
        ["weight"],
    )
    assert_same_rows(
        collect_rows(result_df),
        [{"node": node, **aggregates} for node, aggregates in totals.items()],
    )


def test_connected_components_of_chains_stars_and_cycles(spark, parents):
    shuffled = random.Random(5).sample(range(500, 560), 60)
    edges = [
        *parents.items(),
        *[(f"n{a}", f"n{b}") for a, b in zip(shuffled, shuffled[1:])],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    labels = connected_components(
        create_small_dataframe(spark, edges, "a string, b string")
    ).collect()
    assert sorted(labels) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


@pytest.mark.parametrize("minimum", [1, 3])
def test_frequent_pairs_do_not_truncate_large_baskets(spark, monkeypatch, minimum):
    monkeypatch.setattr(baskets, "STRIPE", 4)
    rng = random.Random(6)
    basket_items = [
        rng.sample(range(60), rng.choice([1, 2, 3, 3, 4, 5, 17, 30])) for _ in range(40)
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in basket_items for item in items)
    df = create_small_dataframe(
        spark, enumerate(basket_items), "basket int, items array<int>"
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= minimum
    ]
    assert sorted(baskets.find_frequent_pairs(df, minimum).collect()) == sorted(
        expected
    )


def test_very_large_baskets_are_not_exploded_into_pairs(spark):
    """Enumerating all 2.5 billion pairs in these baskets would take too long for the test to finish."""
    basket_items = [
        list(range(50_000)),
        list(range(50_000)),
        *[[item, item + 1] for item in range(0, 50_000, 2)],
    ]
    df = create_small_dataframe(
        spark, enumerate(basket_items), "basket int, items array<int>"
    ).repartition(4)
    assert baskets.find_frequent_pairs(df, 3).count() == 25_000


@pytest.mark.parametrize(
    "shape", ["{}", "array('', {})", "named_struct('m', map('k', {}))"]
)
def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, shape):
    def is_broadcast(value_length):
        dim_df = spark.range(3).selectExpr(
            "id", shape.format(f"repeat('x', {value_length})") + " AS value"
        )
        joined_df = join_lookup(
            spark.range(9), dim_df, ["id"], fact_count=9, lookup_count=3
        )
        return "BroadcastHashJoin [id#" in get_executed_plan(joined_df)

    with session_settings(
        spark, {MAX_BROADCAST_BYTES: 10_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert is_broadcast(10) and not is_broadcast(5_000)
