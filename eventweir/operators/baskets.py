"""Exact co-occurrence counts for item pairs that meet a minimum support.

Enumerating every basket's pairs is quadratic in the size of the largest basket. Two lossless
pruning steps avoid that. First, an item below the minimum support cannot be in a frequent pair.
Second, as in prefix filtering for similarity joins, each item is excluded from its `minimum - 1`
largest baskets: a frequent pair has at least that many shared baskets ranked above its smallest
one, so that basket still generates it as a candidate. The excluded baskets are then checked for
candidate pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from eventweir.functions.columns import alias_columns
from eventweir.operators.frames import top_n_per_group, union_all
from eventweir.operators.skew import join_lookup
from eventweir.sources.scratch import materialize_with_count

# Up to this size, enumerating a basket's pairs is cheaper than looking them up later.
SMALL_BASKET_SIZE = 16
STRIPE = 64


def find_frequent_pairs(baskets: DataFrame, minimum: int) -> DataFrame:
    """Return the item pairs in at least `minimum` baskets, given rows of `basket` and its distinct `items`.

    The result has `item_a` < `item_b`, their co-occurrence count `together`, and the per-item basket
    counts `baskets_a` and `baskets_b`. `baskets` is scanned several times.
    """
    lines = baskets.select(
        "basket", size("items").alias("size"), explode("items").alias("item")
    )
    large_basket_lines = lines.filter(col("size") > SMALL_BASKET_SIZE)
    items_df, item_count = materialize_with_count(
        _find_frequent_items(lines, large_basket_lines, minimum)
    )

    pruned_lines = join_lookup(
        lines, items_df, ["item"], lookup_count=item_count
    ).filter(~array_contains("sat_out", col("basket")))
    pairs_df, pair_count = materialize_with_count(_count_cooccurrences(pruned_lines))
    for side in "ab":
        side_items_df = items_df.select(
            *[col(name).alias(f"{name}_{side}") for name in items_df.columns]
        )
        pairs_df = join_lookup(
            pairs_df,
            side_items_df,
            [f"item_{side}"],
            fact_count=pair_count,
            lookup_count=item_count,
        )

    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    excluded_baskets = array_union("sat_out_a", "sat_out_b")
    candidates_df = pairs_df.filter(col("together") + size(excluded_baskets) >= minimum)
    is_excluded_for_a = array_contains("sat_out_a", col("basket"))
    missed_cooccurrences_df = (
        candidates_df.withColumn("basket", explode(excluded_baskets))
        .withColumn(
            "item", when(is_excluded_for_a, col("item_b")).otherwise(col("item_a"))
        )
        .join(large_basket_lines, ["basket", "item"], "left_semi")
        .select(*pair_columns, lit(1).alias("together"))
    )
    return (
        union_all(
            [candidates_df.select(*pair_columns, "together"), missed_cooccurrences_df]
        )
        .groupBy(*pair_columns)
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= minimum)
    )


def _find_frequent_items(
    lines: DataFrame, large_basket_lines: DataFrame, minimum: int
) -> DataFrame:
    """Return each frequent `item`, its support (`baskets`) and the large baskets it is excluded from (`sat_out`)."""
    largest_df = top_n_per_group(
        large_basket_lines, ["item"], [desc("size"), "basket"], minimum - 1, "rank"
    )
    counts_df = lines.groupBy("item").agg(count("*").alias("baskets"))
    return (
        union_all([counts_df, largest_df.select("item", "basket")])
        .groupBy("item")
        .agg(*alias_columns(baskets=F.sum("baskets"), sat_out=collect_list("basket")))
        .filter(col("baskets") >= minimum)
    )


def _count_cooccurrences(lines: DataFrame) -> DataFrame:
    """Count item co-occurrences in the pruned baskets, each of which is no larger than its input row.

    Baskets that are still large are split into stripes: each task pairs one stripe's items with all
    subsequent items and partially aggregates the counts before the shuffle.
    """
    pruned_df = lines.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    length = size("items")
    stripes_df = (
        pruned_df.filter(length > 1)
        .withColumn("start", explode(sequence(lit(1), length - 1, lit(STRIPE))))
        .withColumn("items", F.slice("items", "start", length))
        .repartition("basket", "start")
    )
    first_items_df = stripes_df.select(
        "items", posexplode(F.slice("items", 1, STRIPE)).alias("index", "item_a")
    )
    later_items = F.slice("items", col("index") + 2, length)
    pairs_df = first_items_df.select("item_a", explode(later_items).alias("item_b"))
    return pairs_df.groupBy("item_a", "item_b").agg(count("*").alias("together"))
