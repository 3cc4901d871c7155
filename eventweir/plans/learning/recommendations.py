"""Product recommendations based on category affinity and within-category popularity.

A purchase is modelled as two draws: a category from the user's category distribution, smoothed
towards the global distribution, then a product weighted by its share of the category's buyers.
A product's score is its probability of being drawn.

Products within a category therefore rank the same for every user, and products from categories a
user has not bought from rank by overall popularity. Each user's exact top N can be found from the
top entries of a few rankings, which avoids cross joining users with the full catalog.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    when,
)

from eventweir.domains import ORDER
from eventweir.functions.business import fill_null_label, has_order_status
from eventweir.functions.columns import alias_columns, safe_divide
from eventweir.jobs import job
from eventweir.operators.frames import top_n_per_group, union_all
from eventweir.operators.skew import join_lookup
from eventweir.operators.timeline import Timeline, running_count
from eventweir.plans.learning.models import get_holdout_start
from eventweir.session import run_concurrently
from eventweir.settings import DEFAULT_SETTINGS, Settings, require_at_least
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from eventweir.sources.warehouse import Warehouse

# Weight of the global prior in each user's category distribution, as a pseudocount of purchases.
SMOOTHING = 2.0

_STRIPE_SIZE = 1024
# The `shelf` value for the overall ranking. Every other value identifies a per-category ranking.
_ALL_CATEGORIES = "all"
_PURCHASE_KEYS = ["user_id", "sku"]


@dataclass(frozen=True)
class CategoryAffinityModel:
    """Product rankings and user category affinities.

    `shelves` has one product per ranking (`shelf`) and rank (`place`). `tastes` counts the products
    each user has bought in each ranking.
    """

    shelves: DataFrame
    tastes: DataFrame


def _explode_categories(category_col: str) -> Column:
    category_key = concat(lit("category:"), category_col)
    return explode(array(category_key, lit(_ALL_CATEGORIES))).alias("shelf")


def fit_affinity_model(purchases: DataFrame) -> CategoryAffinityModel:
    """Fit the model on distinct (`user_id`, `sku`) pairs with a nullable `category`."""
    products, totals = materialize_with_metrics(
        purchases.groupBy("sku").agg(
            *alias_columns(
                category=fill_null_label(F.min("category")), buyers=F.count("*")
            )
        ),
        purchases=F.sum("buyers"),
    )
    category_products = products.select(
        "sku",
        "buyers",
        (-col("buyers")).alias("fewer_buyers"),
        _explode_categories("category"),
    )
    ordered_products = Timeline.of(
        category_products, ["shelf"], ["fewer_buyers", "sku"], like=category_products
    )
    category_totals = category_products.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    rankings = join_lookup(
        ordered_products.running(place=running_count()).rows, category_totals, ["shelf"]
    ).select(
        "shelf",
        "place",
        "sku",
        safe_divide("buyers", "shelf_buyers").alias("shelf_share"),
        safe_divide("buyers", lit(totals["purchases"])).alias("overall_share"),
    )
    category_lookup = products.select("sku", "category")
    categorised_purchases = join_lookup(
        purchases.select(*_PURCHASE_KEYS),
        category_lookup,
        ["sku"],
        lookup_count=totals["count"],
    )
    affinities = categorised_purchases.select(
        "user_id", _explode_categories("category")
    ).groupBy("user_id", "shelf")
    user_total = F.max("bought").over(Window.partitionBy("user_id"))
    affinities = affinities.agg(F.count("*").alias("bought")).withColumn(
        "all_bought", user_total
    )
    return CategoryAffinityModel(rankings, affinities)


def score_candidates(
    model: CategoryAffinityModel, purchases: DataFrame, count: int
) -> DataFrame:
    """Return unpurchased candidates per user, covering the top `count` by `score` and by `popularity`.

    Each ranking only needs to be read to a depth of `count` plus the user's purchases in that ranking.
    """
    max_rank = col("bought") + count
    # A shared account may have bought most of the catalog. Generate ranks in chunks to bound array size.
    rank_chunks = model.tastes.withColumn(
        "stripe", explode(sequence(lit(1), max_rank, lit(_STRIPE_SIZE)))
    )
    ranks = explode(
        sequence("stripe", least(col("stripe") + _STRIPE_SIZE - 1, max_rank))
    )
    candidates = join_lookup(
        rank_chunks.withColumn("place", ranks), model.shelves, ["shelf", "place"]
    )
    category_affinity = when(col("shelf") != _ALL_CATEGORIES, col("bought")).otherwise(
        0
    )
    weight = category_affinity * col("shelf_share") + SMOOTHING * col("overall_share")
    scored = candidates.select(
        *_PURCHASE_KEYS,
        *alias_columns(
            score=weight / (col("all_bought") + SMOOTHING),
            popularity=col("overall_share"),
        ),
    )
    purchased = purchases.select(*_PURCHASE_KEYS, lit(True).alias("owned"))
    grouped = union_all([scored, purchased]).groupBy(*_PURCHASE_KEYS)
    deduplicated = grouped.agg(
        *[F.max(name).alias(name) for name in ("score", "popularity", "owned")]
    )
    return deduplicated.filter("owned is null").drop("owned")


def _select_top_candidates(
    candidates: DataFrame, score_col: str, count: int
) -> DataFrame:
    order_by = [desc(score_col), "sku"]
    return top_n_per_group(
        candidates, ["user_id"], order_by, count, "recommendation_rank"
    )


def compute_hit_rates(
    recommendations_by_method: dict[str, DataFrame], new_purchases: DataFrame
) -> DataFrame:
    """Compute each method's hit rate: the share of users with new purchases who bought a recommended product."""
    users = new_purchases.select("user_id").distinct()
    labelled_dfs = []
    for method, recommendations in recommendations_by_method.items():
        hits = (
            new_purchases.join(recommendations, _PURCHASE_KEYS, "left_semi")
            .select("user_id")
            .distinct()
        )
        for is_hit, df in ((False, users), (True, hits)):
            labelled_dfs.append(
                df.select(*alias_columns(method=lit(method), is_hit=lit(is_hit)))
            )
    agg_exprs = alias_columns(
        testable_users=count_if(~col("is_hit")), hits=count_if("is_hit")
    )
    hit_counts = union_all(labelled_dfs).groupBy("method").agg(*agg_exprs)
    return hit_counts.withColumn("hit_rate", safe_divide("hits", "testable_users"))


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    count: int = 10,
) -> DataFrame:
    """Recommend `count` unpurchased products per buyer, training on orders before the last week.

    Saves the model, its hit rate on the holdout week and the hit rate of a popularity baseline.
    """
    require_at_least(1, count=count)
    events = read_events(spark, data_dir, ORDER)
    in_training = col("event_time") < get_holdout_start(events)
    line_items = events.filter(has_order_status("created")).select(
        "user_id", "event_time", inline("items")
    )
    purchases, purchase_count = materialize_with_count(
        line_items.filter("sku is not null")
        .groupBy(*_PURCHASE_KEYS)
        .agg(
            F.max(in_training).alias("in_training"),
            F.min(when(in_training, col("category"))).alias("category"),
        )
    )
    train_purchases = purchases.filter("in_training")

    warehouse = Warehouse(spark, settings.warehouse)
    rankings_table = warehouse.table("models", "recommendation_shelves")
    affinities_table = warehouse.table("models", "recommendation_tastes")
    fitted = fit_affinity_model(train_purchases)
    write_tasks = [
        partial(rankings_table.overwrite, fitted.shelves),
        partial(affinities_table.overwrite, fitted.tastes),
    ]
    run_concurrently(spark, write_tasks)
    model = CategoryAffinityModel(rankings_table.read(), affinities_table.read())
    candidates = materialize(score_candidates(model, train_purchases, count))

    # Exclude cold-start users and products from evaluation, since the model cannot predict them.
    is_overall_ranking = col("shelf") == _ALL_CATEGORIES
    holdout_purchases = purchases.filter("not in_training").select(*_PURCHASE_KEYS)
    for model_df, join_key in ((model.shelves, "sku"), (model.tastes, "user_id")):
        known_keys = model_df.filter(is_overall_ranking).select(join_key)
        holdout_purchases = join_lookup(
            holdout_purchases, known_keys, [join_key], lookup_count=purchase_count
        )
    recommendations = {"taste": _select_top_candidates(candidates, "score", count)}
    recommendations["popularity"] = _select_top_candidates(
        candidates, "popularity", count
    )
    warehouse.table("evaluations", "recommendations").overwrite(
        compute_hit_rates(recommendations, holdout_purchases)
    )
    return recommendations["taste"].select(
        "user_id", "recommendation_rank", "sku", "score"
    )
