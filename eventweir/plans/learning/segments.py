"""User segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, when

from eventweir.domains import ACTIVITY, ORDER
from eventweir.functions.business import is_home_currency
from eventweir.functions.columns import sum_money, alias_columns, zero_if_null
from eventweir.functions.times import utc_date
from eventweir.jobs import job
from eventweir.operators.events import get_date_range, get_latest_events
from eventweir.plans.learning.models import load_model, save_model
from eventweir.settings import DEFAULT_SETTINGS, Settings, require_at_least
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize_with_count
from eventweir.sources.warehouse import Warehouse

SEGMENT_MODEL = "user_segments"
FEATURES = ("orders", "spend_brl", "recency_days", "sessions")


def build_shopping_profiles(activity: DataFrame, order_events: DataFrame) -> DataFrame:
    """Compute `FEATURES` for every user with activity, using each order's latest state regardless of status."""
    _, last_date = get_date_range(activity, "event_time")
    activity_stats = activity.groupBy("user_id").agg(
        datediff(last_date, utc_date(F.max("event_time"))).alias("recency_days"),
        count_distinct("session_id").alias("sessions"),
    )
    spend = when(is_home_currency(), col("net_amount")).alias("spend")
    orders_by_user = get_latest_events(
        order_events, ["order_id"], "user_id", spend
    ).groupBy("user_id")
    order_stats = orders_by_user.agg(
        *alias_columns(orders=count("*"), spend_brl=sum_money("spend"))
    )
    profiles = activity_stats.join(order_stats, "user_id", "left")
    return profiles.select(
        "user_id", *[zero_if_null(name).alias(name) for name in FEATURES]
    )


def fit_segments(profiles: DataFrame, segments: int, seed: int) -> PipelineModel:
    """Fit k-means on log-transformed, standardised features to limit the influence of high spenders."""
    log_features = {f"log_{name}": f"log1p(greatest({name}, 0))" for name in FEATURES}
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in log_features.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_features), outputCol="logarithms"),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct user profiles than segments.
        KMeans(
            k=segments,
            seed=seed,
            maxIter=50,
            tol=0.005,
            solver="row",
            predictionCol="segment",
        ),
    ]
    return Pipeline(stages=stages).fit(profiles)


@job
def user_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    segments: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster users by orders, spend, recency and sessions, then assign segments with the saved model."""
    require_at_least(2, segments=segments)
    profiles, user_count = materialize_with_count(
        build_shopping_profiles(
            read_events(spark, data_dir, ACTIVITY), read_events(spark, data_dir, ORDER)
        )
    )
    if not user_count:
        return profiles.withColumn("segment", lit(0))
    warehouse = Warehouse(spark, settings.warehouse)
    save_model(warehouse, SEGMENT_MODEL, fit_segments(profiles, segments, seed))
    predictions = load_model(warehouse, SEGMENT_MODEL).transform(profiles)
    return predictions.select(*profiles.columns, "segment")
