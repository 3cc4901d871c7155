"""Payment failure and user return prediction models."""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from eventweir.domains import ACTIVITY, ORDER, PAYMENT
from eventweir.functions.business import has_payment_status
from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.functions.times import DAY, shift_time, utc_date
from eventweir.jobs import job
from eventweir.operators.events import get_date_range, sortable_event_struct
from eventweir.plans.learning.features import with_payment_history
from eventweir.plans.learning.models import (
    HOLDOUT_DAYS,
    fit_classifier,
    get_holdout_start,
    save_model,
    score_holdout,
)
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize
from eventweir.sources.warehouse import Warehouse

PAYMENT_MODEL = "payment_failure"
RETURN_MODEL = "user_return"

_PAYMENT_CATEGORICAL_FEATURES = ("payment_method", "payment_provider", "channel")
START_FEATURES = (
    *_PAYMENT_CATEGORICAL_FEATURES,
    "risk",
    "risk_is_unknown",
    "is_retry",
    "magnitude",
)
_RETURN_FEATURES = ("session_rate", "active_day_rate", "order_rate", "absence")

# Written in SQL so it can be saved as a pipeline stage. Out-of-range risk scores are treated as
# missing because they would distort the linear model.
_START_FEATURES_SQL = """
SELECT * EXCEPT (stated), risk IS NULL AS risk_is_unknown, coalesce(parent_payment_id <> '', false) AS is_retry,
       log1p(abs(payment_amount)) AS magnitude
FROM (
    SELECT *, try_variant_get(try_parse_json(event_properties), '$.risk_score') AS stated,
           CASE WHEN schema_of_variant(stated) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
                 AND try_cast(stated AS DOUBLE) BETWEEN 0 AND 1 THEN try_cast(stated AS DOUBLE) END AS risk
    FROM __THIS__)
"""


def build_start_feature_transformer() -> SQLTransformer:
    """Build a transformer that derives `START_FEATURES` from each payment event's own fields."""
    return SQLTransformer(statement=_START_FEATURES_SQL)


def get_payment_starts(payment_events: DataFrame) -> DataFrame:
    """Return each initiated payment's `payment_id`, `failed` label and fields from its first `initiated` event."""
    start_cols = (
        "user_id",
        "merchant_id",
        *_PAYMENT_CATEGORICAL_FEATURES,
        "payment_amount",
        "parent_payment_id",
        "event_properties",
    )
    payments = (
        payment_events.filter(has_payment_status("initiated", "failed"))
        .groupBy("payment_id")
        .agg(
            F.min(
                when(
                    has_payment_status("initiated"), sortable_event_struct(*start_cols)
                )
            ).alias("start"),
            F.max(has_payment_status("failed")).alias("failed"),
        )
    )
    return payments.filter("start is not null").select(
        "payment_id", "failed", "start.*"
    )


def build_payment_examples(payment_events: DataFrame) -> DataFrame:
    """Build one example per initiated payment: `payment_id`, `start_time`, `failed` and features as of its start."""
    starts = (
        build_start_feature_transformer()
        .transform(get_payment_starts(payment_events))
        .select(
            "payment_id",
            col("event_time").alias("start_time"),
            "failed",
            "user_id",
            "merchant_id",
            *START_FEATURES,
        )
    )
    history_cols = ("user_starts_1h", "user_failures_7d", "merchant_failures_24h")
    return with_payment_history(starts, payment_events).select(
        *[name for name in starts.columns if name not in ("user_id", "merchant_id")],
        *[log1p(name).alias(name) for name in history_cols],
    )


@job
def payment_failure_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a classifier to predict failure at payment initiation, and score the last week's payments.

    Only payments before the holdout week are used for training. Saves the model and its holdout metrics.
    """
    payment_events = read_events(spark, data_dir, PAYMENT)
    is_holdout = col("start_time") >= get_holdout_start(payment_events)
    examples = materialize(build_payment_examples(payment_events))
    passthrough_cols = ["payment_id", "start_time"]
    feature_cols = [
        name for name in examples.columns if name not in (*passthrough_cols, "failed")
    ]
    warehouse = Warehouse(spark, settings.warehouse)
    model = fit_classifier(examples.filter(~is_holdout), feature_cols, "failed")
    save_model(warehouse, PAYMENT_MODEL, model)
    predictions = score_holdout(
        warehouse,
        PAYMENT_MODEL,
        examples.filter(is_holdout),
        passthrough_cols,
        "failed",
    )
    return predictions.withColumnRenamed("probability", "failure_probability")


def _filter_before_cutoff(events: DataFrame, cutoff: Column) -> DataFrame:
    return events.filter(
        (col("event_time") < cutoff) & (col("ingestion_time") < cutoff)
    )


def build_return_examples(
    activity: DataFrame, orders: DataFrame, cutoff: Column, first_date: Column
) -> DataFrame:
    """Build user features as of the cutoff, labelled by whether the user has activity at or after it.

    Counts are normalised to weekly rates so they are comparable across cutoffs.
    """
    event_date = utc_date("event_time")
    visits = _filter_before_cutoff(activity, cutoff).select(
        "user_id", "session_id", event_date.alias("day")
    )
    activity_stats = (
        visits.distinct()
        .groupBy("user_id")
        .agg(
            *alias_columns(
                sessions=count_distinct("session_id"), active_days=count_distinct("day")
            ),
            datediff(utc_date(cutoff), F.max("day")).alias("recency_days"),
        )
    )
    orders_by_user = _filter_before_cutoff(orders, cutoff).groupBy("user_id")
    returning_users = (
        activity.filter(col("event_time") >= cutoff).select("user_id").distinct()
    )
    history_weeks = greatest(datediff(utc_date(cutoff), first_date), lit(1)) / 7
    return (
        activity_stats.join(
            orders_by_user.agg(count_distinct("order_id").alias("orders")),
            "user_id",
            "left",
        )
        .join(returning_users.withColumn("seen_again", lit(True)), "user_id", "left")
        .select(
            "user_id",
            "sessions",
            "recency_days",
            *alias_columns(
                returned=col("seen_again").isNotNull(),
                session_rate=log1p(col("sessions") / history_weeks),
                active_day_rate=log1p(col("active_days") / history_weeks),
                order_rate=log1p(zero_if_null("orders") / history_weeks),
                absence=col("recency_days") / history_weeks,
            ),
        )
    )


@job
def user_return_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict which users are active in the last week, using features as of the start of that week.

    Training uses a cutoff one week earlier to prevent leakage from holdout events.
    """
    activity = read_events(spark, data_dir, ACTIVITY)
    orders = read_events(spark, data_dir, ORDER)
    cutoff = get_holdout_start(activity)
    train_activity = _filter_before_cutoff(activity, cutoff)
    first_date, _ = get_date_range(train_activity, "ingestion_time")
    train_examples = build_return_examples(
        train_activity, orders, shift_time(cutoff, -HOLDOUT_DAYS * DAY), first_date
    )
    warehouse = Warehouse(spark, settings.warehouse)
    model = fit_classifier(materialize(train_examples), _RETURN_FEATURES, "returned")
    save_model(warehouse, RETURN_MODEL, model)
    holdout_examples = build_return_examples(activity, orders, cutoff, first_date)
    passthrough_cols = ["user_id", "sessions", "recency_days"]
    predictions = score_holdout(
        warehouse, RETURN_MODEL, holdout_examples, passthrough_cols, "returned"
    )
    return predictions.withColumnRenamed("probability", "return_probability")
