"""A/B test exposure and conversion analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    sqrt,
    when,
)

from eventweir.domains import ACTIVITY
from eventweir.functions.business import has_action_type
from eventweir.functions.columns import alias_columns, safe_divide
from eventweir.jobs import job
from eventweir.operators.events import deduplicate_events
from eventweir.sources.archives import read_events


def _explode_assignments(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event and distinct assignment, with `experiment_id` and `variant`."""
    return events.select(*columns, inline(array_distinct("experiment_assignments")))


@job
def experiment_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposures per user and variant, flagging users who saw multiple variants of an experiment."""
    columns = ["user_id", "session_id", "event_time"]
    assigned_events = read_events(spark, data_dir, ACTIVITY).filter(
        "size(experiment_assignments) > 0"
    )
    events = deduplicate_events(assigned_events, *columns, "experiment_assignments")
    exposures = _explode_assignments(events, *columns).groupBy(
        "experiment_id", "variant", "user_id"
    )
    variant_count = count("*").over(Window.partitionBy("experiment_id", "user_id"))
    return exposures.agg(
        *alias_columns(event_count=count("*"), sessions=count_distinct("session_id")),
        *alias_columns(
            first_exposed=F.min("event_time"), last_exposed=F.max("event_time")
        ),
    ).withColumn("conflicted", variant_count > 1)


@job
def experiment_conversion(
    spark: SparkSession, data_dir: str, *, control: str = "A"
) -> DataFrame:
    """Compare each variant's purchase conversion rate with the control's using a pooled z-test.

    A user converts by purchasing at or after their first exposure. Users exposed to multiple variants
    of an experiment are excluded from that experiment.
    """
    events = read_events(spark, data_dir, ACTIVITY)
    exposures = (
        _explode_assignments(events, "user_id", "event_time")
        .groupBy("user_id", "experiment_id", "variant")
        .agg(F.min("event_time").alias("first_exposed"))
        .withColumn(
            "variants", count("*").over(Window.partitionBy("user_id", "experiment_id"))
        )
    )
    purchases = events.filter(has_action_type("purchase_complete")).groupBy("user_id")
    converted_count = count_if(col("last_purchase") >= col("first_exposed"))
    variant_stats = (
        exposures.filter("variants = 1")
        .join(
            purchases.agg(F.max("event_time").alias("last_purchase")), "user_id", "left"
        )
        .groupBy("experiment_id", "variant")
        .agg(*alias_columns(users=count("*"), converted=converted_count))
    )

    def get_control_metric(name: str) -> Column:
        """Return the control group's metric on treatment rows, and null on the control row."""
        is_control = col("variant") == control
        metric = F.max(when(is_control, col(name))).over(
            Window.partitionBy("experiment_id")
        )
        return when(~is_control, metric)

    users = col("users")
    control_users = get_control_metric("users")
    rate = safe_divide("converted", users)
    rate_difference = rate - safe_divide(get_control_metric("converted"), control_users)
    pooled_rate = safe_divide(
        col("converted") + get_control_metric("converted"), users + control_users
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / users + 1 / control_users)
    )
    z_score = safe_divide(rate_difference, standard_error)
    return variant_stats.select(
        "*",
        *alias_columns(
            conversion_rate=rate, rate_difference=rate_difference, z_score=z_score
        ),
    )
