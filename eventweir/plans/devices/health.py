"""App performance and stability reports per session, release and metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    percentile_approx,
    when,
)

from eventweir.domains import ACTIVITY, TELEMETRY
from eventweir.functions.business import has_action_type, has_metric_name
from eventweir.functions.columns import (
    is_non_empty,
    alias_columns,
    zero_if_null,
    safe_divide,
)
from eventweir.functions.json_values import boolean_member, with_properties
from eventweir.jobs import job
from eventweir.operators.events import deduplicate_events
from eventweir.sources.archives import read_events

RELEASE_KEYS = ("platform", "app_version")
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of the approximate percentiles is 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


@job
def session_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session's latency, crashes and threshold breaches with its purchase outcome.

    Negative values indicate failed readings and are excluded from the latency and crash metrics.
    """
    actions = deduplicate_events(
        read_events(spark, data_dir, ACTIVITY).filter(is_non_empty("session_id")),
        "session_id",
        has_action_type("purchase_complete").alias("purchased"),
    )
    readings = deduplicate_events(
        read_events(spark, data_dir, TELEMETRY).filter(is_non_empty("session_id")),
        "session_id",
        "device_id",
        "metric_name",
        "metric_value",
        "threshold_breached",
    )

    def get_valid_value(metric: str) -> Column:
        return when(
            has_metric_name(metric) & (col("metric_value") >= 0), col("metric_value")
        )

    outcomes = actions.groupBy("session_id").agg(
        *alias_columns(actions=count("*"), purchased=F.max("purchased"))
    )
    session_metrics = readings.groupBy("session_id").agg(
        *alias_columns(
            readings=count("*"),
            devices=count_distinct("device_id"),
            breaches=count_if("threshold_breached"),
            mean_latency_ms=avg(get_valid_value("network_latency_ms")),
            crashes=zero_if_null(F.sum(get_valid_value("crash_count"))),
        )
    )
    return outcomes.join(session_metrics, "session_id")


@job
def app_release_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app release with the previous one by crash-free device share and launch time.

    Releases are ordered per platform by when they were first seen. A regression shows up as a
    negative `crash_free_change`.
    """
    readings = read_events(spark, data_dir, TELEMETRY)
    is_crash = has_metric_name("crash_count") & (col("metric_value") > 0)
    devices = readings.groupBy(*RELEASE_KEYS, "device_id").agg(
        *alias_columns(first_seen=F.min("event_time"), crashed=F.max(is_crash))
    )
    releases = devices.groupBy(*RELEASE_KEYS).agg(
        *alias_columns(
            first_seen=F.min("first_seen"),
            devices=count("*"),
            crashed_devices=count_if("crashed"),
            crash_free_share=1 - safe_divide(count_if("crashed"), count("*")),
        )
    )
    # Duplicates only affect the means, so only launch events are deduplicated.
    launches = deduplicate_events(
        with_properties(
            readings.filter(
                has_metric_name("app_launch_time_ms") & (col("metric_value") >= 0)
            )
        ),
        *RELEASE_KEYS,
        "metric_value",
        boolean_member("cold_start").alias("is_cold"),
    )
    launch_times = launches.groupBy(*RELEASE_KEYS).agg(
        avg("metric_value").alias("mean_launch_ms"),
        avg(when(col("is_cold"), col("metric_value"))).alias("mean_cold_launch_ms"),
    )
    release_window = Window.partitionBy("platform").orderBy("first_seen", "app_version")
    return releases.join(launch_times, list(RELEASE_KEYS), "left").withColumns(
        {
            "previous_version": lag("app_version").over(release_window),
            "crash_free_change": col("crash_free_share")
            - lag("crash_free_share").over(release_window),
        }
    )


@job
def telemetry_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of every metric per release using mergeable sketches."""
    keys = ["metric_name", *RELEASE_KEYS]
    readings = deduplicate_events(
        read_events(spark, data_dir, TELEMETRY), *keys, "metric_value"
    )
    estimates = percentile_approx(
        "metric_value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return readings.groupBy(*keys).agg(
        *alias_columns(readings=count("*"), min_value=F.min("metric_value")),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        F.max("metric_value").alias("max_value"),
    )
