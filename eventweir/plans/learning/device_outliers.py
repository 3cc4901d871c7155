"""Multivariate outlier detection on device metrics.

The model is a table with one row per metric, holding its standardisation parameters, its mean
across devices and its row of the inverse covariance matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    element_at,
    greatest,
    lit,
    posexplode,
    sqrt,
    transform,
    var_pop,
    when,
    zip_with,
)

from eventweir.domains import TELEMETRY
from eventweir.functions.columns import nested_literal, alias_columns
from eventweir.jobs import job
from eventweir.operators.events import deduplicate_events
from eventweir.operators.frames import create_small_dataframe
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize
from eventweir.sources.warehouse import Warehouse

RIDGE_PENALTY = 0.01
MAX_METRICS = 500

_MODEL_SCHEMA = """
    metric_name string, mean double, scale double, centre double, precision array<double>"""


def summarise_device_metrics(raw_events: DataFrame) -> DataFrame:
    """Compute the summary statistics per device and metric needed for fitting and scoring."""
    value_col = "metric_value"
    readings = deduplicate_events(raw_events, "device_id", "metric_name", value_col)
    return readings.groupBy("device_id", "metric_name").agg(
        *alias_columns(
            readings=count("*"), device_mean=avg(value_col), variance=var_pop(value_col)
        ),
        *alias_columns(least=F.min(value_col), greatest=F.max(value_col)),
    )


def _collect_metric_rows(df: DataFrame, max_metrics: int) -> list[Row]:
    metrics = df.take(max_metrics + 1)
    if len(metrics) > max_metrics:
        raise ValueError(f"there are more than max_metrics = {max_metrics} metrics")
    return sorted(metrics, key=lambda metric: metric.metric_name)


def _compute_scaling_params(summaries: DataFrame, max_metrics: int) -> list[Row]:
    """Return the `mean` and `scale` that standardise each metric; constant metrics get a scale of 0."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("readings")) / F.sum("readings")

    by_metric = summaries.groupBy("metric_name")
    means = dict(
        _collect_metric_rows(
            by_metric.agg(weighted_mean(col("device_mean"))), max_metrics
        )
    )
    mean = element_at(nested_literal(means, "map<string, double>"), col("metric_name"))
    variance = weighted_mean(col("variance") + (col("device_mean") - mean) ** 2)
    has_variance = (F.min("least") < F.max("greatest")) & (variance > 0)
    scale = when(has_variance, 1 / sqrt(variance)).otherwise(0.0)
    return _collect_metric_rows(
        by_metric.agg(*alias_columns(mean=mean, scale=scale)), max_metrics
    )


def _build_feature_vectors(summaries: DataFrame, metrics: Sequence[Row]) -> DataFrame:
    """Build each device's vector of standardised means, imputing 0 for missing metrics."""

    def build_feature(metric: Row) -> Column:
        device_mean = F.max(
            when(col("metric_name") == metric.metric_name, col("device_mean"))
        )
        return coalesce((device_mean - metric.mean) * metric.scale, lit(0.0))

    return summaries.groupBy("device_id").agg(
        *alias_columns(readings=F.sum("readings"), metrics=count("*")),
        array(*map(build_feature, metrics)).cast("array<double>").alias("profile"),
    )


def fit_outlier_model(
    summaries: DataFrame, max_metrics: int = MAX_METRICS
) -> DataFrame:
    """Fit and return the model table. Only metric statistics and covariances are collected to the driver."""
    metrics = _compute_scaling_params(summaries, max_metrics)
    rows = []
    if metrics:
        features = _build_feature_vectors(summaries, metrics).select(
            "profile", posexplode("profile")
        )
        covariances = [
            covar_pop("col", col("profile")[index]) for index in range(len(metrics))
        ]
        moments = sorted(
            features.groupBy("pos").agg(avg("col"), array(*covariances)).collect()
        )
        _, centres, covariance = zip(*moments)
        precision = np.linalg.inv(
            np.array(covariance) + RIDGE_PENALTY * np.eye(len(metrics))
        )
        rows = [
            (*metric, c, p)
            for metric, c, p in zip(metrics, centres, precision.tolist())
        ]
    return create_small_dataframe(summaries.sparkSession, rows, _MODEL_SCHEMA)


def score_devices(
    summaries: DataFrame, model: DataFrame, max_metrics: int = MAX_METRICS
) -> DataFrame:
    """Compute each device's Mahalanobis `distance`. The model may have been fitted on other devices."""
    metrics = _collect_metric_rows(model, max_metrics)

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    centres = nested_literal([metric.centre for metric in metrics], "array<double>")
    precision = nested_literal(
        [metric.precision for metric in metrics], "array<array<double>>"
    )
    offset = col("offset")
    squared_distance = dot(offset, transform(precision, lambda row: dot(row, offset)))
    return (
        _build_feature_vectors(summaries, metrics)
        .withColumn(
            "offset", zip_with("profile", centres, lambda value, centre: value - centre)
        )
        .select(
            "device_id",
            "readings",
            "metrics",
            sqrt(greatest(squared_distance, lit(0.0))).alias("distance"),
        )
    )


@job
def device_outlier_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    threshold: float = 5.0,
    max_metrics: int = MAX_METRICS,
) -> DataFrame:
    """Fit and save the outlier model, then score each device and flag distances above `threshold`.

    The model is a metrics-by-metrics matrix embedded in the query plan. Exceeding `max_metrics`
    raises an error; metrics are never silently dropped.
    """
    summaries = materialize(
        summarise_device_metrics(read_events(spark, data_dir, TELEMETRY))
    )
    model_table = Warehouse(spark, settings.warehouse).table(
        "models", "device_outliers"
    )
    model_table.overwrite(fit_outlier_model(summaries, max_metrics))
    scored = score_devices(summaries, model_table.read(), max_metrics)
    return scored.withColumn("is_outlier", col("distance") > threshold)
