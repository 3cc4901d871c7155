"""Test models against holdout metrics or brute-force references, and check for leakage from the holdout week."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from eventweir.domains import ACTIVITY, ORDER, PAYMENT, TELEMETRY
from eventweir.plans.learning.device_outliers import (
    summarise_device_metrics,
    device_outlier_model,
    score_devices,
)
from eventweir.plans.learning.predictions import (
    payment_failure_model,
    user_return_model,
)
from eventweir.plans.learning.recommendations import SMOOTHING, product_recommendations
from eventweir.plans.learning.segments import FEATURES, user_segments
from eventweir.sources.archives import read_events
from eventweir.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    read_distinct_events,
    read_rows,
    collect_rows,
    query_duckdb,
)

HELD_OUT_PAYMENTS = """
SELECT payment_id, min(event_time) FILTER (payment_status = 'initiated') AS start_time,
       bool_or(payment_status = 'failed') AS failed
FROM payment_events GROUP BY payment_id
HAVING start_time >= (SELECT max(ingestion_time)::DATE - 6 FROM payment_events)
"""
USERS_AT_CUTOFF = """
WITH events AS (
    SELECT *, (max(ingestion_time) OVER ())::DATE - 6 AS cutoff,
           greatest(event_time, ingestion_time) < cutoff AS known
    FROM activity_events)
SELECT user_id, count(DISTINCT session_id) FILTER (known) AS sessions,
       min(cutoff - event_time::DATE) FILTER (known) AS recency_days, bool_or(event_time >= cutoff) AS returned
FROM events GROUP BY user_id HAVING bool_or(known)
"""
SHOPPING_PROFILES = """
WITH latest AS (
    FROM order_events QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time DESC, ingestion_time DESC, event_id DESC) = 1)
SELECT user_id, (SELECT count(*) FROM latest WHERE user_id = a.user_id) AS orders,
       (SELECT coalesce(sum(net_amount), 0) FROM latest WHERE user_id = a.user_id AND order_currency = 'BRL')
           AS spend_brl,
       (max(max(event_time)) OVER ())::DATE - max(event_time)::DATE AS recency_days,
       count(DISTINCT session_id) AS sessions
FROM activity_events AS a GROUP BY user_id
"""


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()[labels]
    positives = labels.sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def read_evaluation(spark, settings, name):
    return collect_rows(
        Warehouse(spark, settings.warehouse).table("evaluations", name).read()
    )


def get_held_out_start(events):
    max_ingestion_time = max(event["ingestion_time"] for event in events)
    return max_ingestion_time.replace(
        hour=0, minute=0, second=0, microsecond=0
    ) - datetime.timedelta(6)


@pytest.mark.parametrize(("tables", "least_area"), [("small", 0.7), ("medium", 0.8)])
def test_payment_failure_model_meets_auc_threshold(
    spark, request, settings, tables, least_area
):
    data_dir = request.getfixturevalue(tables)
    result_df = payment_failure_model(spark, data_dir, settings)
    assert_same_rows(
        collect_rows(result_df.drop("failure_probability")),
        query_duckdb(data_dir, HELD_OUT_PAYMENTS),
    )
    predictions = result_df.toPandas()
    auc = area_under_roc(predictions.failure_probability, predictions.failed)
    assert auc >= least_area
    assert (
        abs(predictions.failure_probability.mean() - predictions.failed.mean()) <= 0.07
    )
    assert read_evaluation(spark, settings, "payment_failure")[0][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize(("tables", "least_area"), [("small", 0.65), ("medium", 0.72)])
def test_user_return_model_meets_auc_threshold(
    spark, request, settings, tables, least_area
):
    data_dir = request.getfixturevalue(tables)
    result_df = user_return_model(spark, data_dir, settings)
    assert_same_rows(
        collect_rows(result_df.drop("return_probability")),
        query_duckdb(data_dir, USERS_AT_CUTOFF),
    )
    predictions = result_df.toPandas()
    assert (
        area_under_roc(predictions.return_probability, predictions.returned)
        >= least_area
    )
    assert read_evaluation(spark, settings, "user_return")[0]["cases"] == len(
        predictions
    )


def test_holdout_data_does_not_leak_into_return_probabilities(spark, tiny, data):
    events = read_rows(tiny, ACTIVITY.archive)
    cutoff = get_held_out_start(events)
    for event in events:
        if max(event["event_time"], event["ingestion_time"]) >= cutoff:
            event["user_id"] = "stranger"
    data.add(ACTIVITY.archive, events).add(
        ORDER.archive, read_rows(tiny, ORDER.archive)
    )
    before, after = (
        collect_rows(user_return_model(spark, path).drop("returned"))
        for path in (tiny, data.path)
    )
    assert_same_rows(after, before)


def test_scores_payments_without_training_data(spark, tiny, data):
    initiated_event = next(
        row
        for row in read_rows(tiny, PAYMENT.archive)
        if row["payment_status"] == "initiated"
    )
    data.add(
        PAYMENT.archive,
        [{**initiated_event, "event_properties": None, "payment_provider": None}],
    )
    (prediction,) = payment_failure_model(spark, data.path).collect()
    assert prediction.failure_probability == pytest.approx(0.5)


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = user_segments(spark, data_dir)
    assert_same_rows(
        collect_rows(result_df.drop("segment")),
        query_duckdb(data_dir, SHOPPING_PROFILES),
    )
    users = result_df.toPandas()
    features = np.log1p(users[list(FEATURES)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.9
    assert (
        squared_distances[users.index, users.segment].sum()
        <= (features**2).to_numpy().sum() / 2
    )


def test_assigns_segment_to_single_user(spark, tiny, data):
    data.add(ACTIVITY.archive, read_rows(tiny, ACTIVITY.archive)[:1])
    assert [row[1:] for row in user_segments(spark, data.path).collect()] == [
        (0, 0, 0, 1, 0)
    ]


def test_device_distances_match_reference_for_fitted_and_saved_model(
    spark, small, data, settings
):
    readings = read_distinct_events(small, TELEMETRY.archive)
    for reading in readings:
        if reading["metric_name"] == "crash_count":
            reading["metric_value"] = 0.1
        if reading["metric_name"] == "temperature_c":
            reading["metric_value"] += 1e6
    data.add(TELEMETRY.archive, readings + readings[:50])
    readings_pdf = pd.DataFrame(readings)
    by_metric = readings_pdf.groupby("metric_name").metric_value
    readings_pdf["z"] = by_metric.transform(
        lambda v: (v - v.mean()) / v.std(ddof=0) if v.nunique() > 1 else 0
    )
    profiles = readings_pdf.pivot_table("z", "device_id", "metric_name", fill_value=0)
    deviations = profiles - profiles.mean()
    covariance = profiles.cov(ddof=0) + 0.01 * np.eye(profiles.shape[1])
    expected = np.sqrt(
        (deviations * np.linalg.solve(covariance, deviations.T).T).sum(axis=1)
    )

    result_pdf = (
        device_outlier_model(spark, data.path, settings)
        .toPandas()
        .set_index("device_id")
        .sort_index()
    )
    np.testing.assert_allclose(result_pdf.distance, expected, rtol=1e-8)
    assert list(result_pdf.is_outlier) == list(expected > 5)
    assert list(result_pdf.readings) == list(readings_pdf.groupby("device_id").size())
    assert list(result_pdf.metrics) == list(
        readings_pdf.groupby("device_id").metric_name.nunique()
    )

    model = (
        Warehouse(spark, settings.warehouse).table("models", "device_outliers").read()
    )
    device_df = read_events(spark, data.path, TELEMETRY).where(
        f"device_id = '{expected.idxmax()}'"
    )
    assert score_devices(
        summarise_device_metrics(device_df), model
    ).first().distance == pytest.approx(expected.max())


def split_purchases(data_dir):
    events = read_rows(data_dir, ORDER.archive)
    cutoff = get_held_out_start(events)
    training = defaultdict(set)
    held_out = defaultdict(set)
    categories = defaultdict(set)
    for event in events:
        for item in event["items"] or [] if event["order_status"] == "created" else []:
            (training if event["event_time"] < cutoff else held_out)[
                event["user_id"]
            ].add(item["sku"])
            if event["event_time"] < cutoff:
                categories[item["sku"]] |= {item["category"]} - {None}
    return (
        training,
        held_out,
        {sku: min(names, default=None) for sku, names in categories.items()},
    )


def group_recommendations_by_user(recommendations_df):
    recs_by_user = defaultdict(list)
    for row in sorted(recommendations_df.collect()):
        recs_by_user[row.user_id].append(row)
    return recs_by_user


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_recommendations_match_brute_force_top_k(spark, request, as_if_large, tables):
    data_dir = request.getfixturevalue(tables)
    training, _, category = split_purchases(data_dir)
    buyers = Counter(sku for owned in training.values() for sku in owned)
    category_buyers = Counter(category[sku] for sku in buyers.elements())
    recs_by_user = group_recommendations_by_user(
        product_recommendations(spark, data_dir)
    )
    assert recs_by_user.keys() <= training.keys()
    for user, owned in training.items():
        affinity = Counter(category[sku] for sku in owned)
        weight = {
            name: affinity[name] / total + SMOOTHING / buyers.total()
            for name, total in category_buyers.items()
        }
        scores = {
            sku: buyers[sku] * weight[category[sku]] / (len(owned) + SMOOTHING)
            for sku in buyers.keys() - owned
        }
        user_recs = recs_by_user[user]
        assert [row.score for row in user_recs] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert [row.score for row in user_recs] == pytest.approx(
            [scores[row.sku] for row in user_recs]
        )
        assert user_recs == sorted(user_recs, key=lambda row: (-row.score, row.sku))
        assert [row.recommendation_rank for row in user_recs] == list(
            range(1, len({r.sku for r in user_recs}) + 1)
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium, settings):
    training, held_out, _ = split_purchases(medium)
    buyers = Counter(sku for owned in training.values() for sku in owned)
    popular_skus = sorted(buyers, key=lambda sku: (-buyers[sku], sku))
    recs_by_user = group_recommendations_by_user(
        product_recommendations(spark, medium, settings)
    )
    hits, testable_users = Counter(), 0
    for user, owned in training.items():
        relevant_skus = (held_out[user] & buyers.keys()) - owned
        testable_users += bool(relevant_skus)
        hits["taste"] += bool(relevant_skus & {row.sku for row in recs_by_user[user]})
        hits["popularity"] += bool(
            relevant_skus & set([sku for sku in popular_skus if sku not in owned][:10])
        )
    assert testable_users >= 300 and hits["taste"] > hits["popularity"]
    stored = {
        r["method"]: (r["hits"], r["testable_users"])
        for r in read_evaluation(spark, settings, "recommendations")
    }
    assert stored == {method: (count, testable_users) for method, count in hits.items()}
