"""Streaming failure risk scoring for new payments, based on their first event."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventweir.domains import PAYMENT
from eventweir.functions.business import has_payment_status
from eventweir.functions.columns import alias_columns
from eventweir.jobs import job
from eventweir.operators.skew import filter_by_keys
from eventweir.plans.learning.models import (
    fit_classifier,
    load_model,
    list_model_versions,
    save_model,
)
from eventweir.plans.learning.predictions import (
    START_FEATURES,
    get_payment_starts,
    build_start_feature_transformer,
)
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.archives import read_events
from eventweir.sources.scratch import materialize
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.following import refresh_derived_table
from eventweir.streaming.silver import silver_tables, stream_into

START_RISK_MODEL = "payment_start_risk"


@job
def payment_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    retrain: bool = False,
) -> DataFrame:
    """Stream the payment topic into silver and score every `initiated` event with a saved model.

    A model is trained on the payment archive if none exists or `retrain` is set. Features come
    only from the event itself, so scores do not depend on batching or restarts. Scores are stored
    with the model version. Only scores for payments absent from the archive are returned, since
    archived payments may have been in the training data.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    history = read_events(spark, data_dir, PAYMENT)
    if retrain or not list_model_versions(warehouse, START_RISK_MODEL):
        transformer = build_start_feature_transformer()
        training_df = materialize(
            transformer.transform(get_payment_starts(history)).select(
                *START_FEATURES, "failed"
            )
        )
        classifier = fit_classifier(training_df, START_FEATURES, "failed")
        save_model(
            warehouse,
            START_RISK_MODEL,
            PipelineModel([transformer, *classifier.stages]),
        )
    model = load_model(warehouse, START_RISK_MODEL)
    version = list_model_versions(warehouse, START_RISK_MODEL)[-1]
    (silver,) = silver_tables(warehouse, data_dir, settings, [PAYMENT])
    scores_table = warehouse.table("gold", "gold_payment_scores", "event_date")

    def score_events(events: DataFrame) -> DataFrame:
        predictions = model.transform(events.filter(has_payment_status("initiated")))
        score_columns = alias_columns(
            failure_probability=vector_to_array("probability")[1],
            model_version=lit(version),
        )
        return predictions.select(
            "event_id", "payment_id", "event_time", *score_columns, "event_date"
        )

    def refresh_scores() -> None:
        refresh_derived_table(silver.table, scores_table, score_events, score_events)

    stream_into([silver], warehouse, data_dir, settings, refresh_scores)
    # Refresh even if no batch arrived: another job may have written to silver.
    refresh_scores()
    scores_df = scores_table.read().drop("model_version", "event_date")
    archived_ids = filter_by_keys(
        history.select("payment_id"), scores_df, ["payment_id"], scores_df.count()
    )
    return scores_df.join(archived_ids.distinct(), "payment_id", "left_anti").select(
        *scores_df.columns
    )
