"""Shared model utilities: the holdout period, versioned model storage and a calibrated classifier."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, date_sub

from eventweir.functions.times import start_of_date
from eventweir.operators.events import get_date_range
from eventweir.operators.frames import create_small_dataframe, union_all
from eventweir.sources.scratch import materialize_with_metrics
from eventweir.sources.warehouse import Warehouse

HOLDOUT_DAYS = 7
_NUM_HASHED_FEATURES = 4096
_EVALUATION_SCHEMA = """
    cases bigint, positives bigint, mean_probability double, brier_score double,
    area_under_roc double"""


def get_holdout_start(events: DataFrame) -> Column:
    """Return the start timestamp of the last `HOLDOUT_DAYS` days of ingestion."""
    _, last_date = get_date_range(events, "ingestion_time")
    return start_of_date(date_sub(last_date, HOLDOUT_DAYS - 1))


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version and commit it with a completion marker, keeping earlier versions."""
    version = f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}"
    model.save(warehouse.path("models", name, version))
    warehouse.root.publish_text(f"models/{name}/{version}.complete", "")


def list_model_versions(warehouse: Warehouse, name: str) -> list[str]:
    """List the committed versions of a saved model, oldest first."""
    return [
        e.removesuffix(".complete")
        for e in warehouse.root.entries(f"models/{name}")
        if e.endswith(".complete")
    ]


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest committed version of a saved model."""
    versions = list_model_versions(warehouse, name)
    if not versions:
        raise FileNotFoundError(
            f"no model {name} has been saved in {warehouse.root.path}"
        )
    return PipelineModel.load(warehouse.path("models", name, versions[-1]))


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a ridge logistic regression on nullable numeric, boolean and categorical features.

    Two all-null examples, one per class, act as a prior. They allow a model to be fitted even when
    the training set is empty or contains only one class.
    """
    prior = create_small_dataframe(
        examples.sparkSession, [[0.0], [1.0]], "label double"
    )
    labelled = examples.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(union_all([labelled, prior]))


def score_holdout(
    warehouse: Warehouse,
    name: str,
    holdout: DataFrame,
    passthrough_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Return `passthrough_cols`, the label and the saved model's `probability`; also save evaluation metrics."""
    scored = load_model(warehouse, name).transform(holdout)
    error = col("probability") - col(label_col).cast("double")
    scored, metrics = materialize_with_metrics(
        scored.select(
            *passthrough_cols,
            label_col,
            vector_to_array("probability")[1].alias("probability"),
        ),
        positives=count_if(label_col),
        mean_probability=avg("probability"),
        brier_score=avg(error * error),
    )
    roc_auc = None
    if 0 < metrics["positives"] < metrics["count"]:
        labelled = scored.withColumn("label", col(label_col).cast("double"))
        roc_auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability"
        ).evaluate(labelled)
    row = [
        metrics[n] for n in ("count", "positives", "mean_probability", "brier_score")
    ] + [roc_auc]
    evaluation = create_small_dataframe(warehouse.spark, [row], _EVALUATION_SCHEMA)
    warehouse.table("evaluations", name).overwrite(evaluation)
    return scored
