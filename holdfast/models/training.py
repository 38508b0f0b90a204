"""Shared helpers for building features and for fitting, saving, loading and evaluating models."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.tables import Outputs


def log_size(size: Column) -> Column:
    """Return `log(1 + size)`, or 0 if `size` is null or negative."""
    return F.log1p(F.greatest(size, F.lit(0)))


def build_hinge_features(
    name: str, value: Column, knots: Sequence[float]
) -> dict[str, Column]:
    """Build one hinge feature per knot, so that a linear model can fit a piecewise linear function of `value`."""
    return {
        f"{name}_{index}": F.greatest(value - knot, F.lit(0.0))
        for index, knot in enumerate(knots)
    }


def fit_classifier(
    outputs: Outputs, train_df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> PipelineModel:
    """Fit and save a logistic model that predicts P(`label` = 1). Uses a constant model unless both labels occur."""
    if not _has_both_labels(train_df):
        return _save_and_reload(outputs, _build_constant_model(0.5))
    return _save_and_reload(
        outputs, _fit_pipeline(train_df, feature_cols, "binomial", penalty)
    )


def fit_regressor(
    outputs: Outputs, train_df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> PipelineModel:
    """Fit and save a least-squares model that predicts `label`. Uses a constant model if the labels do not vary."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    return _save_and_reload(
        outputs,
        (
            _build_constant_model(min_label or 0.0)
            if min_label == max_label
            else _fit_pipeline(train_df, feature_cols, "gaussian", penalty)
        ),
    )


def load_model(outputs: Outputs) -> PipelineModel:
    """Load the most recently fitted model from `outputs`."""
    return PipelineModel.load(outputs.table("model").read().first()["location"])


def write_ranking_report(outputs: Outputs, scores_df: DataFrame) -> None:
    """Write row counts and the ROC AUC and Brier score of `risk` to `report`. AUC is null unless both labels occur."""
    labelled_df = scores_df.where("label IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="label", metricName="areaUnderROC"
    )
    auc = evaluator.evaluate(labelled_df) if _has_both_labels(labelled_df) else None
    report_df = scores_df.agg(
        F.count("*").alias("scored"),
        F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg(F.pow(F.col("risk") - F.col("label"), 2)).alias("brier_score"),
    )
    outputs.publish("report", report_df)


def to_feature_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast each feature to double and alias it with its name."""
    return [value.cast("double").alias(name) for name, value in features.items()]


def _has_both_labels(df: DataFrame) -> bool:
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    return min_label != max_label


def _fit_pipeline(
    train_df: DataFrame, feature_cols: Sequence[str], family: str, penalty: float
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-3)
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def _build_constant_model(value: float) -> PipelineModel:
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, CAST({value!r} AS DOUBLE) AS prediction FROM __THIS__"
            )
        ]
    )


def _save_and_reload(outputs: Outputs, model: PipelineModel) -> PipelineModel:
    """Save the model to a new directory, record its path in the `model` table, and reload it as a later job would."""
    location = outputs.path(f"models/{uuid.uuid4().hex}")
    model.save(location)
    outputs.publish(
        "model",
        outputs.spark.range(1, numPartitions=1).select(
            F.lit(location).alias("location")
        ),
    )
    return load_model(outputs)
