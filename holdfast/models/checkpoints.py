"""Models trained on completed checkpoints to predict checkpoint duration and job failure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.times import micros_between, timestamp_literal
from holdfast.models.training import (
    fit_classifier,
    fit_regressor,
    build_hinge_features,
    log_size,
    to_feature_columns,
    write_ranking_report,
)
from holdfast.operators.measures import Previous
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs

# Knots of the piecewise-linear duration curve in log bytes, from 1 B to about 65 MB.
SIZE_KNOTS = (0, 10, 12, 14, 16, 18)
# Predicted log durations are clipped to between one microsecond and one year.
LOG_DURATION_RANGE = (0.0, 31.1)


def checkpoint_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: str = "2025-03-08 00:00:00",
) -> DataFrame:
    """Predict checkpoint duration from state size and layout to help identify slow checkpoints.

    Subtasks write in parallel, so the largest determines the duration. Total size is the fallback when subtask
    sizes are missing. Trains on checkpoints triggered before `score_from` and scores the rest. Writes the
    `model`, the `scores` and a `report` comparing the model's error with a constant baseline.
    """
    outputs = Outputs(spark, output_dir)
    checkpoints = _extract_checkpoint_metrics(
        read_table(spark, data_dir, "completed_checkpoints")
    ).where("actual_us > 0")
    sizes_missing = F.col("heaviest") == 0
    features = {
        **build_hinge_features("heaviest", F.col("heaviest"), SIZE_KNOTS),
        **build_hinge_features(
            "stand_in", F.when(sizes_missing, F.col("size")).otherwise(0), SIZE_KNOTS
        ),
        "sizes_missing": sizes_missing,
        "nothing_known": sizes_missing & (F.col("size") == 0),
        "parallelism": log_size(F.col("subtasks")),
        "is_full": F.col("is_full"),
    }
    is_new = (F.col("triggered_at") >= timestamp_literal(score_from)).alias("is_new")
    label = F.log("actual_us").alias("label")
    checkpoints = materialize(
        checkpoints.select(
            "seq", "job_id", "actual_us", is_new, label, *to_feature_columns(features)
        )
    )

    train_df = checkpoints.where("NOT is_new")
    model = fit_regressor(outputs, train_df, list(features), penalty=1e-3)
    lower_bound, upper_bound = map(F.lit, LOG_DURATION_RANGE)
    predicted_us = F.exp(
        F.least(F.greatest("prediction", lower_bound), upper_bound)
    ).alias("predicted_us")
    predictions = model.transform(checkpoints.where("is_new"))
    scores = outputs.publish(
        "scores", predictions.select("seq", "job_id", "actual_us", predicted_us)
    )

    def mean_abs_log_error(log_prediction: Column) -> Column:
        return F.avg(F.abs(log_prediction - F.log("actual_us")))

    report = scores.withColumn("typical", train_df.select(F.avg("label")).scalar()).agg(
        F.count("*").alias("scored"),
        mean_abs_log_error(F.log("predicted_us")).alias("model_error"),
        mean_abs_log_error(F.col("typical")).alias("baseline_error"),
    )
    outputs.publish("report", report)
    return scores


def job_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: str = "2025-03-06 00:00:00",
) -> DataFrame:
    """Train a classifier on the checkpoint histories of terminated jobs and predict the failure `risk` of newer jobs.

    Failing jobs skip checkpoint ids and checkpoint slowly for their state size. Trains on failed and finished
    jobs submitted before `score_from` and scores all later jobs. Writes the `model`, the `scores` and a `report`.
    """
    outputs = Outputs(spark, output_dir)
    completed = read_table(spark, data_dir, "completed_checkpoints")
    timeline = Timeline.of(completed, "job_id", ["checkpoint_id", "seq"])
    checkpoints = timeline.scan(
        _extract_checkpoint_metrics(completed), lower_id=Previous("checkpoint_id")
    )
    n_gaps = F.count_if(F.col("lower_id") + 1 < F.col("checkpoint_id"))
    n_checkpoints = F.count("*")
    size = F.when(F.col("heaviest") > 0, F.col("heaviest")).otherwise(F.col("size"))
    has_metrics = (F.col("actual_us") > 0) & (size > 0)
    metrics = {
        "duration": log_size(F.col("actual_us")),
        **build_hinge_features("size", size, SIZE_KNOTS[1:-1]),
    }
    features = {
        # Smooth with a prior of one id gap per eight checkpoints, so short histories carry little weight.
        "skip_rate": F.log((n_gaps + 0.5) / (n_checkpoints + 3)),
        "history": F.log(n_checkpoints),
        "unmeasured": ~F.bool_or(has_metrics),
        **{
            name: F.coalesce(F.avg(F.when(has_metrics, value)), F.lit(0))
            for name, value in metrics.items()
        },
    }
    status = F.col("last_status")
    jobs = read_table(spark, data_dir, "job_catalog").select(
        "job_id",
        F.when(status == "FAILED", 1).when(status == "FINISHED", 0).alias("label"),
        (F.col("submitted_at") >= timestamp_literal(score_from)).alias("is_new"),
    )
    jobs = materialize(
        jobs.join(
            checkpoints.groupBy("job_id").agg(*to_feature_columns(features)), "job_id"
        )
    )

    model = fit_classifier(
        outputs,
        jobs.where("NOT is_new AND label IS NOT NULL"),
        list(features),
        penalty=0.02,
    )
    risks = model.transform(jobs.where("is_new")).select(
        "job_id", "label", F.col("prediction").alias("risk")
    )
    scores = outputs.publish("scores", risks)
    write_ranking_report(outputs, scores)
    return scores


def _extract_checkpoint_metrics(completed: DataFrame) -> DataFrame:
    """Return deduplicated checkpoints with durations and log sizes. Arrays are reduced to scalars before shuffling."""
    subtask_bytes = F.flatten(F.array_compact("operator_states.subtask_bytes"))
    return completed.select(
        "seq",
        "job_id",
        "checkpoint_id",
        "triggered_at",
        micros_between(F.col("triggered_at"), F.col("ts")).alias("actual_us"),
        log_size(F.col("state_bytes")).alias("size"),
        log_size(F.array_max(subtask_bytes)).alias("heaviest"),
        F.array_size(subtask_bytes).alias("subtasks"),
        F.isnull("base_id").alias("is_full"),
    ).distinct()
