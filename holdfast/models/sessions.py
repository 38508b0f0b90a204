"""A classifier that predicts session expiry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import SESSION_TTL, is_heartbeat
from holdfast.functions.times import MICROSECOND, micros_between, timestamp_literal
from holdfast.models.training import (
    fit_classifier,
    build_hinge_features,
    log_size,
    to_feature_columns,
    write_ranking_report,
)
from holdfast.operators.joins import max_subquery
from holdfast.operators.measures import Following, Previous, RunningCount, RunningSum
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs

HEARTBEAT_KEY_COLUMNS = ["holder", "ts", "label"]
# Sum latencies as integers so that the result does not depend on how a holder's rows are partitioned.
LATENCY_SCALE = 1_000_000


def session_lapse_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: str = "2025-03-08 00:00:00",
) -> DataFrame:
    """Train a session expiry classifier on latency and renewal history, and predict `risk` for newer heartbeats.

    Trains on the heartbeats before `score_from` and scores the rest. Writes the `model`, `scores` and
    `report` tables.
    """
    outputs = Outputs(spark, output_dir)
    labelled_df = materialize(
        build_labelled_heartbeats(read_table(spark, data_dir, "heartbeats"))
    )
    feature_cols = [
        column for column in labelled_df.columns if column not in HEARTBEAT_KEY_COLUMNS
    ]
    in_scoring_period = F.col("ts") >= timestamp_literal(score_from)
    model = fit_classifier(
        outputs, labelled_df.where(~in_scoring_period), feature_cols, penalty=1e-3
    )
    predictions_df = model.transform(labelled_df.where(in_scoring_period)).select(
        *HEARTBEAT_KEY_COLUMNS, F.col("prediction").alias("risk")
    )
    scores_df = outputs.publish("scores", predictions_df)
    write_ranking_report(outputs, scores_df)
    return scores_df


def build_labelled_heartbeats(heartbeats_df: DataFrame) -> DataFrame:
    """Build features and a label for every heartbeat whose outcome is known.

    `label` is 1 if no successful call followed within the session TTL. Latency rises before a session expires,
    so the features compare a heartbeat's latency with its holder's history. They never use later rows.
    """
    ts, latency = F.col("ts"), F.col("latency")
    calls_df = (
        heartbeats_df.where("ok")
        .groupBy("holder", "ts")
        .agg(
            F.bool_or(is_heartbeat()).alias("is_beat"), F.max("rtt_ms").alias("rtt_ms")
        )
        .withColumn("latency", F.when(F.isnotnull("rtt_ms"), log_size(F.col("rtt_ms"))))
    )
    history_df = Timeline.of(heartbeats_df, "holder", "ts").scan(
        calls_df,
        next_call=Following(ts),
        last_call=Previous(ts),
        last_latency=Previous(latency),
        past_total=RunningSum(F.floor(latency * LATENCY_SCALE), before=True),
        past_timed=RunningSum(latency.isNotNull().cast("int"), before=True),
        age=RunningCount(),
    )
    mean_latency = F.try_divide("past_total", "past_timed") / LATENCY_SCALE
    gap_to_ttl_ratio = micros_between(F.col("last_call"), ts) / (
        SESSION_TTL // MICROSECOND
    )
    features = {
        **build_hinge_features("latency", latency, (2.5, 3.5)),
        **build_hinge_features("slowdown", latency - mean_latency, (0.5, 1.0, 1.5)),
        **build_hinge_features(
            "last_slowdown", F.col("last_latency") - mean_latency, (0.0, 0.5)
        ),
        "pace": F.least(gap_to_ttl_ratio, F.lit(1.0)),
        "log_age": F.least(F.log("age"), F.lit(5.0)),
    }
    label = (
        F.when(F.col("next_call") <= ts + SESSION_TTL, 0).otherwise(1).alias("label")
    )
    has_known_outcome = F.col("is_beat") & (
        ts + SESSION_TTL < max_subquery(heartbeats_df, "ts")
    )
    return history_df.where(has_known_outcome).select(
        "holder", "ts", label, *to_feature_columns(features)
    )
