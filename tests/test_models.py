"""Tests for model accuracy on held-out rows, target leakage and robustness to messy input."""

import math

import pytest

from holdfast.models import (
    checkpoint_duration_model,
    job_failure_model,
    session_lapse_model,
)
from holdfast.models.sessions import build_labelled_heartbeats
from holdfast.sources.inputs import read_table
from tests.comparison import rows, run_sql
from tests.fleet import generate_messy_fleet, write_tables

MODELS = [checkpoint_duration_model, job_failure_model, session_lapse_model]


def area_under_roc(scores):
    """Return the ROC AUC: the probability that a positive outranks a negative. Ties count against the model."""
    ranked = sorted((risk, -label) for label, risk in scores if label is not None)
    negatives = concordant_pairs = 0
    for _, positive in ranked:
        concordant_pairs += negatives if positive else 0
        negatives += not positive
    return concordant_pairs / (negatives * (len(ranked) - negatives))


@pytest.mark.parametrize(
    ("model", "at_least"), [(job_failure_model, 0.8), (session_lapse_model, 0.8)]
)
def test_risk_models_meet_auc_threshold_on_held_out_rows(
    spark, sample_dir, out, model, at_least
):
    auc = area_under_roc(
        rows(model(spark, sample_dir(0.1), out.location), "label", "risk")
    )
    assert auc >= at_least
    assert out.table("report").read().first().area_under_roc == pytest.approx(
        auc, abs=0.02
    )


def test_duration_model_outperforms_constant_baseline(spark, sample_dir, out):
    scores = rows(
        checkpoint_duration_model(spark, sample_dir(0.01), out.location),
        "actual_us",
        "predicted_us",
    )
    error = sum(
        abs(math.log(predicted / actual)) for actual, predicted in scores
    ) / len(scores)
    report = out.table("report").read().first()
    assert report.model_error == pytest.approx(error)
    assert error < 0.5 * report.baseline_error


def test_scored_job_statuses_do_not_leak_into_risk_scores(spark, sample_dir, tmp_path):
    data_dir = sample_dir(0.01)
    relabel_sql = """
        SELECT * REPLACE (if(submitted_at >= TIMESTAMP '2025-03-06', 'FAILED', last_status) AS last_status)
        FROM job_catalog
    """
    relabelled_dir = write_tables(
        tmp_path,
        job_catalog=run_sql(relabel_sql, data_dir).to_pylist(),
        completed_checkpoints=run_sql(
            "FROM completed_checkpoints", data_dir
        ).to_pylist(),
    )
    risks = dict(rows(job_failure_model(spark, data_dir), "job_id", "risk"))
    assert dict(
        rows(job_failure_model(spark, relabelled_dir), "job_id", "risk")
    ) == pytest.approx(risks)


def test_heartbeat_features_ignore_future_rows(spark, sample_dir):
    heartbeats = read_table(spark, sample_dir(0.001), "heartbeats")
    past_features = rows(
        build_labelled_heartbeats(
            heartbeats.where("ts < '2025-03-07 00:01:00' OR NOT ok")
        ).drop("label")
    )
    assert past_features and set(past_features) < set(
        rows(build_labelled_heartbeats(heartbeats).drop("label"))
    )


def test_heartbeats_are_labelled_by_whether_a_successful_call_follows(
    slicing_spark, tmp_path
):
    data_dir = write_tables(tmp_path, **generate_messy_fleet(seed=8))
    sql = """
        SELECT DISTINCT holder, ts, CAST(NOT EXISTS (
            FROM heartbeats n WHERE n.holder = b.holder AND n.ok AND n.ts > b.ts AND n.ts <= b.ts + INTERVAL 10 SECOND
        ) AS INT)
        FROM heartbeats b WHERE ok AND op <> 'DESTROY' AND ts + INTERVAL 10 SECOND < (SELECT max(ts) FROM heartbeats)
    """
    expected = sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    assert (
        rows(
            build_labelled_heartbeats(
                read_table(slicing_spark, data_dir, "heartbeats")
            ),
            "holder",
            "ts",
            "label",
        )
        == expected
    )


@pytest.mark.parametrize("model", MODELS)
def test_scores_are_in_range_on_messy_input_and_constant_without_training_data(
    spark, tmp_path, model
):
    data_dir = write_tables(tmp_path, **generate_messy_fleet(seed=8))
    scores = [
        row[-1]
        for row in rows(model(spark, data_dir, score_from="2025-03-07 00:00:00"))
    ]
    assert scores and all(
        0 < score < (math.inf if model is checkpoint_duration_model else 1)
        for score in scores
    )
    assert (
        len(
            {
                row[-1]
                for row in rows(
                    model(spark, data_dir, score_from="2025-01-01 00:00:00")
                )
            }
        )
        == 1
    )
