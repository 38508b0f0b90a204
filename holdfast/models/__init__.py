"""Spark ML models that use a time-based split, training on earlier data and scoring later data."""

from holdfast.models.checkpoints import checkpoint_duration_model, job_failure_model
from holdfast.models.sessions import session_lapse_model

__all__ = [
    "checkpoint_duration_model",
    "job_failure_model",
    "session_lapse_model",
]
