"""Exceptions and helpers for data validation."""

from pyspark.sql import DataFrame


class ValidationError(Exception):
    """Raised when data fails a required validation check."""


def require_empty(invalid_rows: DataFrame, message: str) -> None:
    """Raise a `ValidationError` with a sample row if `invalid_rows` is not empty."""
    example = invalid_rows.first()
    if example is not None:
        raise ValidationError(f"{message}, for example {example.asDict()}")
