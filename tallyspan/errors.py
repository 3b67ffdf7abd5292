"""Exceptions and validation helpers for invalid arguments and malformed input."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MAX_EXAMPLE_CHARS = 300


class MalformedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def require_positive(**arguments: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, value in arguments.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def require_no_rejected_rows(rejected_df: DataFrame) -> None:
    """Raise ``MalformedInputError`` with an example row if ``rejected_df`` is not empty."""
    example_row = rejected_df.first()
    if example_row is not None:
        raise MalformedInputError(
            f"malformed input, such as {str(example_row.asDict()):.{_MAX_EXAMPLE_CHARS}}"
        )
