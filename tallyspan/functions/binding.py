"""Let bindings for reusing a value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside an array lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
