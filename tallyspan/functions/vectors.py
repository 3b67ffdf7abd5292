"""Column expressions for vectors stored as arrays of doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in comma-separated decimals. This rejects other forms that a cast would accept: NaN,
# Infinity, hexadecimal and type suffixes.
_DECIMAL_CHARS_PATTERN = r"\A[0-9eE+\-., ]+\z"

# Above this width, an unrolled sum nests too deeply to compile, so it is evaluated as a loop.
_MAX_UNROLLED_WIDTH = 64


def is_finite(vector: Column) -> Column:
    """Return true if ``vector`` is non-empty with no null, NaN or infinite elements; otherwise false or null."""
    # A null element makes array_contains return null, and NaN sorts above infinity. Unlike forall, both functions
    # support whole-stage code generation.
    return ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)


def vector_status(vector: Column, width: int) -> Column:
    """Return the first validation error for ``vector``, or ``"ok"`` if it is valid."""
    return (
        F.when(vector.isNull(), "null_vector")
        .when(F.size(vector) != width, "wrong_width")
        .when(is_finite(vector), "ok")
        .when(F.get(F.sort_array(vector), 0).isNull(), "null_value")
        .otherwise("not_finite")
    )


def parse_decimals(line: Column) -> Column:
    """Parse ``line`` as comma-separated numbers, allowing surrounding spaces and trailing commas.

    A malformed line yields null or an array containing null, so validate the result with ``is_finite``.
    """
    fields = F.split(F.rtrim(line, F.lit(",")), ",")
    return F.when(line.rlike(_DECIMAL_CHARS_PATTERN), fields.try_cast("array<double>"))


def squared_distance(a: str, b: str, width: int) -> Column:
    """Return the squared Euclidean distance between the columns named ``a`` and ``b``.

    Terms are summed left to right, as everywhere in the library, so that every operator computes a
    bit-identical distance for the same pair.
    """
    if width > _MAX_UNROLLED_WIDTH:
        squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    differences = (f"(get(`{a}`, {dim}) - get(`{b}`, {dim}))" for dim in range(width))
    return F.expr(
        " + ".join(f"{difference} * {difference}" for difference in differences)
    )


def aggregate_per_dimension(agg_func: str, vector_col: str, width: int) -> Column:
    """Apply the SQL aggregate function ``agg_func``, such as ``sum``, to each dimension of ``vector_col``."""
    return F.expr(
        f"array({', '.join(f'{agg_func}(`{vector_col}`[{dim}])' for dim in range(width))})"
    )


def project_onto_directions(x: Column, y: Column, n_directions: int) -> list[Column]:
    """Project a 2D point onto ``n_directions`` unit vectors with evenly spaced angles in ``[0, pi)``."""
    angles = (math.pi * i / n_directions for i in range(n_directions))
    return [x * math.cos(angle) + y * math.sin(angle) for angle in angles]
