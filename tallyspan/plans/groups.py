"""Helpers for the vector and grouping columns of point DataFrames.

The grouping key is stored in a single struct column, ``group``. Structs compare null fields as equal, so a null key
is treated like any other group, including in joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

_POINT_OVERHEAD_BYTES = 48


def get_vector_width(points: DataFrame) -> int:
    """Return the number of coordinates per point from the column metadata, falling back to the first row."""
    return (
        points.schema["v"].metadata.get("width")
        or (points.select(F.size("v")).first() or [1])[0]
    )


def with_width_metadata(vector: Column, width: int) -> Column:
    """Alias ``vector`` as ``v`` and record its width in the column metadata."""
    return vector.alias("v", metadata={"width": width})


def estimate_point_bytes(points: DataFrame) -> int:
    """Estimate the in-memory size of one point, in bytes."""
    return _POINT_OVERHEAD_BYTES + 8 * get_vector_width(points)


def with_group(
    points: DataFrame, by: Sequence[str], *extra_cols: str | Column
) -> DataFrame:
    """Select ``group, id, v`` and ``extra_cols``. If ``by`` is empty, all points form one group."""
    # A literal key would be constant-folded, turning joins on it into nested loop joins.
    keys = by or [F.size("v").alias("width")]
    return points.select(F.struct(*keys).alias("group"), "id", "v", *extra_cols)


def group_keys(by: Sequence[str]) -> list[Column]:
    """Extract the key columns from the ``group`` struct built by ``with_group``."""
    return [F.col("group")[key].alias(key) for key in by]


def point_fields(df: DataFrame) -> list[StructField]:
    """Return the fields stored for each point in a block: all fields of ``df`` except ``group``."""
    return [field for field in df.schema if field.name != "group"]
