"""Column expression helpers that work regardless of a DataFrame's other columns."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator, Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    kernel: Callable[[Iterator], Iterator], result_type: str, *inputs: Column | str
) -> Column:
    """Apply ``kernel`` to batches of ``inputs`` as an Arrow UDF. Other columns stay in the JVM."""

    # Spark infers the UDF type from these type hints.
    def single_column_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(batches)

    def multi_column_udf(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return kernel(batches)

    udf = F.arrow_udf(
        single_column_udf if len(inputs) == 1 else multi_column_udf, result_type
    )
    # Mark the UDF nondeterministic so that a filter on the result does not run the kernel a second time.
    return udf.asNondeterministic()(*inputs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            name: F.col(temp_column)[name]
            for name in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
