"""Shared test utilities."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspan import settings
from tallyspan.operators.points import to_points
from tallyspan.session import build_session
from tallyspan.sources.filesystem import SharedPath

# Low thresholds force the large-table execution plans on inputs of only a few hundred rows.
LARGE_TABLE_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.BLOCK_BYTES.key: 6400,
    settings.TILE_POINTS.key: 8,
    settings.PRUNE_ABOVE_PAIRS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}

# The tests run thousands of tiny jobs, so these settings trade throughput for latency.
LOW_LATENCY_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=1g -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "256k",
    "spark.default.parallelism": "2",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
}


def start_session() -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        **LOW_LATENCY_CONF,
    }
    return build_session("tallyspan tests", conf)


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def checkpoint_sizes() -> Iterator[list[int]]:
    """Record the row count of every DataFrame checkpointed within the context."""
    original_checkpoint = ClassicDataFrame.checkpoint
    row_counts = []

    def checkpoint_and_count(table: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(table)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    with patch.object(ClassicDataFrame, "checkpoint", checkpoint_and_count):
        yield row_counts


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` successful commits, then fail the job with its data written but not committed."""
    with _inject_commit_failure(after, publish_last=False):
        yield


@contextmanager
def stopped_after_commit() -> Iterator[None]:
    """Fail the job immediately after its first commit."""
    with _inject_commit_failure(0, publish_last=True):
        yield


@contextmanager
def _inject_commit_failure(n_good_commits: int, publish_last: bool) -> Iterator[None]:
    original_publish = SharedPath.publish_text
    commit_counter = count()

    def publish_or_fail(path: SharedPath, text: str) -> None:
        should_fail = next(commit_counter) == n_good_commits
        if publish_last or not should_fail:
            original_publish(path, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with (
        patch.object(SharedPath, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def make_df(spark: SparkSession, schema: str, values) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that scans do not need Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in values],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def make_points_df(
    spark: SparkSession, points: Mapping[int, list[float]], width: int = 2
) -> DataFrame:
    return make_grouped_points_df(spark, {"all": points}, width).drop("key")


def make_grouped_points_df(
    spark: SparkSession, groups: Mapping, width: int = 2
) -> DataFrame:
    """Create a points DataFrame with a ``key`` column from ``{key: {id: vector}}``."""
    values = [
        (id_, list(map(float, v)), key)
        for key, points in groups.items()
        for id_, v in points.items()
    ]
    df = make_df(spark, "id long, v array<double>, key string", values)
    return to_points(df, "id", len(values[0][1]) if values else width, keep=["key"])


def assign_ids(vectors, seed: int = 0) -> dict[int, list[float]]:
    """Assign each vector a unique random ID from a range that includes negative values and exceeds 32 bits."""
    ids = np.random.default_rng(seed).choice(1 << 40, len(vectors), replace=False) - (
        1 << 38
    )
    return dict(zip(ids.tolist(), np.asarray(vectors, dtype=float).tolist()))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_rows(actual: list[tuple], expected) -> None:
    """Assert that the sorted ``actual`` rows match ``expected`` (in any order) within floating-point tolerance."""
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


@cache
def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for parquet_path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {parquet_path.stem} AS FROM '{parquet_path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert df.columns == expected.column_names
    assert_rows(rows(df), _sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-10)
    return got == wanted
