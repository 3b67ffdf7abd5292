"""Four end-to-end jobs that read text files, print a report and return the result.

Malformed lines are counted and written to the ``rejected`` table of the store at ``quarantine``, which defaults
to a new path in the shared directory. With ``strict``, any malformed line fails the job.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.errors import require_no_rejected_rows, require_positive
from tallyspan.operators.classes import class_count_summary, sum_class_counts
from tallyspan.operators.coresets import validate_selection, partition_coreset
from tallyspan.operators.diameter import (
    diameter_exact,
    diameter_k_center,
    diameter_sampled,
)
from tallyspan.operators.farthest import greedy_diverse_subset
from tallyspan.operators.partitions import bucket_in_turn, rebalance
from tallyspan.operators.words import (
    summarize_vocabulary,
    word_count_partitioned,
    word_count_salted,
)
from tallyspan.plans.reuse import cached, materialize
from tallyspan.session import new_temp_path
from tallyspan.settings import DEFAULT_SEED
from tallyspan.sources.store import VersionedStore
from tallyspan.sources.text_files import (
    Paths,
    read_documents,
    read_labeled,
    read_points,
    read_texts,
    rejected,
)

Echo = Callable[[str], None]


def word_count_report(
    spark: SparkSession,
    paths: Paths,
    n_partitions: int,
    compare: bool = False,
    echo: Echo = print,
) -> DataFrame:
    """Summarize files with one document per line as a single row: ``n_documents, n_words, total_length, avg_length``.

    Counting runs in at least ``n_partitions`` tasks. Input that already has that many splits is not repartitioned.
    With ``compare``, also run and time the salted and evenly partitioned word counts.
    """
    require_positive(n_partitions=n_partitions)
    documents = read_texts(spark, paths)
    if documents.rdd.getNumPartitions() < n_partitions:
        documents = rebalance(documents, n_partitions)
    report = materialize(summarize_vocabulary(documents).drop("n_tokens"))

    totals = report.first()
    echo(f"Documents: {totals.n_documents}")
    echo(f"Distinct words: {totals.n_words}")
    echo(f"Average word length: {totals.avg_length}")
    if compare:
        documents_with_ids = read_documents(spark, paths)
        for strategy, count_words in (
            ("random buckets", word_count_salted),
            ("even partitions", word_count_partitioned),
        ):
            with _timer() as elapsed:
                echo(
                    f"Distinct words through {strategy}: {count_words(documents_with_ids, n_partitions).count()} ({elapsed()})"
                )
    return report


def class_count_report(
    spark: SparkSession,
    paths: Paths,
    n_partitions: int,
    quarantine: str | None = None,
    strict: bool = False,
    echo: Echo = print,
) -> DataFrame:
    """Summarize ``id label`` files in one row: ``n_records, n_rejected, pairs, top_label, top_count, max_partition_size``.

    Records are assigned round-robin to ``n_partitions`` logical partitions and aggregated map-side, so only
    partial counts are shuffled, and a small ``n_partitions`` does not limit parallelism.
    """
    require_positive(n_partitions=n_partitions)
    lines = read_labeled(spark, paths)
    bucketed_labels = bucket_in_turn(lines.select("label"), n_partitions)
    partial_counts = materialize(
        bucketed_labels.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    )
    is_valid = F.isnotnull("label")
    n_rejected, max_partition_size = (
        partial_counts.groupBy("bucket")
        .agg(
            F.sum(F.when(~is_valid, F.col("n"))).alias("n_rejected"),
            F.sum(F.when(is_valid, F.col("n"))).alias("size"),
        )
        .agg(F.zeroifnull(F.sum("n_rejected")), F.zeroifnull(F.max("size")))
        .collect()[0]
    )
    _quarantine_lines(
        rejected(lines).drop("record_id", "label"), n_rejected, quarantine, strict, echo
    )

    summary = materialize(
        class_count_summary(sum_class_counts(partial_counts.filter(is_valid)))
    )
    totals = summary.first()
    echo(f"Records: {totals.n_records}")
    echo(f"Class counts: {totals.pairs}")
    echo(f"Most frequent class: ({totals.top_label},{totals.top_count})")
    echo(f"Largest of {n_partitions} partitions: {max_partition_size}")
    return _with_count_columns(
        summary, n_rejected=n_rejected, max_partition_size=max_partition_size
    ).select(
        "n_records",
        "n_rejected",
        "pairs",
        "top_label",
        "top_count",
        "max_partition_size",
    )


def diameter_report(
    spark: SparkSession,
    paths: Paths,
    k: int,
    seed: int = DEFAULT_SEED,
    quarantine: str | None = None,
    strict: bool = False,
    echo: Echo = print,
) -> DataFrame:
    """Compute the exact diameter of the input points and two estimates, timing each method.

    The estimates use ``k`` random points and ``k`` farthest-first centers. Returns one row:
    ``n_points, n_rejected, exact_distance, sampled_distance, k_center_distance``.
    """
    require_positive(k=k)
    point_files = read_points(spark, paths)
    _quarantine_lines(
        point_files.rejected_lines(), point_files.n_rejected, quarantine, strict, echo
    )
    if k > point_files.n_points:
        raise ValueError(
            f"k must not exceed the number of points, {point_files.n_points}, got {k}"
        )
    echo(f"Points: {point_files.n_points}")

    points = point_files.points().drop("line")
    with cached(points):
        with _timer() as elapsed:
            exact_distance = diameter_exact(points).collect()[0].distance
            echo(f"Exact diameter: {exact_distance} ({elapsed()})")
        with _timer() as elapsed:
            sampled_distance = (
                diameter_sampled(points, k, seed, point_files.n_points).first().estimate
            )
            echo(f"Estimate from {k} random points: {sampled_distance} ({elapsed()})")
    # The traversal caches the points in its own format, so unpersist the rows first.
    with _timer() as elapsed:
        k_center_distance = diameter_k_center(points, [k], seed).collect()[0].estimate
        echo(f"Estimate from {k} centers: {k_center_distance} ({elapsed()})")

    report = _with_count_columns(
        spark.range(1, numPartitions=1),
        n_points=point_files.n_points,
        n_rejected=point_files.n_rejected,
    )
    distances = {
        "exact_distance": exact_distance,
        "sampled_distance": sampled_distance,
        "k_center_distance": k_center_distance,
    }
    return report.withColumns(
        {name: F.lit(distance) for name, distance in distances.items()}
    ).drop("id")


def diversity_report(
    spark: SparkSession,
    paths: Paths,
    k: int,
    n_buckets: int,
    seed: int = DEFAULT_SEED,
    quarantine: str | None = None,
    strict: bool = False,
    echo: Echo = print,
) -> DataFrame:
    """Select ``k`` mutually distant input points using a coreset built from ``n_buckets`` balanced buckets.

    Returns the coreset as ``bucket, step, line, gap, picked, n_points, n_rejected, avg_distance``.
    """
    require_positive(k=k, n_buckets=n_buckets)
    with _timer() as elapsed:
        point_files = read_points(spark, paths)
        _quarantine_lines(
            point_files.rejected_lines(),
            point_files.n_rejected,
            quarantine,
            strict,
            echo,
        )
        points = point_files.points()
        echo(f"Points: {point_files.n_points} ({elapsed()})")
    with _timer() as elapsed:
        max_bucket_size = math.ceil(point_files.n_points / n_buckets)
        coreset = partition_coreset(
            points,
            k,
            n_buckets,
            seed=seed,
            carry=["line"],
            max_bucket_size=max_bucket_size,
        )
        coreset = validate_selection(coreset, k)
        echo(
            f"Coreset: up to {k} points from each of {n_buckets} buckets ({elapsed()})"
        )
    with _timer() as elapsed:
        diverse_subset = validate_selection(
            greedy_diverse_subset(coreset, k, max_group_size=k * n_buckets), k
        )
        selected_rows = diverse_subset.select("id", "avg_distance").collect()
        echo(f"Selection: {len(selected_rows)} points ({elapsed()})")
    avg_distance = selected_rows[0].avg_distance if selected_rows else None
    echo(f"Average distance: {avg_distance}")

    is_selected = F.col("id").isin([row.id for row in selected_rows])
    flagged_coreset = coreset.select(
        "bucket", "step", "line", "gap", is_selected.alias("picked")
    )
    report = _with_count_columns(
        flagged_coreset,
        n_points=point_files.n_points,
        n_rejected=point_files.n_rejected,
    )
    return report.withColumn("avg_distance", F.lit(avg_distance).cast("double"))


def _quarantine_lines(
    lines: DataFrame, n_lines: int, quarantine: str | None, strict: bool, echo: Echo
) -> None:
    lines = lines if n_lines else lines.limit(0)
    if strict:
        require_no_rejected_rows(lines)
    store = VersionedStore(
        lines.sparkSession,
        quarantine or new_temp_path(lines.sparkSession, "quarantine"),
    )
    with store.commit() as txn:
        txn.replace("rejected", lines)
    echo(f"Rejected lines: {n_lines}, kept in {store.root}")


def _with_count_columns(df: DataFrame, **counts: int) -> DataFrame:
    return df.withColumns(
        {name: F.lit(count).cast("long") for name, count in counts.items()}
    )


@contextmanager
def _timer() -> Iterator[Callable[[], str]]:
    start_time = time.perf_counter()
    yield lambda: f"{(time.perf_counter() - start_time) * 1000:.0f} ms"
