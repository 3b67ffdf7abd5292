"""Command-line interface for the text file jobs and the named queries."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyspan.jobs import loading, reports
from tallyspan.queries import centers, classes, distances, diversity, words
from tallyspan.session import build_session
from tallyspan.settings import DEFAULT_SEED
from tallyspan.streaming.counts import stream_class_files


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    job = args.pop("job")
    output_path = args.pop("output", None)
    try:
        result = job(build_session(f"tallyspan {command}"), **args)
        if output_path:
            result.write.parquet(output_path)
        elif job is _run_query:
            result.show()
    except (ValueError, AnalysisException) as error:
        print(f"tallyspan {command}: {error}", file=sys.stderr)
        return 1
    return 0


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    return {
        name: query
        for module in (words, classes, distances, centers, diversity)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "paths": {"metavar": "PATH", "help": "a text file, a folder or a pattern"},
        "folder": {"metavar": "FOLDER", "help": "a folder of text files"},
        "store_path": {
            "metavar": "STORE",
            "help": "the folder that holds the resulting tables",
        },
        "n_partitions": {
            "metavar": "K",
            "type": _positive,
            "help": "the number of partitions",
        },
        "k": {"type": _positive, "help": "the number of points to choose"},
        "n_buckets": {
            "metavar": "L",
            "type": _positive,
            "help": "the number of coreset buckets",
        },
        "name": {
            "metavar": "NAME",
            "choices": sorted(get_query_registry()),
            "help": "one of the queries below",
        },
        "data_dir": {"metavar": "DATA_DIR", "help": "the folder of Parquet tables"},
        "--seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": "the seed of all random choices",
        },
        "--quarantine": {"metavar": "STORE", "help": "where to keep malformed lines"},
        "--strict": {"action": "store_true", "help": "fail on any malformed line"},
        "--compare": {
            "action": "store_true",
            "help": "count by two more methods, and time them",
        },
        "--interval": {
            "help": 'keep watching, and look for files this often, such as "1 minute"'
        },
        "--output": {
            "metavar": "FOLDER",
            "help": "write the result to this new folder as Parquet",
        },
    }
    parser = argparse.ArgumentParser(
        prog="tallyspan", description="Frequency and spread analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable,
        summary: str,
        arg_names: str,
        epilog: str | None = None,
    ) -> None:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **argument_specs[arg_name])

    report_flags = "--quarantine --strict --output"
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in get_query_registry().items()
    )
    add_command(
        "word-count",
        reports.word_count_report,
        "size up a corpus",
        "n_partitions paths --compare --output",
    )
    add_command(
        "class-count",
        reports.class_count_report,
        "count the classes of records",
        f"n_partitions paths {report_flags}",
    )
    add_command(
        "diameter",
        reports.diameter_report,
        "find the largest distance",
        f"paths k --seed {report_flags}",
    )
    add_command(
        "diversity",
        reports.diversity_report,
        "pick k distant points",
        f"paths k n_buckets --seed {report_flags}",
    )
    add_command(
        "load-documents",
        loading.load_documents,
        "load new files of documents",
        "folder store_path",
    )
    add_command(
        "load-labeled",
        loading.load_labeled,
        "load new files of labeled records",
        "folder store_path --strict",
    )
    add_command(
        "load-points",
        loading.load_points,
        "load new files of points",
        "folder store_path --strict",
    )
    add_command(
        "watch-classes",
        _watch_classes,
        "keep class counts current as files arrive",
        "folder store_path --interval",
    )
    add_command(
        "query",
        _run_query,
        "run a named query on Parquet tables",
        "name data_dir --output",
        query_help,
    )
    return parser


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number of at least 1, got {text!r}"
        )
    return int(text)


def _watch_classes(
    spark: SparkSession, folder: str, store_path: str, interval: str | None
) -> None:
    stream_class_files(spark, folder, store_path, interval).awaitTermination()


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return get_query_registry()[name](spark, data_dir)
