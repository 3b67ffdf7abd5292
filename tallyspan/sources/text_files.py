"""Readers for the three line formats: documents, ``id label`` records and comma-separated points.

Files are UTF-8 with LF, CRLF or CR line endings. A path may be a file, a folder (read recursively) or a glob
pattern. Large files are read in splits, and results do not depend on the split boundaries. ``file_name`` is the
file's path relative to ``root``, or its base name if no ``root`` is given.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspan.functions.text import parse_label, parse_record_id
from tallyspan.functions.vectors import is_finite, parse_decimals
from tallyspan.plans.groups import with_width_metadata
from tallyspan.plans.joins import LookupTable
from tallyspan.plans.ranking import count_runs, number_rows
from tallyspan.plans.reuse import materialize, pin_splits
from tallyspan.sources.filesystem import SharedPath, file_stream_reader

Paths = str | Sequence[str]

STATUS_OK = "ok"

_SPLIT_KEYS = ["file_path", "split_start"]
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")

_BYTE_ORDER_MARK = "\ufeff"
_MAX_OPEN_FILES = 16


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map the path of each non-hidden file, relative to ``folder``, to its glob-escaped full path."""
    depth = SharedPath(spark, folder).depth()
    paths = {}
    for uri in sorted(_text(spark, folder).inputFiles()):
        parts = unquote(urlsplit(uri).path).split("/")
        paths["/".join(parts[depth + 1 :] or parts[-1:])] = _escape_glob(unquote(uri))
    return paths


def read_documents(
    spark: SparkSession, paths: Paths, root: str | None = None, strip_mark: bool = False
) -> DataFrame:
    """Return ``doc_id, file_name, line_no, text`` for every line, including blank lines. Triggers Spark jobs.

    ``line_no`` counts from 1 within each file, and ``doc_id`` from 1 across all files in path order. A single pass
    counts the lines in each split, and nothing is persisted. A U+FEFF at the start of a file is preserved as text
    unless ``strip_mark`` is set, in which case it is stripped as a byte order mark (BOM).
    """
    text_df = _text(spark, paths)
    return _number_documents(
        text_df, [] if strip_mark else _find_files_with_bom(text_df), root
    )


def read_texts(
    spark: SparkSession, paths: Paths, strip_mark: bool = False
) -> DataFrame:
    """Return only the ``text`` column of ``read_documents``, which usually avoids the counting pass."""
    text_df = _text(spark, paths)
    bom_files = [] if strip_mark else _find_files_with_bom(text_df)
    return (
        _number_documents(text_df, bom_files, None).select("text")
        if bom_files
        else text_df.toDF("text")
    )


def read_labeled(
    spark: SparkSession, paths: Paths, root: str | None = None
) -> DataFrame:
    """Parse each ``id label`` line into ``file_name, line, status, record_id, label``.

    The status is ``ok``, ``bad_id`` or ``no_label``; id and label are null unless it is ``ok``. Fields after
    the second are ignored, and two spaces after the id produce an empty label. A byte order mark is skipped.
    """
    return _parse_labeled(_text(spark, paths), root)


def stream_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that arrive in ``folder``, parsed as in ``read_labeled``. Creates the folder if missing."""
    SharedPath(spark, folder).make_folder()
    return _parse_labeled(
        file_stream_reader(spark).text(folder, recursiveFileLookup=True), folder
    )


def deduplicate_file_reads(batch: DataFrame, folder: str) -> DataFrame:
    """Return a ``stream_labeled`` micro-batch that contains each file's lines exactly once. Triggers Spark jobs.

    If a file's path contains a glob metacharacter such as ``[``, Spark's file source reads the other files in the
    batch twice. Only the files of such a batch, which Spark has already listed, are re-read using escaped paths.
    """
    names = batch.select("file_name").distinct()
    if names.filter(F.col("file_name").rlike(_GLOB_METACHARACTER.pattern)).isEmpty():
        return batch
    return read_labeled(
        batch.sparkSession,
        [_escape_glob(f"{folder}/{name}") for (name,) in names.collect()],
        folder,
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is ``ok``, dropping that column."""
    return df.filter(F.col("status") == STATUS_OK).drop("status")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows whose ``status`` is not ``ok``."""
    return df.filter(F.col("status") != STATUS_OK)


@dataclass(frozen=True)
class PointFiles:
    """Point files and their line counts. Each method rescans the files. ``width`` is None if no line is a point."""

    _lines: DataFrame
    _counts: DataFrame
    _file_name: Column
    width: int | None
    n_points: int
    n_rejected: int

    def points(self) -> DataFrame:
        """Return ``id, v, line``. Ids are consecutive from 1, so id buckets are balanced. Triggers Spark jobs."""
        counts = self._counts.filter(F.col("width") == self.width)
        return number_rows(
            filter_valid_rows(self._lines), _SPLIT_KEYS, counts, id=[]
        ).select("id", "v", "line")

    def rejected_lines(self) -> DataFrame:
        """Return ``file_name, line, status`` for lines rejected as ``not_numeric`` or ``wrong_width``."""
        return rejected(self._lines).select(self._file_name, "line", "status")

    def numbered_lines(self) -> DataFrame:
        """Return ``id, file_name, line_no, line, status, v`` for every line. Triggers Spark jobs.

        Ids are consecutive across all files.
        """
        numbered = number_rows(
            self._lines, _SPLIT_KEYS, self._counts, line_no=["file_path"], id=[]
        )
        return numbered.select("id", self._file_name, "line_no", "line", "status", "v")


def read_points(
    spark: SparkSession, paths: Paths, width: int | None = None, root: str | None = None
) -> PointFiles:
    """Parse headerless lines of comma-separated finite decimals and count them by split and width. Triggers Spark jobs.

    ``width`` defaults to the most common width among such lines, with ties broken by the smaller width. A byte order
    mark is skipped.
    """
    # Wrap the expression in a generator so the vector is parsed only once, however many filters reference it.
    vector = F.explode(F.array(parse_decimals(F.col("line"))))
    lines = pin_splits(_with_file_metadata(_text(spark, paths))).withColumn("v", vector)
    lines = lines.withColumn("width", F.when(is_finite(F.col("v")), F.size("v")))
    counts = materialize(count_runs(lines, _SPLIT_KEYS, "width"))

    is_eligible = F.isnotnull("width") if width is None else F.col("width") == width
    most_common = F.max_by(
        F.struct("width", "n"), F.when(is_eligible, F.struct("n", -F.col("width")))
    )
    width_counts = counts.groupBy("width").agg(F.sum("count").alias("n"))
    n_lines, width_and_count = width_counts.agg(
        F.zeroifnull(F.sum("n")), most_common
    ).collect()[0]
    width, n_points = width_and_count or (width, 0)

    status = (
        F.when(F.isnull("width"), "not_numeric")
        .when(F.col("width") == width, STATUS_OK)
        .otherwise("wrong_width")
    )
    lines = lines.select(
        *_SPLIT_KEYS,
        "line",
        status.alias("status"),
        with_width_metadata(F.col("v"), width or 1),
    )
    return PointFiles(
        lines, counts, _file_name(spark, root), width, n_points, n_lines - n_points
    )


def _text(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(paths, recursiveFileLookup=True)


def _escape_glob(path: str) -> str:
    return _GLOB_METACHARACTER.sub(r"\\\g<0>", path)


def _find_files_with_bom(text_df: DataFrame) -> list[str]:
    """Return the absolute paths of files that start with U+FEFF, which Spark's line reader silently drops."""

    def starts_with_bom(uri: str) -> bool:
        return SharedPath(text_df.sparkSession, unquote(uri)).starts_with(
            _BYTE_ORDER_MARK.encode()
        )

    uris = text_df.inputFiles()
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return [
            unquote(urlsplit(uri).path)
            for uri, has_bom in zip(uris, pool.map(starts_with_bom, uris))
            if has_bom
        ]


def _number_documents(
    text_df: DataFrame, bom_files: list[str], root: str | None
) -> DataFrame:
    spark, line = text_df.sparkSession, F.col("line")
    numbered = number_rows(
        pin_splits(_with_file_metadata(text_df)),
        _SPLIT_KEYS,
        line_no=["file_path"],
        doc_id=[],
    )
    if bom_files:
        bom_df = spark.createDataFrame(pa.table({"path": bom_files})).withColumn(
            "mark", F.lit(_BYTE_ORDER_MARK)
        )
        bom_lookup = LookupTable(
            bom_df.withColumn("line_no", F.lit(1).cast("long")), ["path", "line_no"]
        )
        numbered = bom_lookup.join(
            numbered.withColumn("path", _percent_decode(_absolute_path())),
            "left",
            skewed=False,
        )
        line = F.concat_ws("", "mark", line)
    return numbered.select(
        "doc_id", _file_name(spark, root), "line_no", line.alias("text")
    )


def _parse_labeled(text_df: DataFrame, root: str | None) -> DataFrame:
    line = F.col("line")
    parsed = _with_file_metadata(text_df).withColumns(
        {"id": parse_record_id(line), "field": parse_label(line)}
    )
    status = (
        F.when(F.isnull("id"), "bad_id")
        .when(F.isnull("field"), "no_label")
        .otherwise(STATUS_OK)
    )
    return parsed.select(
        _file_name(text_df.sparkSession, root),
        "line",
        status.alias("status"),
        F.when(F.isnotnull("field"), F.col("id")).alias("record_id"),
        F.when(F.isnotnull("id"), F.col("field")).alias("label"),
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def _file_name(spark: SparkSession, root: str | None) -> Column:
    name = F.substring_index("file_path", "/", -1)
    if root is not None:
        root_prefix = F.substring_index(
            _absolute_path(), "/", SharedPath(spark, root).depth() + 1
        )
        name = F.coalesce(
            F.nullif(F.substr(_absolute_path(), F.length(root_prefix) + 2), F.lit("")),
            name,
        )
    return _percent_decode(name).alias("file_name")


def _absolute_path() -> Column:
    """Return the ``file_path`` URI without its scheme and host."""
    uri = F.col("file_path")
    origin = F.when(uri.contains("://"), F.substring_index(uri, "/", 3)).otherwise(
        F.substring_index(uri, "/", 1)
    )
    return F.substr(uri, F.length(origin) + 1)


def _percent_decode(uri_part: Column) -> Column:
    """Decode percent escapes in part of a URI, leaving plus signs unchanged."""
    decoded = F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
    return F.when(F.col("file_path").contains("%"), decoded).otherwise(uri_part)
