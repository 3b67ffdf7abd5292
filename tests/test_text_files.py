import gzip

import pytest

from tallyspan.sources import text_files
from tests.support import checkpoint_sizes, configured, rows

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 97,
    "spark.sql.files.openCostInBytes": 0,
}

# Synthetic test data: each input line with its expected status, id and label.
LABELED_LINES = [
    ("0 pear", "ok", 0, "pear"),
    ("3 apple pie", "ok", 3, "apple"),
    ("-7 Zest\t  ", "ok", -7, "Zest\t"),
    ("5  fig", "ok", 5, ""),
    ("+000000000000000000000012 null", "ok", 12, "null"),
    ("-9223372036854775808 low", "ok", -(2**63), "low"),
    ("9223372036854775808 high", "bad_id", None, None),
    ("1.0 decimal", "bad_id", None, None),
    ("٣ other-digits", "bad_id", None, None),
    ("4\u2028 separator", "bad_id", None, None),
    ("4\t tab", "bad_id", None, None),
    (" 4 leading", "bad_id", None, None),
    ("", "bad_id", None, None),
    ("8", "no_label", None, None),
    ("8   ", "no_label", None, None),
]

# Synthetic test data: valid point lines and deliberately malformed ones.
VALID_POINT_LINES = {
    "1,2": [1, 2],
    " +1.5e1 , -.5 ": [15, -0.5],
    "3.,4,,,": [3, 4],
    "0.10000000000000000555,1e-999": [0.1, 0],
}
NON_NUMERIC_LINES = [
    *["", " ", ",", "x,y", "1,,2", ",1", "1;2", "1 2,3", "1,e"],
    *["NaN,1", "1,-Infinity", "1e999,1", "1d,2", "0x1p3,2"],
]
WRONG_WIDTH_LINES = ["1", "1,2,3", ",".join(["7"] * 3000)]


def write_lines(path, lines, ending="\n"):
    path.write_bytes("".join(line + ending for line in lines).encode())


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_line_numbers_are_independent_of_input_splits_and_line_endings(
    spark, tmp_path, ending
):
    lines_by_file = {
        "a b+c%41é[1].txt": [
            f' "line"\\ {number}\t\u2028 ' * (number % 3) for number in range(70)
        ],
        "z.txt": ["x" * 400, "", "", "same", "same"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / name, lines, ending)
    with configured(spark, TINY_SPLITS_CONF):
        actual = rows(text_files.read_documents(spark, str(tmp_path)))
    expected = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert actual == [
        (doc_id, *document) for doc_id, document in enumerate(expected, start=1)
    ]


def test_reads_gzip_file_without_trailing_newline(spark, either_plan, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"one\ntwo"))
    documents = text_files.read_documents(spark, str(tmp_path))
    assert rows(documents) == [(1, "a.txt.gz", 1, "one"), (2, "a.txt.gz", 2, "two")]


def test_leading_bom_is_preserved_unless_stripped(spark, either_plan, tmp_path):
    write_lines(tmp_path / "a +%é.txt", ["\ufeffx"] * 60)
    write_lines(tmp_path / "b.txt", ["x"])
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\ufeff\ufeffx".encode()))
    expected = ["\ufeffx"] * 60 + ["x", "\ufeff\ufeffx"]
    with configured(spark, TINY_SPLITS_CONF):
        assert rows(
            text_files.read_documents(spark, str(tmp_path)), "doc_id", "text"
        ) == list(enumerate(expected, 1))
    assert rows(text_files.read_texts(spark, str(tmp_path))) == sorted(zip(expected))
    assert (
        rows(text_files.read_texts(spark, str(tmp_path), strip_mark=True))
        == [("x",)] * 2 + [("\ufeffx",)] * 60
    )


def test_line_numbering_does_not_checkpoint_input_lines(spark, tmp_path):
    write_lines(tmp_path / "points.csv", ["1,2"] * 500)
    with checkpoint_sizes() as sizes:
        assert text_files.read_documents(spark, str(tmp_path)).count() == 500
        assert text_files.read_points(spark, str(tmp_path)).points().count() == 500
    assert max(sizes) < 5


def test_read_labeled_parses_ids_and_labels_and_flags_malformed_lines(spark, tmp_path):
    write_lines(tmp_path / "labels.txt", [line for line, *_ in LABELED_LINES], "\r\n")
    assert rows(
        text_files.read_labeled(spark, str(tmp_path)).drop("file_name")
    ) == sorted(LABELED_LINES)


def test_read_points_parses_valid_lines_and_rejects_malformed_lines(spark, tmp_path):
    lines = [
        *NON_NUMERIC_LINES,
        *VALID_POINT_LINES,
        *WRONG_WIDTH_LINES,
        *VALID_POINT_LINES,
    ]
    write_lines(tmp_path / "points.csv", lines)
    with configured(spark, TINY_SPLITS_CONF):
        point_files = text_files.read_points(spark, str(tmp_path))

    assert (point_files.width, point_files.n_points, point_files.n_rejected) == (
        2,
        8,
        len(lines) - 8,
    )
    assert rows(point_files.points(), "id", "v") == list(
        enumerate([*VALID_POINT_LINES.values()] * 2, start=1)
    )
    assert rows(point_files.numbered_lines(), "line_no", "line") == list(
        enumerate(lines, start=1)
    )
    assert rows(point_files.rejected_lines(), "line", "status") == sorted(
        [(line, "not_numeric") for line in NON_NUMERIC_LINES]
        + [(line, "wrong_width") for line in WRONG_WIDTH_LINES]
    )


@pytest.mark.parametrize(
    ("lines", "given", "width", "n_points"),
    [
        (["1,2,3", "1,2", "4,5,6", "3,4"], None, 2, 2),
        (["1,2,3", "1,NaN", "2,1e999"], None, 3, 1),
        (["1,2", "3,4", "5"], 1, 1, 1),
        (["1,2"], 3, 3, 0),
        (["header"], None, None, 0),
        ([], None, None, 0),
    ],
)
def test_width_defaults_to_most_common_among_numeric_lines(
    spark, tmp_path, lines, given, width, n_points
):
    write_lines(tmp_path / "points.csv", lines)
    point_files = text_files.read_points(spark, str(tmp_path), given)
    assert (point_files.width, point_files.n_points, point_files.points().count()) == (
        width,
        n_points,
        n_points,
    )
