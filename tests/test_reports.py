"""Test the four end-to-end report jobs through the Python API and the CLI."""

import pytest

from tallyspan.cli import main
from tallyspan.jobs import reports
from tallyspan.sources.store import VersionedStore
from tests import brute_force, shapes
from tests.support import assert_rows, data_dir, rows

CLUSTERED_POINTS = dict(
    enumerate(shapes.space()["clouds with repeats"].values(), start=1)
)
LINES = {id_: ",".join(map(repr, v)) for id_, v in CLUSTERED_POINTS.items()}


@pytest.fixture
def point_files(inbox):
    lines = [line + "\n" for line in LINES.values()]
    (inbox / "a.csv").write_text("".join(["header\n", *lines[:100], "1,2\n"]))
    (inbox / "b.csv").write_text("".join(lines[100:]))
    return str(inbox)


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_word_count_report(spark, inbox, n_partitions):
    (inbox / "a.txt").write_bytes(b"a bb a\r\na  cccccccccc \r\n\r\n")
    (inbox / "b.txt").write_bytes(b"  \n A\nx\ty")
    assert rows(reports.word_count_report(spark, str(inbox), n_partitions)) == [
        (6, 6, 17, 2)
    ]


def test_word_count_report_is_independent_of_file_layout(spark, inbox):
    for day in ("day=1", "day=2"):
        (inbox / day).mkdir()
        (inbox / day / "part-0.txt").write_bytes("\ufeffx\n\ufeffx\n".encode())
    assert rows(reports.word_count_report(spark, str(inbox), 2)) == [(4, 1, 2, 2)]


@pytest.mark.parametrize(("n_partitions", "largest"), [(1, 6), (4, 2), (50, 1)])
def test_class_count_report(spark, inbox, store_path, n_partitions, largest):
    (inbox / "a.txt").write_text(
        "0 pear\n1 apple\nx pear\n2 pear\n3 apple pie\n8\n-7 Zest\n5  fig"
    )
    report = reports.class_count_report(
        spark, str(inbox), n_partitions, quarantine=store_path
    )
    assert rows(report) == [
        (6, 2, "(,1) (Zest,1) (apple,2) (pear,2)", "apple", 2, largest)
    ]
    assert rows(VersionedStore(spark, store_path).read("rejected"), "line") == [
        ("8",),
        ("x pear",),
    ]


def test_reports_on_empty_input(spark, inbox):
    assert rows(reports.word_count_report(spark, str(inbox), 3)) == [(0, 0, 0, None)]
    assert rows(reports.class_count_report(spark, str(inbox), 3)) == [
        (0, 0, "", None, None, 0)
    ]
    assert rows(reports.diversity_report(spark, str(inbox), 2, 2)) == []


def test_diameter_report(spark, point_files):
    (report,) = rows(reports.diameter_report(spark, point_files, 4))
    n_points, n_rejected, exact, *estimates = report
    assert (n_points, n_rejected, exact) == (
        len(CLUSTERED_POINTS),
        2,
        brute_force.diameter(CLUSTERED_POINTS),
    )
    assert all(exact / 2 <= estimate <= exact for estimate in estimates)
    assert rows(reports.diameter_report(spark, point_files, 4)) == [report]


def test_diameter_estimates_are_exact_when_k_equals_point_count(spark, inbox):
    (inbox / "a.csv").write_text("0,0\n3,0\n0,4\n3,4\n1,1\n")
    assert rows(reports.diameter_report(spark, str(inbox), 5)) == [
        (5, 0, 5.0, 5.0, 5.0)
    ]


def test_diversity_report(spark, point_files):
    report = rows(reports.diversity_report(spark, point_files, 4, 3))
    start_lines = {bucket: line for bucket, step, line, *_ in report if step == 1}
    coreset = []
    for bucket, points in brute_force.buckets(CLUSTERED_POINTS, 3).items():
        first_id = next(id_ for id_ in points if LINES[id_] == start_lines[bucket])
        coreset += [
            (bucket, *row)
            for row in brute_force.traversal_rows(
                brute_force.traversal(points, 4, first_id)
            )
        ]

    subset = brute_force.greedy_selection(
        {id_: CLUSTERED_POINTS[id_] for _, _, id_, _ in coreset}, 4
    )
    stats = (
        len(CLUSTERED_POINTS),
        2,
        brute_force.mean_distance(brute_force.select_points(CLUSTERED_POINTS, subset)),
    )
    assert_rows(
        report,
        [
            (bucket, step, LINES[id_], gap, id_ in subset, *stats)
            for bucket, step, id_, gap in coreset
        ],
    )


@pytest.mark.parametrize(
    ("command", "content", "printed"),
    [
        ("word-count 2 {}", "a bb a\n", "Distinct words: 2"),
        (
            "word-count 2 {} --compare",
            "a bb a\n",
            "Distinct words through even partitions: 2 (",
        ),
        ("class-count 2 {}", "1 b\n2 a\n3 b\n", "Class counts: (a,1) (b,2)"),
        ("diameter {} 2", "0,0\n3,4\n", "Exact diameter: 5.0 ("),
        (
            "diversity {} 2 2 --seed 3 --strict",
            "0,0\n3,4\n1,1\n",
            "Average distance: 5.0",
        ),
    ],
)
def test_cli_prints_report(spark, inbox, store_path, capsys, command, content, printed):
    (inbox / "input.txt").write_text(content)
    assert (
        main([*command.format(inbox / "input.txt").split(), "--output", store_path])
        == 0
    )
    assert printed in capsys.readouterr().out
    assert not spark.read.parquet(store_path).isEmpty()


@pytest.mark.parametrize(
    "command",
    [
        "",
        "word-count 7",
        "class-count 0 x",
        "diameter x",
        "diameter x -1",
        "diversity x 2 0",
    ],
)
def test_cli_rejects_missing_and_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("class-count 2 {} --strict", "malformed input"),
        ("diameter {} 2 --strict", "malformed input"),
        ("diversity {} 2 2 --strict", "malformed input"),
        ("diameter {} 9999", "must not exceed"),
        ("word-count 1 {}/missing", "PATH_NOT_FOUND"),
    ],
)
def test_cli_prints_error_on_failure(spark, point_files, capsys, command, complaint):
    assert main(command.format(point_files).split()) == 1
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load-documents", "documents"),
        ("load-labeled", "records"),
        ("load-points", "points"),
        ("watch-classes", "class_counts"),
    ],
)
def test_cli_ingestion_commands_write_to_store(
    spark, inbox, store_path, command, table
):
    (inbox / "input.txt").write_text("1 ,2\n")
    assert main([command, str(inbox), store_path]) == 0
    assert VersionedStore(spark, store_path).read(table).count() == 1


def test_cli_runs_named_query(spark, store_path):
    assert main(["query", "k_center", data_dir("sf0.001"), "--output", store_path]) == 0
    assert spark.read.parquet(store_path).count() == 8
