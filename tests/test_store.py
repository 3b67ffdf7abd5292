import pytest

from tallyspan.sources import store as store_module
from tallyspan.sources.store import VersionedStore
from tests.support import (
    LARGE_TABLE_CONF,
    checkpoint_sizes,
    configured,
    make_df,
    physical_plan,
    rows,
)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedStore(spark, str(tmp_path / "store"))


def test_replace_and_append(spark, reopen):
    for i in range(2):
        with reopen().commit(last=i) as txn:
            txn.replace("latest", spark.range(i, i + 1))
            txn.append("all", spark.range(i, i + 1))
    store = reopen()
    assert (store.version, store.notes) == (2, {"last": 1})
    assert (rows(store.read("latest")), rows(store.read("all"))) == (
        [(1,)],
        [(0,), (1,)],
    )


def test_failed_commit_leaves_store_unchanged(spark, reopen):
    store = reopen().replace(numbers=spark.range(1))
    with pytest.raises(InterruptedError), store.commit(done=True) as txn:
        txn.append("numbers", spark.range(5))
        txn.replace("others", spark.range(5))
        raise InterruptedError
    for snapshot in (store, reopen()):
        assert rows(snapshot.read("numbers")) == [(0,)]
        assert "others" not in snapshot and snapshot.notes == {}


def test_upsert_keeps_latest_row_per_key(spark, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_FOLDERS", 2)
    expected = {}
    for changes in [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3}, {}, {"b": 5}]:
        with reopen().commit() as txn:
            txn.upsert(
                "values",
                make_df(spark, "key string, value long", changes.items()),
                ["key"],
            )
        expected |= changes
        actual = rows(reopen().read("values"))
        assert dict(actual) == expected and len(actual) == len(expected)
    lookup_keys = make_df(spark, "key string", [("b",), ("b",), ("unknown",)])
    assert rows(reopen().read_matching("values", lookup_keys)) == [("b", 5)]


def test_read_matching_shuffles_stored_table_once_without_checkpointing_it(
    spark, reopen
):
    with reopen().commit() as txn:
        txn.upsert("values", spark.range(1000).selectExpr("id", "id AS value"), ["id"])
    with configured(spark, LARGE_TABLE_CONF), checkpoint_sizes() as sizes:
        matching = reopen().read_matching("values", spark.range(3))
        assert (
            physical_plan(matching).count("Exchange") == 2
            and physical_plan(matching).count("FileScan") == 1
        )
        assert rows(matching) == [(0, 0), (1, 1), (2, 2)] and sizes == [3]


def test_small_appends_are_compacted_without_rewriting_large_files(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(store_module, "_MAX_FOLDERS", 3)
    large_files = set(
        reopen()
        .replace(numbers=spark.range(50_000, numPartitions=1))
        .read("numbers")
        .inputFiles()
    )
    for i in range(7):
        with reopen().commit() as txn:
            txn.append("numbers", spark.range(i, i + 1, numPartitions=1))
    numbers = reopen().read("numbers")
    assert numbers.count() == 50_007 and large_files < set(numbers.inputFiles())
    assert len({file.rpartition("/")[0] for file in numbers.inputFiles()}) <= 3


def test_store_expires_only_its_own_superseded_directories(spark, reopen, tmp_path):
    reopen().replace(numbers=spark.range(1))
    store = reopen().replace(fixed=spark.range(9))
    for size in (3, 4, 5):
        store.replace(numbers=spark.range(size))
    store.expire(kept_versions=2)
    assert sorted(
        path.name[0] for path in (tmp_path / "store" / "numbers").iterdir()
    ) == ["1", "4", "5"]
    assert (reopen().read("numbers").count(), reopen().read("fixed").count()) == (5, 9)


def test_reads_have_snapshot_isolation(spark, reopen):
    snapshot_df = reopen().replace(numbers=spark.range(1)).read("numbers")
    reopen().replace(numbers=spark.range(0))
    assert (rows(snapshot_df), rows(reopen().read("numbers"))) == ([(0,)], [])


def test_second_concurrent_writer_fails(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.replace(numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(numbers=spark.range(2))


def test_resuming_with_different_parameters_raises(spark, reopen):
    reopen().require_parameters(k=3).replace(numbers=spark.range(1))
    reopen().require_parameters(k=3)
    with pytest.raises(ValueError, match="was built with"):
        reopen().require_parameters(k=4)
