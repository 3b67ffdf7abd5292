"""Shared fixtures, including a local SparkSession and parametrization over small-table and large-table plans."""

import pytest

from tests.support import LARGE_TABLE_CONF, configured, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(params=["small-table plans", "large-table plans"])
def either_plan(request, spark):
    with configured(
        spark, LARGE_TABLE_CONF if request.param.startswith("large") else {}
    ):
        yield


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def store_path(tmp_path):
    return str(tmp_path / "store")
