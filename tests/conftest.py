import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from edgeframe.operators import skew


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("edgeframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="edgeframe-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="edgeframe-test-")


@pytest.fixture(params=["whole keys", "split keys"])
def key_pieces(request, monkeypatch):
    """Run once as is, and once with every key of more than five rows split into pieces."""
    if request.param == "split keys":
        defaults = skew.find_hot_keys.__defaults__
        monkeypatch.setattr(skew.find_hot_keys, "__defaults__", (defaults[0], 5, 10_000))
        for function in (skew.hot_keys_of, skew.balanced_lookup_join):
            monkeypatch.setattr(function, "__defaults__", tuple(5 if x == skew.PIECE_ROWS else x for x in function.__defaults__))
    return request.param
