import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from halfstar.session import build_session
from tests import awkward_tables
from tests.support import LARGE_TABLE_CONF, get_executed_plan, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def nothing_is_small(spark):
    """Force small inputs through the code paths used for large tables."""
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    """Write a dataset with fewer users and movies than deciles, folds or top-N positions."""
    tables = {name: rows[:5] for name, rows in awkward_tables.build_tables().items()}
    return write_tables(tmp_path_factory.mktemp("tiny"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize over the sample, edge-case (with large-table config) and empty datasets."""
    if request.param == "awkward_dir":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_tables(monkeypatch):
    """Capture the plan and rows of every table the test writes, including intermediate tables."""
    tables = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        tables.append(
            (get_executed_plan(writer._df), pq.read_table(path.removeprefix("file:")))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return tables
