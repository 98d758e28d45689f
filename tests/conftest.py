import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from spanlake.session import build_session, temporary_settings
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.tables import Tables, write_archive, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn640m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Dates and hours must be computed in UTC even in a time zone with a fractional offset and daylight saving.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(
            temporary_settings(spark, overrides)
        )


@pytest.fixture(scope="session")
def sample():
    """Return the shared sample tables. Set TEST_DATA_SCALE to select a different scale factor directory."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Generate small tables in which nearly every row is an edge case. Set TEST_SEED to vary the data."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(int(os.environ.get("TEST_SEED", "1")))
    )


@pytest.fixture(scope="session")
def awkward_archive(awkward, tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("archive"),
        {file.path: file.content for file in awkward.archive_files},
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "sample", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)
