import os
from pathlib import Path

import pytest

from quarterclose.plans import calendar
from quarterclose.session import build_session
from tests.support.builders import SCHEMAS, write_tables
from tests.support.odd_tables import make_edge_case_tables
from tests.support.settings import CLUSTER_LIKE_SETTINGS


@pytest.fixture(scope="session", autouse=True)
def fixed_clock():
    """Pin the clock to the dates that the sample tables and the SQL assume."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(calendar.RUN_DATE_ENV_VAR, "2026-06-30")
        patch.setenv(calendar.PREVIOUS_CLOSE_ENV_VAR, "2025-08-31")
        patch.setenv(calendar.RUN_TIMESTAMP_ENV_VAR, "2025-12-01T12:00:00")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        # Many tests run the same job, so cache the generated code to avoid recompiling it.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Run one test with ``CLUSTER_LIKE_SETTINGS``."""
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Provide the sample tables with default settings, then the edge-case tables with cluster-like settings."""
    if request.param == "odd":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
