import os
from contextlib import contextmanager

import pytest

from tallycast.session import CHECKPOINT_SETTING, build_session
from tallycast.sources import folders
from tallycast.workspace import Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_SETTING: str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Context manager that injects and expects a failure between writing and committing a table matching ``path``."""
    original_touch = folders.touch

    @contextmanager
    def inject_commit_failure(path=""):
        def touch_or_raise(spark, marker):
            if path in marker:
                raise RuntimeError("the job was stopped")
            original_touch(spark, marker)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was stopped"
        ):
            patch.setattr(folders, "touch", touch_or_raise)
            yield

    return inject_commit_failure


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with enough data to train every model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables covering edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def brief_dir(tmp_path_factory):
    """Directory of the edge-case tables with only four days of sales history."""
    tables = made_up.make_edge_case_tables() | {
        "invoice_lines": made_up.make_daily_lines("Aland", [1, 2, 3, 4])
    }
    return made_up.write_tables(tmp_path_factory.mktemp("brief"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
