import os
from pathlib import Path

import pytest

from millrace.operators.skew import MIN_SPLIT_ROWS_KEY
from millrace.session import get_session
from tests.support import setting
from tests.tricky_archive import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return get_session("millrace tests", settings)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_archive(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def tricky_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("tricky"), n_rows=240)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture
def split_hot_keys(spark):
    """Lower the skew threshold so that small inputs trigger hot-key splitting."""
    with setting(spark, MIN_SPLIT_ROWS_KEY, "1"):
        yield
