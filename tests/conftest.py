import pytest

from playframe.session import get_session
from tests.messy import generate_messy_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    """Parametrize a test over the sample and messy datasets."""
    return data_dir("sf0.01") if request.param == "sample" else messy_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
