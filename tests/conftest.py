import os

import pytest
from pyspark.sql import SparkSession

from holdfast.session import build_session
from holdfast.sources.schemas import TABLE_SCHEMAS
from tests import odd_tables
from tests.support import get_data_dir, append_input_file

# Small inputs would be coalesced into one partition. These settings force multiple partitions and
# shuffle joins, as on a cluster. The non-UTC time zone exposes any date not computed in UTC.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.driver.memory": "4g",
    "spark.holdfast.training.minTasks": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            **TEST_SPARK_CONF,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_data() -> str:
    """Return a data directory with enough customers to train a near-optimal model."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_tables.build_tables().items():
        append_input_file(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def damaged_data() -> str:
    """Return the path to a copy of the small tables with nulls, duplicate rows and duplicate keys. Skip if missing."""
    if not os.path.isdir(data_dir := get_data_dir("odd")):
        pytest.skip("There is no damaged copy of the tables.")
    return data_dir


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        append_input_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    previous_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in previous_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
