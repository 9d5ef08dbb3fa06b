import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ledgerscore.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerscore.session import build_session
from tests.samples import make_dirty_tables, write_data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), **make_dirty_tables())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Lower the hot key threshold, disable automatic broadcast joins and use a non-UTC time zone."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with settings(spark, overrides):
        yield
