"""Shared fixtures for the Spark session and the input data folders."""

import sys

import pytest
from pyspark import cloudpickle

from regionrisk.session import build_session
from tests import odd_tables
from tests.support import data_folder

# Network stubs are defined in the tests, so pickle them by value to make them available on the executors.
cloudpickle.register_pickle_by_value(sys.modules["tests"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow a failed task one retry, since tasks are retried on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))
