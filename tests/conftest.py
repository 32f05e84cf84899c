from __future__ import annotations

import os

import pytest

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    out = str(tmp_path_factory.mktemp("placelens-out"))
    s = (
        SparkSession.builder.master("local[4]")
        .appName("placelens-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.placelens.output.dir", out)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(out + "/checkpoints")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA, "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA, "odd")
