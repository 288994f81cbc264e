import os
from pathlib import Path

import pytest

from paychron.operators.ordered import MIN_SLICE_ROWS_SETTING
from paychron.session import build_session
from paychron.streaming.running import SMALL_BATCH_CONFIG_KEY

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Using only the C1 JIT compiler is faster for many tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "8",
            # DST and a half-hour offset expose results that wrongly depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_slices(settings):
    """Lower the thresholds so that a few rows exercise the hot-key and large-batch code paths."""
    settings({MIN_SLICE_ROWS_SETTING: "4", SMALL_BATCH_CONFIG_KEY: "0"})


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_path(request):
    if request.param == "sliced keys":
        request.getfixturevalue("small_slices")
