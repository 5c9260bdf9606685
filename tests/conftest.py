from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverline.runtime import build_session

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a DST time zone; results must not depend on the session zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])
