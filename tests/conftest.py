"""Fixtures that provide the test SparkSession and force the query plans used for very large or skewed tables."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfrank.operators import text_index
from shelfrank.operators.partitioning import (
    BROADCAST_BYTES_SETTING,
    HEAVY_KEY_ROWS_SETTING,
)
from shelfrank.session import create_local_session

_LARGE_SCALE_CONFIG = {
    BROADCAST_BYTES_SETTING: "0",
    HEAVY_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session(cores=4, memory="4g")


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Disable broadcast joins and treat any key with even a few rows as skewed."""
    monkeypatch.setattr(text_index, "MAX_LISTED_TERMS", 0)
    for name, value in _LARGE_SCALE_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name in _LARGE_SCALE_CONFIG:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-table and large-table query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
