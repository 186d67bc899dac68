"""Shared fixtures: the Spark session and the input datasets that queries are tested against."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from evenkeel import settings
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparing import Tables
from tests.sessions import LOW_THRESHOLD_CONF, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    with create_local_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the broadcast and hot-key thresholds to simulate very large tables on a cluster."""
    with settings.overridden(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture
def reports(caplog) -> pytest.LogCaptureFixture:
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "evenkeel")
    return caplog


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(str(Path(os.environ["TEST_DATA_DIR"], "sf0.001")))


@pytest.fixture(scope="session")
def larger_sample() -> Tables:
    return Tables(str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    return Tables(
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return Tables(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request) -> Tables:
    """Parametrize over the datasets. The edge-case dataset uses the query plans for large data."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
