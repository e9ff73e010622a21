"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starsift.session import get_session
from tests import awkward, corpus
from tests.support import InputTablesFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.driver.memory": "3g",
        # The inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as on a cluster.
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session setting until the end of the test."""
    original_values = {}

    def override(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated tables, each with a few thousand reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case tables."""
    return awkward.write_edge_cases(
        InputTablesFixture(tmp_path_factory.mktemp("awkward") / "tables")
    )


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Return a directory with a learnable training set and a review store sampled with a different seed."""
    input_tables = InputTablesFixture(tmp_path_factory.mktemp("corpus") / "tables")
    input_tables.write("training_reviews", corpus.reviews())
    input_tables.write(
        "review_store",
        [{"review_id": row["row_id"], **row} for row in corpus.reviews(200, seed=2)],
    )
    return input_tables.path


@pytest.fixture
def tables(tmp_path) -> InputTablesFixture:
    """Return temporary input tables for the test to populate."""
    return InputTablesFixture(tmp_path / "tables")
