"""Shared fixtures for the Spark session and test data."""

import os

import pytest
from pyspark.sql import SparkSession

from reelkin.operators import grouping
from reelkin.operators.matrix import RatingMatrix
from reelkin.session import build_session
from tests import samples
from tests.helpers import make_rating_matrix, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session that rejects implicit cross joins and uses a time zone far from UTC."""
    return build_session(
        "reelkin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path of the smallest generated dataset."""
    return _get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path of a generated dataset large enough for measuring accuracy."""
    return _get_generated_data_dir("sf0.01")


def _get_generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write an edge-case dataset with nulls, duplicates, ties, extreme IDs and malformed lines."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def worked_example(spark) -> RatingMatrix:
    """Build an eight-user rating matrix whose similarities and predictions are hand-computed."""
    return make_rating_matrix(spark, samples.EXAMPLE_RATINGS, samples.EXAMPLE_HOLDOUT)


@pytest.fixture(params=[grouping.HOT_GROUP_SIZE, 1], ids=["small groups", "hot groups"])
def any_group_size(request, monkeypatch) -> None:
    """Run a test with both the small-group and the hot-key query plans."""
    monkeypatch.setattr(grouping, "HOT_GROUP_SIZE", request.param)
