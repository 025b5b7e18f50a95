import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pharmaloom.session import build_session
from tests import catalogues
from tests.support import Catalogue, as_if_large


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    with as_if_large(spark):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated(data_dir) -> Catalogue:
    return Catalogue(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Catalogue:
    return catalogues.write(
        tmp_path_factory.mktemp("awkward"), **catalogues.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Catalogue:
    return catalogues.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward", "empty"])
def catalogue(request) -> Catalogue:
    """Parametrize over all test catalogues. The edge-case one uses the large-input code paths."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(request.param)
