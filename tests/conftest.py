import os
from pathlib import Path

import pytest

from foliotrail.session import build_session
from tests.support.odd_book import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", {"spark.log.level": "ERROR"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset with ties, nulls, duplicates and malformed files, and return its path."""
    dataset_dir = tmp_path_factory.mktemp("odd-book")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request) -> str:
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("sample_root") / "sf0.001")
