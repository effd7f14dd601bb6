from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_root) -> Path:
    return sample_root / "sf0.01"
