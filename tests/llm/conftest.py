import pytest

from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return sample_data_dir("sf0.01")
