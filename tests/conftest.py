import pytest

from tests.awkward import write_edge_case_dataset, write_empty_dataset
from tests.support import local_session, sample_data_dir


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_data_dir("sf0.001"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, datasets) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset directories."""
    return datasets[request.param]
