import os

import pytest

from clinicflow.session import build_session, shared_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(shuffle_partitions=8)
    shared_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)
