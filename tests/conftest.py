import os

import pytest

from barflow.session import local_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="barflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
