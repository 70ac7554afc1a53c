import os

import pytest

from lodgelens.session import local_test_session


@pytest.fixture(scope="session")
def spark():
    return local_test_session("lodgelens-tests", cores=4)


@pytest.fixture(scope="session")
def root():
    return os.environ["TEST_DATA_DIR"]
