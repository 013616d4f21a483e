import os

import pytest

from vesta.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", 4, extra={"spark.driver.memory": "4g"})


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
