import os

import pytest

from canvass.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "canvass-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    checkpoint_root(session)  # the configured folder, or a fresh one when none is set
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
