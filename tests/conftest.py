import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from rankflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    if not s.conf.get("rankflow.output.dir", None):
        s.conf.set("rankflow.output.dir", tempfile.mkdtemp(prefix="run-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
