import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from topicflow.session import build_session
    s = build_session("topicflow-tests", master="local[8]", shuffle_partitions=8,
                      extra={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="topicflow-tests-"))
    yield s
    s.stop()


@pytest.fixture
def tmp_tables(tmp_path):
    """A fresh folder for tables a test builds (work folders go next to it)."""
    folder = tmp_path / "tables"
    folder.mkdir()
    return str(folder)
