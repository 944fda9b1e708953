import pytest

from assayer.operators import slicing, tree_paths, tree_walk
from assayer.session import get_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = get_session("assayer tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables with skewed keys, duplicates, nulls and extreme values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task size limits so that a few hundred rows trigger skew handling."""
    monkeypatch.setattr(slicing, "SLICE_ROWS", 32)
    monkeypatch.setattr(tree_paths, "TASK_NODES", 100)
    monkeypatch.setattr(tree_walk, "TILE_PAIRS", 100)
    monkeypatch.setattr(tree_walk, "TILE_TREES", 2)
    monkeypatch.setattr(tree_walk, "TILE_NODES", 40)
