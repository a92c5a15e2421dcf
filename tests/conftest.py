import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from buzzlens.session import build_session

    scratch = tempfile.mkdtemp(prefix="buzzlens-test-")
    session = build_session("local[4]", "buzzlens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture()
def tables(spark, scratch):
    """Write the given tables, and the others empty."""
    from buzzlens.sources.tables import SCHEMAS

    def write(**rows):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(
                f"{scratch}/{name}.parquet")
        return scratch
    return write
