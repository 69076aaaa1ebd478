import os
import tempfile

import duckdb
import pytest

from shoplake.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="shoplake-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplake-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="shoplake-test-")


def duck(export_dir: str):
    con = duckdb.connect()
    for f in os.listdir(export_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{export_dir}/{f}')")
    return con
