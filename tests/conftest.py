import math
import os
import datetime as dt

import duckdb
import pytest

from vigil.session import build_session

TABLES = ["check_log", "monitor_config", "api_catalog", "landing_files", "http_responses"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="vigil-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    # Small copy of the tables with nulls, repeated rows and repeated keys.
    return os.path.join(data_root, "odd")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def as_bag(rs):
    return sorted(rs, key=lambda r: tuple((x is None, str(x)) for x in r))
