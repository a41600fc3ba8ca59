import math
import os
import tempfile

import duckdb
import pytest

from fleetcast.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
FLEET_TABLES = ("telemetry", "errors", "maint", "failures", "machines", "readings", "flags")


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, "fleetcast-tests", "4g")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


def duck(base: str):
    con = duckdb.connect()
    for t in FLEET_TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(base, sql):
    con = duck(base)
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, base, sql, tol=1e-6):
    got = rows_of_spark(df)
    want = rows_of_sql(base, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
