"""Shared fixtures: one local Spark session, DuckDB views and a result comparer.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from isobar.session import build_session
from isobar.sources.tables import TABLES

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "isobar-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="isobar-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return [_norm(x) for x in list(v)]
    if type(v).__module__ == "numpy":
        return v.item()
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = {}
        for c, v in zip(cols, row):
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            rec[c] = _norm(v)
        out.append(rec)
    return out


def assert_same(actual: list[dict], expected: list[dict], key: list[str], tol: float = 1e-6) -> None:
    def k(r):
        return tuple((r[c] is None, str(r[c])) for c in key)

    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_sorted = sorted(actual, key=k)
    e_sorted = sorted(expected, key=k)
    for a, e in zip(a_sorted, e_sorted):
        assert set(a.keys()) == set(e.keys()), f"columns {sorted(a)} != {sorted(e)}"
        for c in e:
            assert _close(a[c], e[c], tol), f"{c}: {a[c]!r} != {e[c]!r} in {e}"
