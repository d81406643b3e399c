import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="groupstats-tests-")
    session = (SparkSession.builder.master("local[4]").appName("groupstats-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return DATA_ROOT


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("survey_responses", "partner_submissions", "pvalue_families"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)
                                        and not isinstance(v, float)) else v) for v in rec))
    return sorted(out, key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (a, e)
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                assert x == y, (a, e)


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return _sorted(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return _sorted(con.sql(sql).fetchall())
