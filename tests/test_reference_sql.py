"""Each job with a reference statement must return the same rows as DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from tessera import jobs
from tessera.plans.reference_sql import REFERENCE_SQL
from tests.conftest import LANDED, assert_same_rows


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    yield con
    con.close()


def _duck_rows(con, sql, columns):
    df = con.execute(sql).df()
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False):
        row = []
        for v in rec:
            if isinstance(v, np.ndarray):
                v = tuple(v.tolist())
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
                if v.time() == dt.time(0) and v.tzinfo is None:
                    v = v.date()
            elif v is pd.NaT or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
                v = None
            row.append(v)
        out.append(tuple(row))
    return out


def _spark_rows(df):
    out = []
    for r in df.collect():
        row = []
        for v in r:
            if isinstance(v, dt.datetime) and v.time() == dt.time(0):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf_dir, duck, name):
    df = getattr(jobs, name)(spark, sf_dir)
    expected = _duck_rows(duck, REFERENCE_SQL[name], df.columns)
    assert_same_rows(_spark_rows(df), expected, name)
