"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

LANDED = [
    "venues", "listings", "bars", "bulk_quotes", "splits", "dividends", "fx_quotes", "factor_files",
    "fundamentals", "macro_series", "download_log", "delistings", "venue_calendar", "factor_archives", "vendor_series",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, os.environ.get("TEST_SF", "sf0.001"))


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield s
    s.stop()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _coarse(v):
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"))
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (3, str(v))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, label=""):
    """Same multiset of rows, floats equal to about nine significant digits."""
    a, e = rows_multiset(actual), rows_multiset(expected)
    if a == e:
        return
    ra = sorted(list(a.elements()), key=lambda r: tuple(_coarse(x) for x in r))
    re_ = sorted(list(e.elements()), key=lambda r: tuple(_coarse(x) for x in r))
    if len(ra) == len(re_) and all(_close(x, y) for x, y in zip(ra, re_)):
        return
    only_a = list((a - e).elements())[:5]
    only_e = list((e - a).elements())[:5]
    raise AssertionError(f"{label}: {len(ra)} vs {len(re_)} rows\nonly job: {only_a}\nonly SQL: {only_e}")
