"""Plan shape of the daily-data jobs, and the keyed writes of the table store."""

from __future__ import annotations

import re
import tempfile

from tessera.plans import risk
from tessera.sources.store import TableStore
from tessera.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_jobs_stay_in_the_jvm_and_partition_windows(spark, sf_dir):
    w = Warehouse(spark, sf_dir, materialize=False)
    for df in (w.clean_prices, w.daily_betas, w.monthly_returns):
        plan = _plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
        for line in plan.splitlines():
            if "Window [" not in line:
                continue
            # A window prints as "Window [functions], [partition keys], [ordering]";
            # the partition list is the first list after the last function alias.
            tail = line[line.rfind(" AS "):]
            m = re.search(r"\], \[([^\[\]]*)\]", tail)
            assert m and m.group(1).strip(), f"window without a partition key: {line.strip()[-200:]}"


def test_betas_sort_the_rows_once(spark):
    """Every further sort in the stage would hold all rows of a task once more."""
    clean = spark.createDataFrame([], "asset_id string, date date, adjusted_close double, daily_return double")
    venues = spark.createDataFrame([], "exchange_code string, beta_region string")
    market = spark.createDataFrame([], "region string, date date, rf double, r3_mkt double, sigma_m double")
    # Empty local tables would be optimized away; those of an RDD stay in the plan.
    clean, venues, market = (spark.createDataFrame(df.rdd, df.schema) for df in (clean, venues, market))
    plan = _plan(risk.daily_betas(clean, venues, market))
    assert len(re.findall(r"\bSort \[asset_id", plan)) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    plan = _plan(Warehouse(spark, sf_dir, materialize=False).raw_prices)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "bars.parquet" in line)
    assert "PushedFilters: [IsNotNull(date)" in scan and "ReadSchema" in scan


def test_scoped_overwrite_empties_a_scope(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tessera-store-test-"))
    old = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "venue string, x int")
    store.overwrite("panel", old)
    new = spark.createDataFrame([("B", 30)], "venue string, x int")
    scopes = spark.createDataFrame([("A",), ("B",)], "venue string")
    store.overwrite_scope("panel", new, "venue", scopes)
    assert sorted(tuple(r) for r in store.read("panel").collect()) == [("B", 30)]


def test_upsert_replaces_keys_and_keeps_others(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tessera-store-test-"))
    store.upsert("t", spark.createDataFrame([("k", 1), ("m", 2)], "key string, v int"), ["key"])
    store.upsert("t", spark.createDataFrame([("k", 9)], "key string, v int"), ["key"])
    store.upsert("t", spark.createDataFrame([("k", 9)], "key string, v int"), ["key"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [("k", 9), ("m", 2)]
