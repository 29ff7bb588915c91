"""Jobs whose result is not one exact table, checked against their stated rules."""

from __future__ import annotations

import datetime as dt
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans import identity, research
from tessera.sources.landed import LANDED_SCHEMAS
from tessera.streaming import loads
from tessera.warehouse import Warehouse


def test_approx_breadth_within_tolerance(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    approx = {(r.exchange_code, r.month): (r.n_rows, r.n_assets) for r in jobs.approx_monthly_breadth(spark, sf_dir).collect()}
    j = w.raw_prices.filter(F.col("date").isNotNull()).join(w.dim_asset.select("asset_id", "exchange_code"), "asset_id")
    exact = j.groupBy("exchange_code", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("asset_id").alias("d")
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        n_rows, n_assets = approx[(r.exchange_code, r.month)]
        assert n_rows == r.n
        assert n_assets == r.d if r.d < 10 else abs(n_assets - r.d) <= 0.05 * r.d


def test_approx_quantiles_rank_error(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    got = jobs.approx_return_quantiles(spark, sf_dir).collect()
    per_month = {}
    for r in w.panel.filter(F.col("return_local").isNotNull()).select("month", "return_local").collect():
        per_month.setdefault(r.month, []).append(r.return_local)
    assert len(got) == 7 * len(per_month)
    for r in got:
        xs = per_month[r.month]
        assert r.n == len(xs) and r.value in xs
        rank = sum(1 for x in xs if x <= r.value)
        assert abs(rank - r.p * r.n) <= 0.01 * r.n + 1


def test_return_quantiles_brute_force(spark, sf_dir):
    w = Warehouse(spark, sf_dir)
    xs = sorted(r[0] for r in research.research_returns(w.panel).collect())
    n = len(xs)
    mu, sd = statistics.fmean(xs), statistics.pstdev(xs)
    got = jobs.return_quantiles(spark, sf_dir).orderBy("i").collect()
    assert len(got) == 2000
    for r in got[::97]:
        rank = (r.i * (n - 1)) // 1999
        assert r.rank == rank and r.sample_value == xs[rank]
        assert r.normal_quantile == pytest.approx(mu + sd * statistics.NormalDist().inv_cdf((rank + 0.5) / n), rel=1e-9)


def _split_into_files(spark, src: str, dest: str, parts: int) -> None:
    df = spark.read.schema(LANDED_SCHEMAS["bars"]).parquet(src)
    df.repartition(parts).write.mode("overwrite").parquet(dest)


def test_bars_stream_restart_is_exactly_once(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="tessera-stream-test-")
    # Two landing folders: the stream first sees half the files, then all of them.
    landed_all = os.path.join(base, "all")
    _split_into_files(spark, os.path.join(sf_dir, "bars.parquet"), landed_all, 6)
    files = sorted(f for f in os.listdir(landed_all) if f.endswith(".parquet"))
    root = os.path.join(base, "root")
    os.makedirs(os.path.join(root, "bars.parquet"))
    for f in files[:3]:
        os.link(os.path.join(landed_all, f), os.path.join(root, "bars.parquet", f))
    folder = os.path.join(base, "state")
    loads.bars_stream_ingest(spark, root, folder=folder, max_files=1)
    for f in files[3:]:
        os.link(os.path.join(landed_all, f), os.path.join(root, "bars.parquet", f))
    table, _ = loads.bars_stream_ingest(spark, root, folder=folder, max_files=1)
    again, _ = loads.bars_stream_ingest(spark, root, folder=folder, max_files=1)
    expected = Warehouse(spark, sf_dir).raw_prices
    assert table.count() == expected.count() == again.count()
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_entity_resolution_identity_cases(spark):
    iv = spark.createDataFrame(
        [
            # Ticker reused after a long gap under a new ISIN: two entities.
            ("X:OLD:equity", 1, dt.date(2000, 1, 1), dt.date(2005, 1, 1), "XX0000000001"),
            ("X:OLD:equity", 2, dt.date(2010, 1, 1), dt.date(2015, 1, 1), "XX0000000002"),
            # Rename: a new ticker with the same ISIN continues the entity.
            ("X:AAA:equity", 1, dt.date(2000, 1, 1), dt.date(2008, 1, 1), "XX0000000003"),
            ("X:BBB:equity", 1, dt.date(2008, 1, 2), dt.date(2015, 1, 1), "XX0000000003"),
            # An ISIN-less middle interval must not bridge two ISINs.
            ("X:MID:equity", 1, dt.date(2000, 1, 1), dt.date(2001, 1, 1), "XX0000000004"),
            ("X:MID:equity", 2, dt.date(2002, 1, 1), dt.date(2003, 1, 1), None),
            ("X:MID:equity", 3, dt.date(2004, 1, 1), dt.date(2005, 1, 1), "XX0000000005"),
        ],
        "asset_id string, interval_no int, first_date date, last_date date, isin string",
    )
    e = {(r.asset_id, r.interval_no): r.entity_id for r in identity.entity_resolution(iv).collect()}
    assert e[("X:OLD:equity", 1)] != e[("X:OLD:equity", 2)]
    assert e[("X:AAA:equity", 1)] == e[("X:BBB:equity", 1)]
    assert e[("X:MID:equity", 1)] != e[("X:MID:equity", 3)]


def test_primary_line_per_entity_and_one_company(spark):
    ent = spark.createDataFrame(
        [("X:ACME.A:equity", 1, "e1"), ("X:ACME.B:equity", 1, "e2"), ("X:ACME.C:equity", 1, "e2")],
        "asset_id string, interval_no int, entity_id string",
    )
    dim = spark.createDataFrame(
        [(f"X:ACME.{c}:equity", "X", f"Acme Corp Class {c}", "US") for c in "ABC"],
        "asset_id string, exchange_code string, name string, country_domicile string",
    )
    venues = spark.createDataFrame([("X", "US")], "exchange_code string, country_iso2 string")
    raw = spark.createDataFrame(
        [("X:ACME.A:equity", 10.0, 100), ("X:ACME.B:equity", 10.0, 5), ("X:ACME.C:equity", 10.0, 4)],
        "asset_id string, close double, volume bigint",
    )
    out = {r.asset_id: r for r in identity.primary_listing(ent, dim, venues, raw).collect()}
    assert len({r.company_id for r in out.values()}) == 1
    assert [out[f"X:ACME.{c}:equity"].is_primary for c in "ABC"] == [True, True, False]
