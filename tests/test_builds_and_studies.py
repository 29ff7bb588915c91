"""Stored builds, reports and studies against hand-worked and brute-force results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tessera import jobs
from tessera.plans import builds, fundamentals, gates, screens, studies
from tessera.sources.store import new_store
from tessera.warehouse import Warehouse


def months(n: int) -> list[dt.date]:
    return [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_factor_exposures_equal_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.04, (40, 3))
    y = 0.01 + x @ [1.1, -0.4, 0.7] + rng.normal(0, 0.01, 40)
    factors = [(m, "monthly", r, "FF3", f, float(v)) for r in ("US", "Global") for m, row in zip(months(40), x)
               for f, v in zip(studies.FACTORS, row)]
    factors = spark.createDataFrame(factors, "date date, frequency string, region string, model string, factor_name string, value double")
    venues = spark.createDataFrame([("AA", "US"), ("BB", "Nowhere"), ("CC", None)], "exchange_code string, beta_region string")
    rows = [(f"{v}:X:equity", v, m, "clean", 0.0, float(r)) for v in ("AA", "BB", "CC") for m, r in zip(months(40), y)]
    rows += [("AA:SHORT:equity", "AA", m, "clean", 0.0, 0.1) for m in months(23)]
    panel = spark.createDataFrame(rows, "asset_id string, exchange_code string, month date, data_quality_flag string, return_local double, excess_return_usd double")
    got = {r.asset_id: r for r in studies.factor_exposures(panel, venues, factors).collect()}
    assert {k: r.region for k, r in got.items()} == {"AA:X:equity": "US", "BB:X:equity": "Global", "CC:X:equity": "Global"}

    design = np.column_stack([np.ones(40), x])
    coef, residual, _, _ = np.linalg.lstsq(design, y, rcond=None)
    error = np.sqrt(residual[0] / 36 * np.linalg.inv(design.T @ design)[0, 0])
    r = got["AA:X:equity"]
    assert [r.alpha, r.beta_mkt, r.beta_smb, r.beta_hml] == pytest.approx(coef.tolist(), rel=1e-9)
    assert r.r2 == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    assert r.t_alpha == pytest.approx(coef[0] / error, rel=1e-9)


def test_momentum_needs_eleven_months_and_ties_follow_the_id(spark):
    rows = [(f"A{i}", m, 0.01 * i if i else 0.01, 0.0, 1.0, "clean") for i in range(5) for m in months(14) if (i, m.month, m.year) != (4, 3, 2015)]
    panel = spark.createDataFrame(rows, "asset_id string, month date, return_usd double, return_local double, beta_local double, data_quality_flag string")
    screen = spark.createDataFrame([(f"A{i}", True) for i in range(5)], "asset_id string, is_common_equity boolean")
    caps = spark.createDataFrame([("A0", months(14)[1], 5.0)], "asset_id string, month date, mktcap_beg double")
    got = {(r.signal, r.month): r for r in studies.signal_portfolios(panel, screen, caps).collect()}
    # A4 lacks March 2015, so only four stocks have momentum and the month has no row.
    assert not [k for k in got if k[0] in ("momentum", "size")]
    last = got["reversal", months(14)[13]]
    assert (last.n, last.low_return, last.high_return) == (5, pytest.approx(0.01), pytest.approx(0.04))
    beta = got["beta", months(14)[13]]  # equal betas: the ids decide
    assert (beta.low_return, beta.high_return) == (pytest.approx(0.01), pytest.approx(0.04))


def test_vintages_name_every_kind_of_change(spark):
    early, late = dt.datetime(2025, 1, 5), dt.datetime(2026, 1, 5)
    bars = [("A", dt.date(2024, 1, 2), 10.0, early), ("A", dt.date(2024, 1, 3), 11.0, early), ("A", dt.date(2024, 1, 3), 12.0, late),
            ("A", dt.date(2024, 2, 1), 10.0, early), ("A", dt.date(2024, 2, 1), -1.0, late),
            ("A", dt.date(2024, 3, 1), 10.0, early), ("A", dt.date(2024, 4, 1), 10.0, late)]
    bars = [(a, d, p, p, p, p, p, 1, i, t) for i, (a, d, p, t) in enumerate(bars)]
    schema = "asset_id string, date date, open double, high double, low double, close double, adjusted_close double, volume long, batch_id long, landed_at timestamp_ntz"
    got = studies.vintage_compare(spark.createDataFrame(bars, schema), dt.datetime(2025, 12, 1))
    assert {r.month.month: r.change for r in got.collect()} == {1: "revised", 2: "removed", 3: "same", 4: "added"}


def test_screen_counts_and_source_digests_have_all_rows(spark):
    rows = spark.createDataFrame([("A", 5), ("A", 1), ("B", 1), ("B", 0)], "asset_id string, flags int")
    got = {r.screen: (r.bit, r.n_rows, r.n_instruments, r.share) for r in screens.screen_counts(rows).collect()}
    assert got == {"low_price": (1, 3, 2, 0.75), "reversal": (2, 0, 0, 0.0), "extreme": (4, 1, 1, 0.25), "stale": (8, 0, 0, 0.0)}
    empty = screens.screen_counts(rows.limit(0)).collect()
    assert [(r.n_rows, r.share) for r in empty] == [(0, None)] * 4

    manifest = spark.createDataFrame([("fundamentals", "f" * 64), ("fundamentals", "f" * 64)], "source string, sha256 string")
    got = {r.source: (r.n_payloads, r.n_distinct, int(r.digest)) for r in fundamentals.manifest_source_hashes(manifest).collect()}
    assert got == {"fundamentals": (2, 1, 2 * (16**15 - 1)), "macro_series": (0, 0, 0)}


def test_one_venue_builds_alone_and_leaves_the_others(spark, sf_dir):
    store = new_store(spark, "research-test")
    all_rows = {tuple(r) for r in builds.research_build(Warehouse(spark, sf_dir), store).collect()}
    venue = next(r[1] for r in sorted(all_rows) if r[0] == "panel_build")
    before = store.read("clean_prices").count()
    again = {tuple(r) for r in builds.research_build(Warehouse(spark, sf_dir), store, [venue]).collect()}
    assert again == all_rows
    assert store.read("clean_prices").count() == before


def test_second_fundamentals_load_and_log_change_nothing(spark, sf_dir):
    w, store = Warehouse(spark, sf_dir), new_store(spark, "load-test")
    first = {tuple(r) for r in builds.download_fundamentals(w, store).collect()}
    assert {tuple(r) for r in builds.download_fundamentals(w, store).collect()} == first
    log = builds.ingest_log(w, store).collect()
    assert len({(r.data_type, r.asset_id) for r in log}) == len(log) > 0
    assert all(r.status != "ok" for r in builds.ingest_log(w, store).collect())


def test_own_factors_against_published_ones(spark):
    rng = np.random.default_rng(8)
    ret, cap = rng.normal(0.01, 0.05, (12, 10)), rng.uniform(1, 100, (12, 10))
    book = cap * rng.uniform(0.1, 2, (12, 10))
    rf = 0.002
    own = []
    for r, c, b in zip(ret, cap, book):
        mean = lambda chosen: np.average(r[chosen], weights=c[chosen])
        small, value = c <= np.median(c), b / c
        low, high = np.quantile(value, [0.3, 0.7])
        own.append((mean(c > 0) - rf, mean(small) - mean(~small), mean(value >= high) - mean(value <= low)))
    # The published market equals the own one, size is its mirror image, and value has noise in it.
    noisy = np.array(own)[:, 2] + rng.normal(0, 0.03, 12)
    published = [(m, "US", "FF3", "monthly", name, float(v)) for m, o, n in zip(months(12), own, noisy)
                 for name, v in (("mkt_rf", o[0]), ("smb", -o[1]), ("hml", n))]
    published.append((months(1)[0], "Europe", "FF3", "monthly", "mkt_rf", 9.0))
    ids = [(m, i, f"USX:T{i}:equity") for m in range(12) for i in range(10)]
    panel = [(a, "USX", months(12)[m], "clean", float(ret[m, i]), float(ret[m, i]), float(ret[m, i] - rf)) for m, i, a in ids]
    panel.append(("LSE:T:equity", "LSE", months(1)[0], "clean", 5.0, 5.0, 5.0))
    got = {r.factor_name: r for r in gates.factor_reconstruction(
        spark.createDataFrame(panel, "asset_id string, exchange_code string, month date, data_quality_flag string, return_local double, return_usd double, excess_return_usd double"),
        spark.createDataFrame([(a, months(12)[m], float(cap[m, i])) for m, i, a in ids], "asset_id string, month date, mktcap_beg double"),
        spark.createDataFrame([(a, months(12)[m], float(book[m, i])) for m, i, a in ids], "asset_id string, month date, book_equity double"),
        spark.createDataFrame(published, "date date, region string, model string, frequency string, factor_name string, value double"),
    ).collect()}
    expected = {"mkt_rf": 1.0, "smb": -1.0, "hml": np.corrcoef(np.array(own)[:, 2], noisy)[0, 1]}
    assert {k: r.corr for k, r in got.items()} == pytest.approx(expected, rel=1e-9)
    assert {k: (r.n_months, r.passed) for k, r in got.items()} == {k: (12, v >= 0.95) for k, v in expected.items()}


def test_audit_stores_its_report(spark, sf_dir):
    store = new_store(spark, "audit-test")
    rows = {r.criterion: r for r in jobs.benchmark_audit(spark, sf_dir, store).collect()}
    assert set(rows) == {"integrity", "anchor", "vendor_returns", "delisting_bias", "coverage", "verdict"}
    failed = [r for c, r in rows.items() if c != "verdict" and r.passed is False]
    assert rows["verdict"].n == len(failed) and rows["verdict"].passed == (not failed)
    assert store.read("criteria").count() == 5
    assert {r.factor_name for r in store.read("factor_correlations").collect()} <= {"mkt_rf", "smb", "hml"}
    sources = {r.source: r.n_rows for r in store.read("source_digests").collect()}
    bars = spark.read.parquet(f"{sf_dir}/bars.parquet")
    assert sources["bars"] == bars.count() and set(sources) <= set(jobs.AUDITED_SOURCES)
