"""Hand-sized cases with known answers, one per rule that is easy to get wrong."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.params import PanelSettings
from tessera.plans import clean, factors, fundamentals, gates, ingest, pit, quality, returns, risk, screens, universe, worklists
from tessera.sources.landed import LANDED_SCHEMAS
from tessera.sources.legacy import exported_rows, import_exports
from tessera.sources.store import new_store
from tessera.streaming import loads
from tessera.streaming.changelog import changelog_sink, read_current

D = dt.date


def _dim(spark, rows):
    cols = universe.DIM_ASSET_COLUMNS
    full = []
    for asset_id, exchange, currency in rows:
        full.append((asset_id, asset_id.split(":")[1], exchange, None, "n", "equity", "Common Stock", currency,
                     None, True, "t", D(2024, 1, 1), D(2024, 1, 1)))
    schema = ", ".join(f"{c} {'boolean' if c == 'is_active' else 'date' if c in ('first_seen', 'last_seen') else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def _raw(spark, asset_id, series):
    """Raw price rows (date, close) with adjusted close equal to close."""
    return spark.createDataFrame(
        [(asset_id, d, None, None, None, c, c, 100) for d, c in series],
        "asset_id string, date date, open double, high double, low double, close double, adjusted_close double, volume bigint",
    )


def test_clean_flags_and_returns(spark):
    days = [D(2020, 1, i) for i in range(1, 8)]
    raw = _raw(spark, "X:A:equity", list(zip(days, [10.0, None, 0.0, 30.0, 91.0, 99000.0, 99001.0])))
    out = clean.clean_prices(raw, _dim(spark, [("X:A:equity", "X", "USD")])).orderBy("date").collect()
    assert [r.return_flag for r in out] == ["clean", "clean", "extreme", "extreme", "sentinel"]
    assert out[0].daily_return is None and out[1].daily_return == pytest.approx(2.0)


def test_calendar_fills_weekend(spark):
    raw = _raw(spark, "X:A:equity", [(D(2024, 1, 5), 1.0), (D(2024, 1, 8), 1.0)])
    cal = clean.trading_calendar(raw, _dim(spark, [("X:A:equity", "X", "USD")])).orderBy("date").collect()
    assert [r.is_trading_day for r in cal] == [True, False, False, True]


def test_monthly_returns_within_month_and_fx(spark):
    a = [(D(2020, 1, 2), 100.0), (D(2020, 1, 30), 110.0), (D(2020, 2, 3), 121.0), (D(2020, 2, 27), 121.0), (D(2020, 3, 2), 130.0)]
    raw = _raw(spark, "L:G:equity", a)
    dim = _dim(spark, [("L:G:equity", "L", "GBX")])
    fx = spark.createDataFrame(
        [(D(2020, 1, 2), "GBP", "USD", 1.0, None), (D(2020, 1, 30), "GBP", "USD", 1.05, None),
         (D(2020, 1, 2), "EUR", "USD", 1.0, None), (D(2020, 1, 30), "EUR", "USD", 1.10, None)],
        "date date, base_currency string, quote_currency string, rate double, log_return double",
    )
    m = returns.monthly_returns(clean.clean_prices(raw, dim), dim, fx).orderBy("month").collect()
    assert [round(r.return_local, 12) for r in m] == [0.1, 0.0, 0.0]
    assert m[0].return_usd == pytest.approx(0.155) and m[0].return_eur == pytest.approx(0.05)
    assert m[1].return_usd is None and m[1].return_eur is None


def test_liquidity_statistics(spark):
    raw = spark.createDataFrame(
        [("X:A:equity", D(2020, 1, d), c, c, v) for d, c, v in [(2, 1.0, 10), (3, 2.0, None), (6, 4.0, 20), (7, 9.0, 30)]],
        "asset_id string, date date, close double, adjusted_close double, volume bigint",
    ).select("asset_id", "date", F.lit(None).cast("double").alias("open"), F.lit(None).cast("double").alias("high"),
             F.lit(None).cast("double").alias("low"), "close", "adjusted_close", "volume")
    m = returns.local_monthly(clean.clean_prices(raw, _dim(spark, [("X:A:equity", "X", "USD")]))).collect()[0]
    assert (m.median_price_local, m.mean_volume, m.trading_days) == (3.0, 20.0, 4)


def test_monthly_rf_is_a_sum_with_ff3_first(spark):
    rows = [(D(2020, 1, d), "daily", "US", model, "rf", 0.0001) for d in range(1, 21) for model in ("FF3", "FF5")]
    f = spark.createDataFrame(rows, "date date, frequency string, region string, model string, factor_name string, value double")
    got = factors.monthly_rf(f).collect()
    assert len(got) == 1 and got[0].rf_month == pytest.approx(0.002)


def test_small_window_betas(spark):
    mkt = [0.01, -0.02, 0.03, 0.01, -0.01, 0.02]
    days = [D(2020, 1, d) for d in range(1, 7)]
    f = spark.createDataFrame(
        [(d, "daily", "Global", "FF3", n, v) for d, m in zip(days, mkt) for n, v in (("mkt_rf", m), ("rf", 0.0))],
        "date date, frequency string, region string, model string, factor_name string, value double",
    )
    venues = spark.createDataFrame([("X", None)], "exchange_code string, beta_region string")
    market = factors.market_series(f, venues, vol_window=3, vol_min=3)
    # The asset also has a price the day before the market series starts, so
    # that every market day carries an asset return.
    price, series = 100.0, [(D(2019, 12, 31), 100.0)]
    for d, m in zip(days, mkt):
        price *= (1 + m) ** 2
        series.append((d, price))
    dim = _dim(spark, [("X:A:equity", "X", "USD")])
    cl = clean.clean_prices(_raw(spark, "X:A:equity", series), dim)
    s = PanelSettings(vol_window=3, vol_min=3, corr_window=4, corr_min=3)
    b = risk.daily_betas(cl, venues, market, s).orderBy("date").collect()
    assert [r.beta_local for r in b[:4]] == [None] * 4
    assert [round(r.rho_im, 9) for r in b[4:]] == [1.0, 1.0]
    assert [round(r.beta_local, 6) for r in b[4:]] == [1.612020, 1.605151]


def test_flat_price_gives_null_correlation(spark):
    days = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    f = spark.createDataFrame(
        [(d, "daily", "Global", "FF3", n, v) for i, d in enumerate(days) for n, v in (("mkt_rf", 0.01 * ((-1) ** i)), ("rf", 0.0))],
        "date date, frequency string, region string, model string, factor_name string, value double",
    )
    venues = spark.createDataFrame([("X", None, False)], "exchange_code string, beta_region string, blacklisted boolean")
    dim = _dim(spark, [("X:A:equity", "X", "USD")])
    cl = clean.clean_prices(_raw(spark, "X:A:equity", [(d, 5.0) for d in days]), dim)
    s = PanelSettings(vol_window=3, vol_min=3, corr_window=4, corr_min=3)
    b = risk.daily_betas(cl, venues, factors.market_series(f, venues, 3, 3), s).collect()
    assert all(r.rho_im is None for r in b)


def test_quality_scores_example(spark):
    days = [D(2025, 1, 1) + dt.timedelta(days=i) for i in range(100)]
    flags = ["extreme", "extreme", "sentinel"] + ["clean"] * 97
    c = spark.createDataFrame([("X:A:equity", d, fl) for d, fl in zip(days, flags)], "asset_id string, date date, return_flag string")
    cal = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=i), "X", True) for i in range(200)],
                                "date date, exchange_code string, is_trading_day boolean")
    as_of = days[-1] + dt.timedelta(days=10)
    got = {r.dimension: r.score for r in quality.quality_scores(c, _dim(spark, [("X:A:equity", "X", "USD")]), cal, as_of).collect()}
    assert got == {"completeness": 0.5, "consistency": 0.9798, "timeliness": 0.8, "accuracy": 0.9, "depth": 0.1,
                   "total": 0.7049}


def test_fx_inverts_usd_based_quotes(spark):
    q = spark.createDataFrame(
        [("USD", "JPY", D(2020, 1, 2), 125.0, 126.0, 124.0, 125.0, None, 0, dt.datetime(2025, 1, 1))],
        LANDED_SCHEMAS["fx_quotes"],
    )
    cur = spark.createDataFrame([("JPY",)], "currency string")
    r = ingest.fx_ingest(q, cur).collect()[0]
    assert (r.base_currency, r.quote_currency) == ("JPY", "USD")
    assert r.close == pytest.approx(0.008) and r.high == pytest.approx(1 / 124.0) and r.adjusted_close is None


def test_factor_file_first_block_only(spark):
    lines = ["Made-up factor file for the test.", "", ",  Mkt-RF,  SMB,  HML,  RF",
             "202003, -13.35, 1, 2, 0.1", "", " Annual Factors: January-December", "2020, 5, 1, 2, 0.4"]
    files = spark.createDataFrame([("x.csv", "monthly", "US", "FF3", i + 1, s) for i, s in enumerate(lines)],
                                  LANDED_SCHEMAS["factor_files"])
    got = {r.factor_name: (r.date, r.value) for r in factors.factor_ingest(files).collect()}
    assert set(got) == {"mkt_rf", "smb", "hml", "rf"}
    assert got["mkt_rf"] == (D(2020, 3, 1), pytest.approx(-0.1335))


def test_split_total_return(spark):
    raw = _raw(spark, "X:A:equity", [(D(2020, 1, 2), 400.0), (D(2020, 1, 3), 101.0)])
    splits = spark.createDataFrame([("X:A:equity", D(2020, 1, 3), "4/1")], "asset_id string, date date, split_ratio string")
    divs = spark.createDataFrame([], "asset_id string, date date, value double, unadjusted_value double")
    r = pit.pit_total_return(raw, splits, divs).orderBy("date").collect()
    assert r[1].split_factor == 4.0 and r[1].total_return == pytest.approx(0.01)
    assert r[1].tr_index == pytest.approx(1.01)


def test_reversal_screen_nulls_both_returns(spark):
    c = spark.createDataFrame(
        [("X:A:equity", D(2020, 1, 1), 10.0, None), ("X:A:equity", D(2020, 1, 2), 40.0, 3.0),
         ("X:A:equity", D(2020, 1, 3), 10.0, -0.75)],
        "asset_id string, date date, close double, daily_return double",
    )
    r = screens.dynamic_screens(c).orderBy("date").collect()
    assert [x.screened_return for x in r] == [None, None, None]
    assert [x.flags & 2 for x in r] == [0, 2, 2] and r[1].flags & 4 == 4


def test_weekday_counts(spark):
    c = spark.createDataFrame(
        [("X:A:equity", D(2024, 1, 5), "clean"), ("X:A:equity", D(2024, 1, 10), "sentinel")],
        "asset_id string, date date, return_flag string",
    )
    r = gates.coverage_gate(c).collect()[0]
    assert (r.expected, r.n_rows, r.max_gap) == (4, 2, 2) and r.sentinel_share == 0.5


def test_legacy_csv_import(spark, tmp_path):
    # Made-up legacy exports for the test.
    (tmp_path / "u.csv").write_text("Code,Type,Isin,Name,Currency,home_category,is_delisted,ticker_api\nAAA,Common Stock,,Alpha,USD,x,0,AAA.US\n")
    (tmp_path / "p.csv").write_text("ticker,date,close,adjusted_close,volume\nAAA,2020-01-02,10,9.5,100\nAAA,bad,1,1,1\n")
    (tmp_path / "s.csv").write_text("ticker,date,split_ratio\nAAA,2020-01-03,2/1\n")
    (tmp_path / "d.csv").write_text("ticker,date,value,currency,declaration_date,record_date,payment_date\nAAA,2020-01-04,0.5,USD,,,\n")
    from tessera.sources.legacy import legacy_csv_import

    t = legacy_csv_import(spark, *(str(tmp_path / f) for f in ("u.csv", "p.csv", "s.csv", "d.csv")))
    u = t["universe"].collect()[0]
    assert (u.asset_id, u.isin, u.is_active) == ("US:AAA:equity", None, True)
    assert [(r.asset_id, r.close, r.volume) for r in t["prices"].collect()] == [("US:AAA:equity", 10.0, 100)]
    assert t["splits"].count() == 1 and t["dividends"].collect()[0].value == 0.5


def test_exports_add_only_what_is_missing(spark):
    # Made-up export lines for the test: column orders differ, and one name holds a comma and quotes.
    files = {
        ("universe_combined.csv", 0): ["Code,Type,Isin,Name,Currency,home_category,is_delisted,ticker_api",
                                       'AAA,Common Stock,,"Alpha ""A"", Inc.",USD,US,True,AAA.X', "NA,ETF,,Nought,USD,US,False,", ",ETF,,,,,,"],
        ("daily_prices.csv", 0): ["ticker,date,close,adjusted_close,volume", "AAA,2020-01-02,10,9.5,1200.0",
                                  "AAA,2020-01-03,11,10.5,", "AAA,2020-02-30,1,1,1", ",2020-01-03,1,1,1"],
        ("daily_prices.csv", 1): ["date,close,adjusted_close,volume,ticker", "2020-01-02,77,77,7,AAA", "2020-01-06,12,11.5,5,AAA"],
        ("metadata_splits.csv", 0): ["ticker,date,split_ratio", "AAA,2020-01-03,2/1", "AAA,2020-01-03,3/1"],
        ("metadata_dividends.csv", 0): ["ticker,date,value,currency,declaration_date,record_date,payment_date"],
    }
    lines = [(f, e, n, t) for (f, e), text in files.items() for n, t in enumerate(text, 1)]
    lines = spark.createDataFrame(lines * 2, LANDED_SCHEMAS["legacy_files"])
    store = new_store(spark, "exports")
    known = {
        "universe": ([("X:NA:etf", None, True)], "asset_id string, name string, is_active boolean"),
        "price_history_ingest": ([("X:AAA:equity", D(2020, 1, 3), 11.0, 1)], "asset_id string, date date, close double, volume bigint"),
        "split_ingest": ([], "asset_id string, date date, split_ratio string"),
        "dividend_ingest": ([], "asset_id string, date date, value double, currency string"),
    }
    for name, (rows, schema) in known.items():
        store.overwrite(name, spark.createDataFrame(rows, schema))
    report = {r.table_name: (r.n_rows, r.n_keys, r.n_added) for r in import_exports(lines, store, "X").collect()}
    assert report == {"universe": (2, 2, 1), "prices": (4, 3, 2), "splits": (2, 1, 1), "dividends": (0, 0, 0)}
    u = {r.asset_id: (r.name, r.is_active) for r in store.read("universe").collect()}
    assert u == {"X:NA:etf": (None, True), "X:AAA:equity": ('Alpha "A", Inc.', False)}
    prices = [(r.date.day, r.close, r.volume) for r in store.read("price_history_ingest").orderBy("date").collect()]
    assert prices == [(2, 10.0, 1200), (3, 11.0, 1), (6, 12.0, 5)]
    assert store.read("split_ingest").first().split_ratio == "2/1"
    assert {r.n_added for r in import_exports(lines, store, "X").collect()} == {0}


def test_export_with_many_columns(spark):
    """A column far to the right is found; the text is made up for the test."""
    header = ",".join([*(f"extra{i}" for i in range(60)), "ticker", "date", "split_ratio"])
    lines = [("metadata_splits.csv", 1, 1, header), ("metadata_splits.csv", 1, 2, "," * 60 + "AAA,2020-01-02,3/1")]
    rows = exported_rows(spark.createDataFrame(lines, LANDED_SCHEMAS["legacy_files"]), "metadata_splits.csv").collect()
    assert [(r.ticker, r.split_ratio) for r in rows] == [("AAA", "3/1")]


def test_dropped_bars_are_counted_per_batch(spark, tmp_path):
    schema = LANDED_SCHEMAS["bars"]
    landed = dt.datetime(2024, 1, 1)
    for n_dropped in (1, 2, 0):
        days = [None] * n_dropped + [D(2024, 1, 2)]
        rows = [("X:A:equity", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1, landed) for d in days]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "bars.parquet"))
    _, folder = loads.bars_stream_ingest(spark, str(tmp_path), max_files=1)
    counts = [r.n_dropped for r in spark.read.parquet(f"{folder}/metrics").collect()]
    assert sorted(counts) == [0, 1, 2]


def test_weekend_row_does_not_break_a_gap(spark):
    c = spark.createDataFrame(
        [("X:A:equity", D(2024, 1, 3), "clean"), ("X:A:equity", D(2024, 1, 6), "clean"),
         ("X:A:equity", D(2024, 1, 10), "clean")],
        "asset_id string, date date, return_flag string",
    )
    r = gates.coverage_gate(c).collect()[0]
    # Missing stand-in days: Thu 4, Fri 5, Mon 8, Tue 9 -- one run of four.
    assert (r.expected, r.max_gap) == (6, 4)


def test_worklists_and_venues_can_be_narrowed(spark):
    dim = spark.createDataFrame(
        [("X:A:equity", "X", "equity"), ("X:B:fund", "X", "fund"), ("Y:C:equity", "Y", "equity")],
        "asset_id string, exchange_code string, asset_class string",
    )
    venues = spark.createDataFrame(
        [("X", True, 1), ("Y", False, None), ("Z", False, 2)], "exchange_code string, blacklisted boolean, tier int"
    )
    log = spark.createDataFrame([(a, "prices", "ok") for a in ("X:A:equity", "Y:C:equity")], "asset_id string, data_type string, status string")
    work = lambda df: sorted((r.data_type, r.asset_id) for r in df.collect())
    assert work(worklists.ingest_worklist(dim, venues, log, venue="X")) == [("fundamentals", "X:A:equity")]
    assert work(worklists.ingest_worklist(dim, venues, log, classes=["fund"])) == [("fundamentals", "X:B:fund")]
    assert {a for _, a in work(worklists.action_worklist(dim, venues, log))} == {"Y:C:equity"}
    assert {a for _, a in work(worklists.action_worklist(dim, venues, log, venue="X"))} == {"X:A:equity"}
    missing = ["exchange_name", "country_iso2", "country_name", "region", "default_currency", "timezone", "mic_code"]
    registry = venues.select("*", *[F.lit("").alias(c) for c in missing])
    codes = lambda **how: sorted(r.exchange_code for r in universe.dim_exchange(registry, **how).collect())
    assert codes() == ["X", "Y", "Z"] and codes(max_tier=2) == ["X", "Z"] and codes(codes=["Y"], max_tier=1) == ["Y"]


def test_names_can_be_screened_by_country(spark):
    dim = spark.createDataFrame(
        [("a", "Muster Genussscheine", "DE"), ("b", "Muster Genussscheine", "US"), ("c", "Muster AG", "DE")],
        "asset_id string, name string, country_domicile string",
    ).withColumn("vendor_type", F.lit("Common Stock"))
    found = screens.static_screen(dim, {"DE": {"GENUSS": "^GENUSSSCHEINE?$"}})
    assert {r.asset_id: r.screen_reason for r in found.collect()} == {"a": "GENUSS", "b": None, "c": None}


def test_market_moves_by_trading_days(spark):
    rows = [("G", D(2024, 1, d), d / 100, float(d), 1.0) for d in (4, 5, 8)]
    market = spark.createDataFrame(rows, "region string, date date, rf double, r3_mkt double, sigma_m double")
    moved = risk.shifted_market(market, 1).orderBy("date").collect()
    assert [(r.rf, r.r3_mkt) for r in moved] == [(0.04, None), (0.05, 4.0), (0.08, 5.0)]


def test_changelog_reads_the_last_snapshot_and_later_changes_only(spark, tmp_path):
    path = str(tmp_path / "changes")
    sink = changelog_sink(path, keys=["k"], every=4)
    for epoch in range(11):
        sink(spark.createDataFrame([(epoch % 3, epoch), (100 + epoch, epoch)], "k int, v int"), epoch)
    table = read_current(spark, path, ["k"], ["v"])
    wanted = {i: max(e for e in range(11) if e % 3 == i) for i in range(3)} | {100 + e: e for e in range(11)}
    assert {r.k: r.v for r in table.collect()} == wanted
    read = {f.rsplit("/", 2)[-2] for f in table.inputFiles()}
    assert read == {"7", "_epoch=8", "_epoch=9", "_epoch=10"}


def test_profile_of_the_latest_usable_document(spark):
    """Made-up documents: a broken later one, a section that is text, and numbers as text."""
    old = {"General": {"Name": "Old", "ISIN": "X1"}}
    new = {"General": {"Name": "Acme", "IPODate": "0000-00-00", "FullTimeEmployees": "N/A", "Sector": None},
           "Highlights": {"MarketCapitalization": "12.5", "PERatio": "-"}, "Valuation": "none"}
    rows = [("X:A:equity", dt.datetime(2025, 1, 1), json.dumps(old)), ("X:A:equity", dt.datetime(2025, 2, 1), json.dumps(new)),
            ("X:A:equity", dt.datetime(2025, 3, 1), json.dumps(new)[:-9]), ("X:B:equity", dt.datetime(2025, 1, 1), "[]")]
    found = fundamentals.profile_flatten(spark.createDataFrame(rows, LANDED_SCHEMAS["fundamentals"])).collect()
    assert len(found) == 1 and len(found[0]) == 2 + len(fundamentals.PROFILE_FIELDS)
    r = found[0]
    assert (r.name, r.isin, r.ipo_date, r.full_time_employees, r.sector, r.market_cap, r.pe_ratio) == ("Acme", None, None, None, None, 12.5, None)
    assert r.landed_at == dt.datetime(2025, 2, 1)
