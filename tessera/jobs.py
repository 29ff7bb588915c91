"""Named jobs: each takes a Spark session and the folder of landed inputs and
returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
:mod:`tessera.plans` and the table graph in :class:`tessera.warehouse.Warehouse`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.params import LEGACY_EXPORT_VENUE, PRICE_HISTORY_ASSET, RESEARCH_MONTH, RESEARCH_START, RESEARCH_VENUE
from tessera.plans import audit, builds, digests, factors, fixings, fundamentals, gates, identity, ingest, pit, quality, refresh, research, return_studies, risk, screens, stored_panel, studies, vintages, worklists
from tessera.sources.archives import archive_lines
from tessera.sources.commits import new_part_store
from tessera.sources.legacy import RAW_TABLES, import_exports
from tessera.sources.store import TableStore, new_store
from tessera.streaming import loads
from tessera.warehouse import Warehouse

#: Landed tables that the audit of a build rests on.
AUDITED_SOURCES = (
    "bars", "listings", "venues", "fx_quotes", "factor_files", "splits", "dividends", "delistings", "venue_calendar", "fundamentals",
)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# -- universe and raw loads ------------------------------------------------
def universe_build(spark: SparkSession, root: str) -> DataFrame:
    """Instrument dimension built from the landed symbol lists."""
    return _wh(spark, root).universe_built


def universe_special_lists(spark: SparkSession, root: str) -> DataFrame:
    """Currency, crypto, index and government-bond instruments (insert only)."""
    return _wh(spark, root).universe_special


def price_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily price table: first landing wins per (asset_id, date)."""
    return _wh(spark, root).raw_prices


def split_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw split table: first landing wins per (asset_id, date)."""
    return _wh(spark, root).raw_splits


def dividend_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw dividend table keyed (asset_id, date, value)."""
    return _wh(spark, root).raw_dividends


def fx_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw CCY/USD FX table for every needed currency."""
    return _wh(spark, root).raw_fx


def factor_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Long factor returns parsed from the landed factor files."""
    return _wh(spark, root).factors


def factor_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Factor returns from zipped releases, added to the stored factor table.

    Archives that cannot be read are listed in ``quarantined_archives``.
    """
    w, store = _wh(spark, root), new_store(spark, "factor-archives")
    store.overwrite("archive_lines", archive_lines(w.landed.factor_archives))
    lines = store.read("archive_lines")
    store.overwrite("quarantined_archives", lines.filter("reason is not null").select("file_name", "landed_at", "reason"))
    store.overwrite("released_factors", factors.archived_factors(lines.filter("reason is null")))
    store.overwrite("factor_ingest", w.factors)
    store.insert_if_absent("factor_ingest", store.read("released_factors"), factors.FACTOR_KEYS)
    return store.read("released_factors")


# -- cleaning, returns, risk, panel ---------------------------------------
def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily prices with returns and quality flags."""
    return _wh(spark, root).clean_prices


def clean_fx(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned daily FX rates with log returns."""
    return _wh(spark, root).clean_fx


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Inferred trading calendar per venue."""
    return _wh(spark, root).trading_calendar


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly local, USD and EUR returns with liquidity statistics."""
    return _wh(spark, root).monthly_returns


def market_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily market series per factor region."""
    return _wh(spark, root).market


def daily_betas(spark: SparkSession, root: str) -> DataFrame:
    """Rolling shrunk betas per instrument and day."""
    return _wh(spark, root).daily_betas


def monthly_beta(spark: SparkSession, root: str) -> DataFrame:
    """Month-end beta statistics per instrument."""
    return _wh(spark, root).monthly_betas


def panel_build(spark: SparkSession, root: str) -> DataFrame:
    """The 24-column monthly research panel."""
    return _wh(spark, root).panel


# -- quality ----------------------------------------------------------------
def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores per instrument and dimension."""
    return _wh(spark, root).quality_scores


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of quality scores per dimension."""
    return quality.quality_summary(_wh(spark, root).quality_scores)


# -- audit --------------------------------------------------------------------
def _stored_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "universe": w.dim_asset,
        "price_history_ingest": w.raw_prices,
        "split_ingest": w.raw_splits,
        "dividend_ingest": w.raw_dividends,
        "financials_load": w.financials,
        "earnings_load": w.earnings,
        "shares_outstanding_load": w.shares_outstanding,
        "insider_load": w.insiders,
        "etf_holdings_load": w.etf_holdings,
        "fx_ingest": w.raw_fx,
        "macro_ingest": w.macro,
        "factor_ingest": w.factors,
        "clean_prices": w.clean_prices,
        "clean_fx": w.clean_fx,
        "trading_calendar": w.trading_calendar,
        "panel_build": w.panel,
        "quality_scores": w.quality_scores,
        "download_log": w.landed.download_log,
    }


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every stored table of the build."""
    return audit.table_row_counts(_stored_tables(_wh(spark, root)))


def universe_summary(spark: SparkSession, root: str) -> DataFrame:
    """Instrument counts overall, per class and for the largest venues."""
    return audit.universe_summary(_wh(spark, root).dim_asset)


def audit_raw_prices(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the raw price table."""
    w = _wh(spark, root)
    return audit.audit_raw_prices(w.raw_prices, w.dim_asset)


def audit_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flag counts of the cleaned prices."""
    w = _wh(spark, root)
    return audit.audit_flag_counts(w.clean_prices, w.dim_asset)


def audit_corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Audit of splits and dividends."""
    w = _wh(spark, root)
    return audit.audit_corporate_actions(w.raw_splits, w.raw_dividends, w.dim_asset)


def audit_load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Download outcomes per data type."""
    return audit.audit_load_coverage(_wh(spark, root).landed.download_log)


def audit_fx_coverage(spark: SparkSession, root: str) -> DataFrame:
    """FX coverage per currency pair."""
    return audit.audit_fx_coverage(_wh(spark, root).raw_fx)


def audit_missing_fx(spark: SparkSession, root: str) -> DataFrame:
    """Instrument currencies without an FX series."""
    w = _wh(spark, root)
    return audit.audit_missing_fx(w.dim_asset, w.raw_fx)


def audit_factor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Factor coverage per region, model and frequency."""
    return audit.audit_factor_coverage(_wh(spark, root).factors)


def audit_panel(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the monthly panel."""
    return audit.audit_panel(_wh(spark, root).panel)


def audit_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of the critical audit checks.  The report with every section is stored beside it."""
    w, store = _wh(spark, root), new_store(spark, "audit-report")
    sections = {
        "universe": audit.universe_summary(w.dim_asset), "raw_prices": audit.audit_raw_prices(w.raw_prices, w.dim_asset),
        "clean_prices": audit.audit_flag_counts(w.clean_prices, w.dim_asset),
        "corporate_actions": audit.audit_corporate_actions(w.raw_splits, w.raw_dividends, w.dim_asset),
        "load_coverage": audit.audit_load_coverage(w.landed.download_log), "fx_coverage": audit.audit_fx_coverage(w.raw_fx),
        "missing_fx": audit.audit_missing_fx(w.dim_asset, w.raw_fx), "factors": audit.audit_factor_coverage(w.factors),
        "panel": audit.audit_panel(w.panel),
    }
    for name, section in sections.items():
        store.overwrite(name, section)
    found = {name: store.read(name) for name in sections}
    store.overwrite("verdict", audit.audit_verdict(found["raw_prices"], found["corporate_actions"], found["missing_fx"]))
    store.overwrite("report", audit.audit_report_lines(found | {"verdict": store.read("verdict")}))
    return store.read("verdict")


# -- research -----------------------------------------------------------------
def price_history(spark: SparkSession, root: str) -> DataFrame:
    """One instrument's daily bars from a start date."""
    return research.price_history(_wh(spark, root).raw_prices, PRICE_HISTORY_ASSET, RESEARCH_START)


def panel_slice(spark: SparkSession, root: str) -> DataFrame:
    """One venue's panel rows under the research filters."""
    return research.panel_slice(_wh(spark, root).of_venues([RESEARCH_VENUE]).panel, RESEARCH_VENUE, RESEARCH_START)


def cross_section_top(spark: SparkSession, root: str) -> DataFrame:
    """Top five returns of one venue in one month."""
    w = _wh(spark, root).of_venues([RESEARCH_VENUE])
    return research.cross_section_top(w.panel, w.dim_asset, RESEARCH_VENUE, RESEARCH_MONTH)


def factor_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide daily US three-factor table."""
    return research.factor_pivot(_wh(spark, root).factors, "FF3", "US", "daily", RESEARCH_START)


def corporate_action_history(spark: SparkSession, root: str) -> DataFrame:
    """Split history and recent dividends per instrument."""
    w = _wh(spark, root)
    return research.corporate_action_history(w.raw_splits, w.raw_dividends, w.dim_asset, RESEARCH_START)


def exchange_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Venues ranked by raw price observations."""
    w = _wh(spark, root)
    return research.exchange_ranking(w.raw_prices, w.dim_asset, w.dim_exchange)


def universe_growth(spark: SparkSession, root: str) -> DataFrame:
    """Instruments with prices per year and region group."""
    w = _wh(spark, root)
    return research.universe_growth(w.raw_prices, w.dim_asset, w.dim_exchange)


def survivorship(spark: SparkSession, root: str) -> DataFrame:
    """Active and delisted counts and the delisted share."""
    return research.survivorship(_wh(spark, root).dim_asset)


def exit_years(spark: SparkSession, root: str) -> DataFrame:
    """Instruments per year of last raw price."""
    return research.exit_years(_wh(spark, root).raw_prices)


def history_depth(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of history depth per instrument."""
    return research.history_depth(_wh(spark, root).raw_prices)


def monthly_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Cross-sectional breadth per month and venue."""
    return research.monthly_breadth(_wh(spark, root).panel)


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    """Moments of the monthly return distribution."""
    return research.return_moments(_wh(spark, root).panel)


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Density histogram of monthly returns."""
    return research.return_histogram(_wh(spark, root).panel)


def return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sorted returns at evenly spaced ranks with normal quantiles."""
    return research.return_quantiles(_wh(spark, root).panel)


def currency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Currencies with the most instruments."""
    return research.currency_ranking(_wh(spark, root).dim_asset)


def approx_monthly_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct instruments per venue and month."""
    w = _wh(spark, root)
    return research.approx_monthly_breadth(w.raw_prices, w.dim_asset)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-month return quantiles."""
    return research.approx_return_quantiles(_wh(spark, root).panel)


def outlier_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per-month outlier flags and means with and without them."""
    return research.outlier_sensitivity(_wh(spark, root).panel)


# -- fundamentals, macro, provenance ----------------------------------------
def financials_load(spark: SparkSession, root: str) -> DataFrame:
    """Statement line items as first reported."""
    return _wh(spark, root).financials


def earnings_load(spark: SparkSession, root: str) -> DataFrame:
    """Earnings history per report date."""
    return _wh(spark, root).earnings


def shares_outstanding_load(spark: SparkSession, root: str) -> DataFrame:
    """Shares outstanding history."""
    return _wh(spark, root).shares_outstanding


def insider_load(spark: SparkSession, root: str) -> DataFrame:
    """Insider transactions from the latest payloads."""
    return _wh(spark, root).insiders


def etf_holdings_load(spark: SparkSession, root: str) -> DataFrame:
    """ETF holdings from the latest payloads."""
    return _wh(spark, root).etf_holdings


def profile_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Wide profile row per instrument."""
    return fundamentals.profile_flatten(_wh(spark, root).landed.fundamentals)


def index_membership_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Membership intervals from holdings snapshots."""
    return fundamentals.index_membership_as_of(_wh(spark, root).landed.fundamentals)


def macro_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Long macro-indicator rows."""
    return _wh(spark, root).macro


def vintage_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Provenance manifest of landed payloads."""
    lnd = _wh(spark, root).landed
    return fundamentals.vintage_manifest(lnd.fundamentals, lnd.macro_series)


# -- ingest variants ----------------------------------------------------------
def price_revision_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Last-write-wins bars with landing counts and a revision flag."""
    return ingest.price_revision_upsert(_wh(spark, root).landed.bars)


def price_bulk_update(spark: SparkSession, root: str) -> DataFrame:
    """Bars added to the raw price table from the end-of-day bulk files."""
    w = _wh(spark, root)
    return ingest.price_bulk_update(w.landed.bulk_quotes, w.dim_asset, w.landed.venues, w.raw_prices)


def legacy_csv_import(spark: SparkSession, root: str) -> DataFrame:
    """Add the older system's CSV exports to the stored raw tables, and count what is new per table."""
    w, store = _wh(spark, root), new_store(spark, "legacy-import")
    for name, table in {"universe": w.dim_asset, "prices": w.raw_prices, "splits": w.raw_splits, "dividends": w.raw_dividends}.items():
        store.overwrite(RAW_TABLES[name], table)
    return import_exports(w.landed.legacy_files, store, LEGACY_EXPORT_VENUE)


def ingest_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Instruments still to download per data type."""
    w = _wh(spark, root)
    return worklists.ingest_worklist(w.dim_asset, w.landed.venues, w.landed.download_log)


def action_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Instruments whose splits or dividends are still to download."""
    w = _wh(spark, root)
    return worklists.action_worklist(w.dim_asset, w.landed.venues, w.landed.download_log)


def purge_exchanges(spark: SparkSession, root: str) -> DataFrame:
    """Remove blacklisted venues from the stored raw prices and load log, and count what went."""
    w, store = _wh(spark, root), new_part_store(spark, "purge")
    worklists.store_by_venue(store, w.raw_prices, w.dim_asset, w.landed.download_log)
    purged = worklists.purge_exchanges(store.read("raw_prices"), w.dim_asset, w.landed.venues, store.read("download_log"))
    worklists.remove_venues(store, purged := w._stored(purged))
    return purged


# -- point in time -------------------------------------------------------------
def pit_total_return(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time daily total returns and index."""
    return _wh(spark, root).pit.select(*pit.PIT_COLUMNS)


def vendor_return_check(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of point-in-time and vendor-adjusted returns."""
    w = _wh(spark, root)
    return pit.vendor_return_check(w.pit, w.clean_prices)


def monthly_compounded(spark: SparkSession, root: str) -> DataFrame:
    """Compounded monthly returns with month-end FX."""
    w = _wh(spark, root)
    return pit.monthly_compounded(w.pit, w.dim_asset, w.clean_fx)


def fx_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Direct x inverse USD quote residuals."""
    return pit.fx_consistency(_wh(spark, root).landed.fx_quotes)


def fx_triangulation(spark: SparkSession, root: str) -> DataFrame:
    """Currency fixings in today's units, with their deviation from the cross rates."""
    fixed = _wh(spark, root)._stored(fixings.restated_fixings(_wh(spark, root).landed.vendor_series))
    return fixings.fx_triangulation(fixed)


def lagged_market_cap(spark: SparkSession, root: str) -> DataFrame:
    """Beginning-of-month market value per instrument-month."""
    return _wh(spark, root).mktcap


def liquidity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Monthly liquidity per instrument."""
    w = _wh(spark, root)
    return pit.liquidity_flags(w.clean_prices, w.shares_outstanding)


def fundamentals_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Statement figures public before each panel month."""
    return _wh(spark, root).fundamentals_as_of


def delisting_returns(spark: SparkSession, root: str) -> DataFrame:
    """Delisting returns on each delisted instrument's final month."""
    w = _wh(spark, root)
    return pit.delisting_returns(w.panel, w.landed.delistings)


def global_beta(spark: SparkSession, root: str, lag: int = 0) -> DataFrame:
    """Month-end beta against the Global market, whose returns may be taken ``lag`` trading days earlier."""
    w = _wh(spark, root)
    market = risk.shifted_market(w.market, lag) if lag else w.market
    daily = risk.daily_betas(w.clean_prices, w.landed.venues, market, w.settings, region_override="Global")
    m = risk.monthly_beta(daily)
    return m.select("asset_id", "month", F.col("beta_local").alias("beta_global"))


# -- screens, identity, gates ---------------------------------------------------
def static_screen(spark: SparkSession, root: str) -> DataFrame:
    """Common-equity classification by type and name tokens."""
    return screens.static_screen(_wh(spark, root).dim_asset)


def dynamic_screens(spark: SparkSession, root: str) -> DataFrame:
    """Bitmask screens of daily returns."""
    return screens.dynamic_screens(_wh(spark, root).clean_prices)


def listing_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Listing intervals split at long gaps."""
    return identity.listing_intervals(_wh(spark, root).raw_prices)


def entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Permanent security entities over listing intervals."""
    return _wh(spark, root).entities


def primary_listing(spark: SparkSession, root: str) -> DataFrame:
    """Primary line and company grouping per instrument."""
    w = _wh(spark, root)
    return identity.primary_listing(w.entities, w.dim_asset, w.landed.venues, w.raw_prices)


def integrity_gate(spark: SparkSession, root: str) -> DataFrame:
    """Structural integrity checks over the built tables."""
    w = _wh(spark, root)
    return gates.integrity_gate(w.raw_prices, w.dim_asset, w.raw_splits, w.raw_dividends, w.panel, w.raw_fx)


def coverage_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per-instrument coverage against the venues' calendars.

    How often those disagree with the calendar inferred from the bars is stored as a report.
    """
    w = _wh(spark, root)
    differences = gates.calendar_disagreement(w.trading_calendar, w.landed.venue_calendar)
    new_store(spark, "validation-report").overwrite("calendar_disagreement", differences)
    return gates.coverage_gate(w.clean_prices, w.landed.venue_calendar)


def factor_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Lag correlations and the anchor check of the market factor."""
    w = _wh(spark, root)
    return gates.factor_alignment(w.panel, w.factors)


def factor_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Own market, size and value factors against the published ones."""
    return _own_factors(_wh(spark, root))


def _own_factors(w: Warehouse) -> DataFrame:
    fa = w.fundamentals_as_of.filter(
        (F.col("statement_type") == "Balance_Sheet") & (F.col("line_item") == "totalStockholderEquity")
    )
    book = fa.groupBy("asset_id", "month").agg(
        F.max_by("value", F.struct("report_date", F.col("period_type") == "quarterly")).alias("book_equity")
    )
    return gates.factor_reconstruction(w.panel, w.mktcap, book, w.factors)


def placeholder_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of repeated prices or zero volume."""
    return gates.placeholder_runs(_wh(spark, root).raw_prices)


# -- streams, refresh and the full load ------------------------------------------
def bars_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The raw price table built by streaming the landed bars."""
    table, _ = loads.bars_stream_ingest(spark, root)
    return table


def bulk_quotes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-quote rows appended by the streaming daily update.

    The keys of the raw price table are stored first, so that no micro-batch builds it again.
    """
    w, store = _wh(spark, root), new_store(spark, "raw-keys")
    store.overwrite("raw_prices", w.raw_prices.select("asset_id", "date"))
    table, _ = loads.bulk_quotes_stream(spark, root, w.dim_asset, w.landed.venues, store.read("raw_prices"))
    return table


def load_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running download status per instrument and data type."""
    table, _ = loads.load_status_stream(spark, root)
    return table


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel after the end-of-day files were added to it."""
    w, store = _wh(spark, root), new_part_store(spark, "panel")
    stored_panel.build(w, store)
    stored_panel.refresh(w, store, w.landed.bulk_quotes)
    return store.read("panel_build")


def download_smart(spark: SparkSession, root: str) -> DataFrame:
    """Run the full load into a fresh store and report rows per written table."""
    return refresh.download_smart(_wh(spark, root))


# -- stored builds, reports and studies --------------------------------------------
def research_build(spark: SparkSession, root: str) -> DataFrame:
    """Store the research tables by venue and report the extent of each."""
    return builds.research_build(_wh(spark, root), new_store(spark, "research-build"))


def download_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Load all fundamentals documents into six tables, with one record per instrument."""
    return builds.download_fundamentals(_wh(spark, root), new_store(spark, "fundamentals"))


def ingest_log(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and record count per instrument and data type of a full load."""
    return builds.ingest_log(_wh(spark, root), new_store(spark, "load-log"))


def manifest_source_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Order-free digest of all payload hashes per source, stored beside the manifest."""
    store = new_store(spark, "manifest")
    store.overwrite("vintage_manifest", vintage_manifest(spark, root))
    store.overwrite("source_hashes", fundamentals.manifest_source_hashes(store.read("vintage_manifest")))
    return store.read("source_hashes")


def screen_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and instruments that each dynamic screen flags, stored as a validation report."""
    store = new_store(spark, "validation-report")
    store.overwrite("screen_counts", screens.screen_counts(dynamic_screens(spark, root)))
    return store.read("screen_counts")


def benchmark_audit(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Acceptance criteria of a finished build with their evidence and the verdict.

    The report in ``store`` also holds how the build's own market, size and value factors
    correlate with the published ones, and a digest of each source for comparison with a rebuild.
    """
    w, store = _wh(spark, root), store or new_store(spark, "validation-report")
    criteria = gates.benchmark_audit(
        gates.integrity_gate(w.raw_prices, w.dim_asset, w.raw_splits, w.raw_dividends, w.panel, w.raw_fx),
        gates.factor_alignment(w.panel, w.factors), pit.vendor_return_check(w.pit, w.clean_prices), w.clean_prices,
        pit.delisting_returns(w.panel, w.landed.delistings), gates.coverage_gate(w.clean_prices, w.landed.venue_calendar),
    )
    store.overwrite("criteria", criteria)
    store.overwrite("factor_correlations", _own_factors(w))
    store.overwrite("source_digests", digests.source_digests({name: w.landed.table(name) for name in AUDITED_SOURCES}))
    return gates.with_verdict(store.read("criteria"))


def vintage_compare(spark: SparkSession, root: str, snapshot: _dt.datetime = _dt.datetime(2025, 12, 1)) -> DataFrame:
    """Monthly returns as known at a snapshot date against those from everything landed since."""
    store = new_store(spark, "vintages")
    store.overwrite("vintage_compare", studies.vintage_compare(_wh(spark, root).landed.bars, snapshot))
    store.overwrite("change_counts", studies.change_counts(store.read("vintage_compare")))
    return store.read("vintage_compare")


def build_compare(spark: SparkSession, root: str, snapshot: _dt.datetime = _dt.datetime(2025, 12, 1)) -> DataFrame:
    """Which tables, venues and years differ between a build as of a snapshot date and one of today.

    The digests of both builds are stored, so later builds can be compared without their tables.
    """
    store = new_store(spark, "build-digests")
    for name, before in (("old", snapshot), ("new", None)):
        w = Warehouse(spark, root, before=before)
        store.overwrite(name, digests.build_digests({
            "price_history_ingest": (w.raw_prices, "date"), "clean_prices": (w.clean_prices, "date"), "split_ingest": (w.raw_splits, "date"),
            "dividend_ingest": (w.raw_dividends, "date"), "financials_load": (w.financials, "report_date"),
        }))
    return digests.compared(store.read("old"), store.read("new"))


def index_survivorship(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of each fund's members at the time against those of today's members."""
    w = _wh(spark, root)
    members = w._stored(fundamentals.index_membership_as_of(w.landed.fundamentals))
    return studies.index_survivorship(members, fundamentals.first_snapshots(w.landed.fundamentals), w.clean_prices)


def factor_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Three-factor regression of monthly excess returns per instrument."""
    w = _wh(spark, root)
    return studies.factor_exposures(w.panel, w.landed.venues, w.factors)


def signal_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Monthly low and high portfolios of four return signals and their spread."""
    w = _wh(spark, root)
    return studies.signal_portfolios(w.panel, screens.static_screen(w.dim_asset), w.mktcap)


def _signals(w: Warehouse) -> DataFrame:
    return studies.stock_signals(w.panel, screens.static_screen(w.dim_asset), w.mktcap)


def fama_macbeth(spark: SparkSession, root: str) -> DataFrame:
    """Average monthly premium of four signals in the cross-section of returns."""
    return return_studies.fama_macbeth(_signals(_wh(spark, root)))


def earnings_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal returns around earnings announcements by size of surprise."""
    w = _wh(spark, root)
    return return_studies.earnings_event_study(w.earnings, w.clean_prices, w.market, w.landed.venues)


def extract_check(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns against another vendor's extract; its rows without an instrument are stored as a report."""
    w = _wh(spark, root)
    extract, unmatched = return_studies.extract_returns(w.landed.vendor_series, w.universe_built)
    new_store(spark, "validation-report").overwrite("unmatched_extract_rows", unmatched)
    return return_studies.extract_check(pit.monthly_compounded(w.pit, w.dim_asset, w.clean_fx), w._stored(extract))


def entity_returns(spark: SparkSession, root: str) -> DataFrame:
    """One continuous total-return series per permanent security."""
    w = _wh(spark, root)
    return return_studies.entity_returns(w.entities, w.pit, w.dim_asset)


def price_vintages(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every daily bar, stored so that later landings can be added."""
    store = new_part_store(spark, "vintages")
    vintages.add_landings(store, _wh(spark, root).landed.bars)
    return store.read(vintages.TABLE)
