"""Builds that store their tables: the research build by venue, the fundamentals load
and the log of a full load."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.params import WORKLIST_SKIP_VENUES
from tessera.plans import fundamentals, pit, screens
from tessera.sources.store import TableStore

#: Stored research tables and the column that dates their rows.
RESEARCH_TABLES = {
    "trading_calendar": "date", "dynamic_screens": "date", "pit_total_return": "date", "clean_prices": "date",
    "delisting_returns": "month", "panel_build": "month", "quality_scores": None,
}


def research_build(w, store: TableStore, venues: Sequence[str] | None = None) -> DataFrame:
    """Store the research tables, split by venue, and report each one's extent.

    With ``venues`` only those are built, from their own bars; stored rows of other
    venues stay, and a venue whose new result is empty loses its old rows.
    """
    venue_of = w.dim_asset.select("asset_id", "exchange_code")
    if venues is not None:
        w = w.of_venues(venues)
    built = {
        "trading_calendar": w.trading_calendar,
        "dynamic_screens": screens.dynamic_screens(w.clean_prices),
        "pit_total_return": w.pit.select(*pit.PIT_COLUMNS),
        "clean_prices": w.clean_prices,
        "delisting_returns": pit.delisting_returns(w.panel, w.landed.delistings),
        "panel_build": w.panel,
        "quality_scores": w.quality_scores,
    }
    extents = None
    for name, day in RESEARCH_TABLES.items():
        rows = built[name]
        if name != "trading_calendar":
            rows = rows.drop("exchange_code").join(venue_of, "asset_id")
        if venues is not None:
            rows = rows.filter(F.col("exchange_code").isin(*venues))
        store.overwrite_partitions(name, rows, "exchange_code", venues)
        kept = store.read(name, rows.schema)
        instruments = F.count_distinct("asset_id") if "asset_id" in rows.columns else F.lit(None).cast("long")
        date = F.col(day) if day else F.lit(None).cast("date")
        part = kept.groupBy("exchange_code").agg(
            F.count(F.lit(1)).alias("n_rows"), instruments.alias("n_instruments"),
            F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        ).select(F.lit(name).alias("table_name"), "exchange_code", "n_rows", "n_instruments", "first_date", "last_date")
        extents = part if extents is None else extents.unionByName(part)
    store.overwrite("clean_fx", w.clean_fx)
    store.overwrite("factor_ingest", w.factors)
    store.overwrite("flag_report", flag_report(store))
    return extents


def flag_report(store: TableStore) -> DataFrame:
    """Rows per return flag, screen and panel flag of the stored tables."""
    def counts(table: str, column: str) -> DataFrame:
        return store.read(table).groupBy(F.col(column).alias("flag")).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table_name"), "flag", "n_rows"
        )

    screened = screens.screen_counts(store.read("dynamic_screens")).select(
        F.lit("dynamic_screens").alias("table_name"), F.col("screen").alias("flag"), "n_rows"
    )
    return counts("clean_prices", "return_flag").unionByName(screened).unionByName(counts("panel_build", "data_quality_flag"))


def fundamentals_outcomes(documents: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One load record per instrument with a landed document: its rows in each of ``tables``."""
    usable = F.when(F.col("is_object"), "usable").otherwise("unusable")
    rows = fundamentals.parsed_payloads(documents).select("asset_id", usable.alias("kind"))
    for name, table in tables.items():
        rows = rows.unionByName(table.select("asset_id", F.lit(name).alias("kind")))
    number = lambda *kinds: F.count_if(F.col("kind").isin(*kinds))
    g = rows.groupBy("asset_id").agg(
        number("usable", "unusable").alias("n_landings"), number("unusable").alias("n_unusable"),
        *[number(name).alias(name) for name in tables],
    ).filter(F.col("n_landings") > 0)
    good = F.col("n_landings") > F.col("n_unusable")
    total = F.lit(1).cast("long")
    for name in tables:
        total = total + F.col(name)
    return g.select(
        "asset_id", F.when(good, "ok").otherwise("failed").alias("status"),
        F.when(good, total).otherwise(F.lit(0)).cast("long").alias("record_count"), "n_landings", "n_unusable", *tables,
    )


def download_fundamentals(w, store: TableStore) -> DataFrame:
    """Load every landed document into six tables and return one record per instrument.

    Statements, earnings and share counts keep their first value; profiles, insider
    transactions and holdings follow the latest document.  Unusable documents are listed
    in ``quarantined_payloads``.
    """
    documents = w.landed.fundamentals
    store.insert_if_absent("financials_load", w.financials, ["asset_id", "report_date", "period_type", "statement_type", "line_item"])
    store.insert_if_absent("earnings_load", w.earnings, ["asset_id", "report_date"])
    store.insert_if_absent("shares_outstanding_load", w.shares_outstanding, ["asset_id", "date"])
    store.upsert("profile_flatten", fundamentals.profile_flatten(documents), ["asset_id"])
    loaded = fundamentals.parsed_payloads(documents).filter("is_object")
    store.overwrite_scope("insider_load", w.insiders, "asset_id", loaded)
    store.overwrite_scope("etf_holdings_load", w.etf_holdings, "asset_id", loaded)
    store.overwrite("quarantined_payloads", fundamentals.quarantined_payloads(documents))
    return fundamentals_outcomes(documents, {
        "n_line_items": store.read("financials_load"), "n_earnings": store.read("earnings_load"),
        "n_shares": store.read("shares_outstanding_load"), "n_insider": store.read("insider_load"),
        "n_holdings": store.read("etf_holdings_load"),
    })


def load_outcomes(w) -> DataFrame:
    """Outcome and record count per data type and instrument of a full load."""
    base = w.dim_asset.filter(~F.col("exchange_code").isin(*WORKLIST_SKIP_VENUES)).select("asset_id", "exchange_code", "asset_class")
    blocked = w.landed.venues.filter("blacklisted").select("exchange_code")
    rows = None
    for kind, table in (("prices", w.raw_prices), ("splits", w.raw_splits), ("dividends", w.raw_dividends)):
        part = table.groupBy("asset_id").agg(F.count(F.lit(1)).alias(kind))
        rows = part if rows is None else rows.join(part, "asset_id", "full")
    open_venues = base.join(F.broadcast(blocked), "exchange_code", "left_anti").join(rows, "asset_id", "left")
    stock = F.col("asset_class").isin("equity", "etf")
    loaded = F.col("prices") > 0
    count = lambda kind: F.coalesce(kind, F.lit(0)).cast("long")
    entry = lambda kind, status: F.struct(F.lit(kind).alias("data_type"), status.alias("status"), count(kind).alias("record_count"))
    entries = F.array(
        entry("prices", F.when(loaded, "ok").otherwise("no_data")),
        F.when(stock & loaded, entry("splits", F.lit("ok"))), F.when(stock & loaded, entry("dividends", F.lit("ok"))),
    )
    market = open_venues.select("asset_id", "exchange_code", F.explode(entries).alias("e")).filter("e is not null").select(
        "e.data_type", "asset_id", "exchange_code", "e.status", "e.record_count"
    )
    documents = fundamentals_outcomes(w.landed.fundamentals, {
        "n_line_items": w.financials, "n_earnings": w.earnings, "n_shares": w.shares_outstanding,
        "n_insider": w.insiders, "n_holdings": w.etf_holdings,
    }).select("asset_id", "status", "record_count")
    stocks = base.filter(stock).join(documents, "asset_id", "left").select(
        F.lit("fundamentals").alias("data_type"), "asset_id", "exchange_code",
        F.coalesce("status", F.lit("failed")).alias("status"), count("record_count").alias("record_count"),
    )
    return market.unionByName(stocks)


def ingest_log(w, store: TableStore) -> DataFrame:
    """Append this load's outcomes to the stored load log and return them.

    Instruments that the log already has as ``ok`` are skipped; older rows never change.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    new = load_outcomes(w)
    if store.exists("load_log"):
        done = store.read("load_log").filter(F.col("status") == "ok").select("data_type", "asset_id").distinct()
        new = new.join(done, ["data_type", "asset_id"], "left_anti")
    columns = ["data_type", "asset_id", "exchange_code", "status", "record_count"]
    store.append("load_log", new.select(*columns, F.lit(started).alias("started_at"), F.current_timestamp().alias("completed_at")))
    return store.read("load_log").filter(F.col("started_at") == F.lit(started)).select(*columns)
