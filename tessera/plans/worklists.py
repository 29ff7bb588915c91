"""What still needs downloading, and removal of blacklisted venues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.params import WORKLIST_SKIP_VENUES
from tessera.sources.commits import PartStore

#: Classes that have corporate actions and fundamentals.
STOCK_CLASSES = ("equity", "etf")


def _blacklisted(venues: DataFrame) -> DataFrame:
    return venues.filter(F.col("blacklisted")).select("exchange_code")


def _done(download_log: DataFrame, data_type: str) -> DataFrame:
    return download_log.filter((F.col("data_type") == data_type) & (F.col("status") == "ok")).select("asset_id").distinct()


def _chosen(dim_asset: DataFrame, venue: str | None, classes: Sequence[str] | None) -> DataFrame:
    """Instruments that are downloaded at all, of one venue and some classes if given."""
    out = dim_asset.filter(~F.col("exchange_code").isin(*WORKLIST_SKIP_VENUES)).select("asset_id", "exchange_code", "asset_class")
    if venue is not None:
        out = out.filter(F.col("exchange_code") == venue)
    return out if classes is None else out.filter(F.col("asset_class").isin(*classes))


def ingest_worklist(dim_asset: DataFrame, venues: DataFrame, download_log: DataFrame, venue: str | None = None,
                    classes: Sequence[str] | None = None) -> DataFrame:
    """Instruments still to download, for prices and for fundamentals.

    ``classes`` holds for both; fundamentals are loaded for equities and ETFs by default.
    """
    prices = _chosen(dim_asset, venue, classes).join(F.broadcast(_blacklisted(venues)), "exchange_code", "left_anti")
    prices = prices.join(_done(download_log, "prices"), "asset_id", "left_anti").select(
        F.lit("prices").alias("data_type"), "asset_id", "exchange_code"
    )
    funds = _chosen(dim_asset, venue, classes or STOCK_CLASSES).join(
        _done(download_log, "fundamentals"), "asset_id", "left_anti"
    ).select(F.lit("fundamentals").alias("data_type"), "asset_id", "exchange_code")
    return prices.unionByName(funds)


def action_worklist(dim_asset: DataFrame, venues: DataFrame, download_log: DataFrame, venue: str | None = None) -> DataFrame:
    """Equity and ETF instruments with a good price load whose actions are pending.

    Blacklisted venues are left out unless one ``venue`` is asked for.
    """
    cand = _chosen(dim_asset, venue, STOCK_CLASSES).select("asset_id", "exchange_code")
    if venue is None:
        cand = cand.join(F.broadcast(_blacklisted(venues)), "exchange_code", "left_anti")
    cand = cand.join(_done(download_log, "prices"), "asset_id", "left_semi")
    out = None
    for dt in ("splits", "dividends"):
        part = cand.join(_done(download_log, dt), "asset_id", "left_anti").select(
            F.lit(dt).alias("data_type"), "asset_id", "exchange_code"
        )
        out = part if out is None else out.unionByName(part)
    return out


def purge_exchanges(raw_prices: DataFrame, dim_asset: DataFrame, venues: DataFrame,
                    download_log: DataFrame) -> DataFrame:
    """Per blacklisted venue with prices: raw price rows and load-log rows to remove."""
    targets = _blacklisted(venues)
    venue_of = dim_asset.select("asset_id", "exchange_code").join(F.broadcast(targets), "exchange_code", "left_semi")
    prices = raw_prices.join(venue_of, "asset_id").groupBy("exchange_code").agg(F.count(F.lit(1)).alias("price_rows"))
    logs = download_log.join(F.broadcast(targets), "exchange_code", "left_semi").groupBy("exchange_code").agg(
        F.count(F.lit(1)).alias("log_rows")
    )
    return prices.filter(F.col("price_rows") > 0).join(logs, "exchange_code", "left").select(
        "exchange_code", "price_rows", F.coalesce("log_rows", F.lit(0)).alias("log_rows")
    )


def store_by_venue(store: PartStore, raw_prices: DataFrame, dim_asset: DataFrame, download_log: DataFrame) -> None:
    """Store the raw prices and the load log with a part for each venue."""
    with store.change() as change:
        rows = raw_prices.join(dim_asset.select("asset_id", "exchange_code"), "asset_id", "left")
        change.replace("raw_prices", rows, F.col("exchange_code"), columns=raw_prices.columns)
        change.replace("download_log", download_log, F.col("exchange_code"))


def remove_venues(store: PartStore, purged: DataFrame) -> None:
    """Remove the venues in ``purged`` from both tables at once.

    Their parts leave the tables; no other venue's rows are read or written, and without
    venues to purge nothing changes.
    """
    codes = [r.exchange_code for r in purged.select("exchange_code").collect()]  # at most the venue registry
    with store.change() as change:
        for table in ("raw_prices", "download_log"):
            change.remove(table, codes)
