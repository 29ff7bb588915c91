"""Loading landed facts into the raw tables.

Every loader is set-based: parse/filter the landed rows, pick one row per key
by explicit arrival order (``landed_at`` then ``batch_id``), and leave the
append to the store's insert-if-absent.  Because the winner per key is a pure
function of the input rows, replayed batches, re-runs and resumed runs all
produce the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import alias_currency, lenient_date, nan_to_null
from tessera.operators.keyed import first_per_key
from tessera.params import BULK_SKIP_VENUES, CORE_CURRENCIES, DEFAULT_SETTINGS, PanelSettings

PRICE_COLUMNS = ["open", "high", "low", "close", "adjusted_close"]
RAW_PRICE_COLUMNS = ["asset_id", "date", *PRICE_COLUMNS, "volume"]


def _in_window(col: str, start, end):
    return F.col(col).isNotNull() & F.col(col).between(F.lit(start), F.lit(end))


def landed_bars(bars: DataFrame, s: PanelSettings) -> DataFrame:
    """Bars inside the sample window, with NULL for NaN."""
    return bars.filter(_in_window("date", s.sample_start, s.sample_end)).select(
        "asset_id", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume",
        "batch_id", "landed_at",
    )


def price_history_ingest(bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw daily prices: one bar per (asset_id, date) inside the sample window,
    the earliest landing (``landed_at``, then ``batch_id``) winning."""
    kept = landed_bars(bars, s)
    return first_per_key(
        kept, ["asset_id", "date"], ["landed_at", "batch_id"], [*PRICE_COLUMNS, "volume"]
    ).select(*RAW_PRICE_COLUMNS)


def price_ingest_report(bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row of drop counts: undated bars and bars outside the sample window."""
    return bars.agg(
        F.count_if(F.col("date").isNull()).alias("n_undated"),
        F.count_if(F.col("date").isNotNull() & ~F.col("date").between(F.lit(s.sample_start), F.lit(s.sample_end))).alias("n_out_of_window"),
        F.count(F.lit(1)).alias("n_landed"),
    )


def price_batch_counts(bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (asset_id, batch_id): bars of that batch that won their key."""
    kept = landed_bars(bars, s)
    winners = first_per_key(kept, ["asset_id", "date"], ["landed_at", "batch_id"], ["batch_id"])
    return winners.groupBy("asset_id", "batch_id").agg(F.count(F.lit(1)).alias("n_loaded"))


def price_revision_upsert(bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Last-write-wins bars with how often each key landed and whether it changed.

    One aggregate per (asset_id, date) carries the latest version, the landing
    count and the smallest and largest value tuples, so the bars are shuffled
    once (after map-side combining) and never joined back.
    """
    kept = landed_bars(bars, s)
    values = F.struct(*PRICE_COLUMNS, "volume")
    latest = F.struct(F.col("landed_at").alias("_o0"), F.col("batch_id").alias("_o1"), *PRICE_COLUMNS, "volume")
    agg = kept.groupBy("asset_id", "date").agg(
        F.max(latest).alias("_w"),
        F.count(F.lit(1)).alias("n_landings"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    # NaN was mapped to NULL above, so comparing the smallest and largest value
    # tuples NULL-safely tells whether every landing agreed.
    return agg.select(
        "asset_id", "date", *[F.col(f"_w.{c}").alias(c) for c in [*PRICE_COLUMNS, "volume"]],
        "n_landings", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("revised"),
    )


def split_ingest(splits: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw splits: one event per (asset_id, date), the earliest landing winning;
    the ratio stays the vendor's text."""
    kept = splits.filter(_in_window("date", s.action_start, s.sample_end))
    return first_per_key(kept, ["asset_id", "date"], ["landed_at"], ["split"]).select(
        "asset_id", "date", F.col("split").alias("split_ratio")
    )


def split_counts(raw_splits: DataFrame) -> DataFrame:
    """Per instrument: split events loaded."""
    return raw_splits.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_events"))


DIVIDEND_COLUMNS = [
    "asset_id", "date", "value", "unadjusted_value", "currency", "declaration_date",
    "record_date", "payment_date", "period",
]


def _dividend_rows(dividends: DataFrame, s: PanelSettings) -> DataFrame:
    return dividends.filter(_in_window("date", s.action_start, s.sample_end)).withColumn(
        "value", nan_to_null("value")
    )


def dividend_ingest(dividends: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw dividends keyed (asset_id, date, value): a special and a regular
    dividend on one day both survive; NULL amounts are dropped."""
    kept = _dividend_rows(dividends, s).filter(F.col("value").isNotNull())
    parsed = kept.select(
        "asset_id", "date", "value", "unadjusted_value", "currency",
        lenient_date("declaration_date").alias("declaration_date"),
        lenient_date("record_date").alias("record_date"),
        lenient_date("payment_date").alias("payment_date"),
        "period", "landed_at",
    )
    return first_per_key(
        parsed, ["asset_id", "date", "value"], ["landed_at"],
        ["unadjusted_value", "currency", "declaration_date", "record_date", "payment_date", "period"],
    ).select(*DIVIDEND_COLUMNS)


def dividend_drop_report(dividends: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: dividends dropped for a NULL or NaN amount."""
    return _dividend_rows(dividends, s).agg(F.count_if(F.col("value").isNull()).alias("n_null_value"))


FX_COLUMNS = ["date", "base_currency", "quote_currency", *PRICE_COLUMNS, "volume"]


def fx_currency_set(dim_asset: DataFrame, spark) -> DataFrame:
    """Currencies needing a USD series: instrument currencies plus the core list,
    minor units aliased, USD removed."""
    used = dim_asset.filter(F.col("currency").isNotNull() & (F.col("currency") != "")).select(
        alias_currency("currency").alias("currency")
    )
    core = spark.createDataFrame([(c,) for c in CORE_CURRENCIES], "currency string")
    allc = used.unionByName(core).distinct()
    return allc.filter(F.col("currency") != "USD")


def fx_ingest(fx_quotes: DataFrame, currencies: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily CCY/USD rates for every needed currency.

    A currency's own CCY/USD quotes are used whenever any exist; otherwise its
    USD/CCY quotes are inverted (high and low swap).  EUR/USD is always loaded.
    """
    q = fx_quotes.filter(_in_window("date", s.sample_start, s.sample_end)).select(
        "base_currency", "quote_currency", "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume", "landed_at",
    )
    want = currencies.select("currency").unionByName(
        currencies.sparkSession.createDataFrame([("EUR",)], "currency string")
    ).distinct()
    direct = q.filter(F.col("quote_currency") == "USD").join(
        want.withColumnRenamed("currency", "base_currency"), "base_currency", "left_semi"
    )
    # Whether a currency has its own USD series is decided over all of its
    # quotes, not only those inside the sample window.
    has_direct = fx_quotes.filter(F.col("quote_currency") == "USD").select("base_currency").distinct()
    inverse_src = (
        q.filter(F.col("base_currency") == "USD")
        .join(want.withColumnRenamed("currency", "quote_currency"), "quote_currency", "left_semi")
        .join(has_direct.withColumnRenamed("base_currency", "quote_currency"), "quote_currency", "left_anti")
    )

    def inv(c):
        return F.try_divide(F.lit(1.0), F.when(F.col(c) != 0, F.col(c)))

    inverted = inverse_src.select(
        F.col("quote_currency").alias("base_currency"),
        F.lit("USD").alias("quote_currency"),
        "date",
        inv("open").alias("open"),
        inv("low").alias("high"),
        inv("high").alias("low"),
        inv("close").alias("close"),
        inv("adjusted_close").alias("adjusted_close"),
        "volume",
        "landed_at",
    )
    rows = direct.unionByName(inverted)
    return first_per_key(
        rows, ["date", "base_currency", "quote_currency"], ["landed_at"], [*PRICE_COLUMNS, "volume"]
    ).select(*FX_COLUMNS)


def fx_missing_series(currencies: DataFrame, fx_raw: DataFrame) -> DataFrame:
    """Needed currencies for which no USD series could be loaded."""
    return currencies.join(
        fx_raw.select(F.col("base_currency").alias("currency")).distinct(), "currency", "left_anti"
    )


def bulk_candidates(
    bulk_quotes: DataFrame, dim_asset: DataFrame, venues: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map end-of-day bulk quotes to instruments.

    Returns (mapped quotes with ``asset_id``, unmatched quotes).  Skipped and
    blacklisted venues drop out first.  A ticker listed under several classes
    maps to an active instrument first, then the smallest ``asset_id``.
    """
    skip = venues.filter(F.col("blacklisted") | F.col("exchange_code").isin(*BULK_SKIP_VENUES)).select(
        "exchange_code"
    )
    q = bulk_quotes.filter(~F.col("exchange_code").isin(*BULK_SKIP_VENUES)).join(
        F.broadcast(skip), "exchange_code", "left_anti"
    )
    # One instrument per (venue, ticker): active first, then the smallest id.
    pick = dim_asset.groupBy("exchange_code", F.col("ticker").alias("code")).agg(
        F.min(F.struct((~F.col("is_active")).alias("inactive"), "asset_id")).alias("m")
    ).select("exchange_code", "code", F.col("m.asset_id").alias("asset_id"))
    mapped = q.join(pick, ["exchange_code", "code"], "inner")
    unmatched = q.join(pick, ["exchange_code", "code"], "left_anti")
    return mapped, unmatched


def price_bulk_update(
    bulk_quotes: DataFrame, dim_asset: DataFrame, venues: DataFrame, raw_prices: DataFrame
) -> DataFrame:
    """Bars to append from the bulk files: mapped, earliest landing per key,
    and only keys not already in the raw price table."""
    mapped, _ = bulk_candidates(bulk_quotes, dim_asset, venues)
    clean = mapped.select(
        "asset_id", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume", "landed_at"
    )
    best = first_per_key(clean, ["asset_id", "date"], ["landed_at"], [*PRICE_COLUMNS, "volume"])
    return best.join(raw_prices.select("asset_id", "date"), ["asset_id", "date"], "left_anti").select(
        *RAW_PRICE_COLUMNS
    )


def bulk_unmatched_counts(bulk_quotes: DataFrame, dim_asset: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue: bulk quotes whose ticker maps to no instrument."""
    _, unmatched = bulk_candidates(bulk_quotes, dim_asset, venues)
    return unmatched.groupBy("exchange_code").agg(F.count(F.lit(1)).alias("n_unmatched"))
