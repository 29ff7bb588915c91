"""Cleaned daily prices and FX rates, and the inferred trading calendar.

Nothing is filled or trimmed: sentinel and extreme rows stay, flagged, and feed
the next row's return.  Returns are lags over each instrument's kept rows, so a
gap is spanned rather than reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.params import DEFAULT_SETTINGS, NON_EQUITY_VENUES, PanelSettings
from tessera.plans.ingest import RAW_PRICE_COLUMNS

CLEAN_PRICE_COLUMNS = [*RAW_PRICE_COLUMNS, "daily_return", "log_return", "return_flag"]


def return_flag(close, adjusted_close, daily_return, s: PanelSettings = DEFAULT_SETTINGS):
    """'sentinel' for a placeholder price, else 'extreme' for a huge move, else 'clean'."""
    sentinel = (close > F.lit(s.sentinel_price)) | (adjusted_close > F.lit(s.sentinel_price))
    extreme = F.abs(daily_return) > F.lit(s.extreme_return)
    return (
        F.when(sentinel, F.lit("sentinel"))
        .when(F.coalesce(extreme, F.lit(False)), F.lit("extreme"))
        .otherwise(F.lit("clean"))
    )


def clean_prices(raw_prices: DataFrame, dim_asset: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Positive-price rows of known instruments with simple and log returns."""
    kept = raw_prices.filter(
        (F.col("close") > 0) & (F.col("adjusted_close") > 0) & F.col("date").isNotNull()
    ).join(dim_asset.select("asset_id"), "asset_id", "left_semi")
    w = Window.partitionBy("asset_id").orderBy("date")
    ratio = F.col("adjusted_close") / F.lag("adjusted_close").over(w)
    out = kept.withColumn("_ratio", ratio).select(
        *RAW_PRICE_COLUMNS,
        (F.col("_ratio") - F.lit(1.0)).alias("daily_return"),
        F.ln("_ratio").alias("log_return"),
    )
    return out.withColumn(
        "return_flag", return_flag(F.col("close"), F.col("adjusted_close"), F.col("daily_return"), s)
    )


def clean_fx(fx_raw: DataFrame) -> DataFrame:
    """Positive closes as the rate, with the log return per currency pair."""
    kept = fx_raw.filter(F.col("close").isNotNull() & (F.col("close") > 0))
    w = Window.partitionBy("base_currency", "quote_currency").orderBy("date")
    return kept.select(
        "date", "base_currency", "quote_currency", F.col("close").alias("rate"),
        F.ln(F.col("close") / F.lag("close").over(w)).alias("log_return"),
    )


def trading_calendar(raw_prices: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Every day between a venue's first and last raw price; a trading day when
    any of its instruments has a bar that day."""
    venue_of = dim_asset.filter(~F.col("exchange_code").isin(*NON_EQUITY_VENUES)).select(
        "asset_id", "exchange_code"
    )
    days = (
        raw_prices.filter(F.col("date").isNotNull())
        .join(venue_of, "asset_id")
        .groupBy("exchange_code", "date")
        .agg(F.lit(True).alias("is_trading_day"))
    )
    spans = days.groupBy("exchange_code").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    every = spans.select("exchange_code", F.explode(F.sequence("lo", "hi")).alias("date"))
    return every.join(days, ["exchange_code", "date"], "left").select(
        "date", "exchange_code", F.coalesce("is_trading_day", F.lit(False)).alias("is_trading_day")
    )


def flag_counts(clean: DataFrame) -> DataFrame:
    """Rows per return flag, for the cleaning report."""
    return clean.groupBy("return_flag").agg(F.count(F.lit(1)).alias("n_rows"))
