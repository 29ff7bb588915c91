"""Monthly returns in local currency, USD and EUR, with liquidity statistics.

Returns are within-month (last over first adjusted close), so the move from the
previous month's last close is not part of the month; ``monthly_compounded``
in :mod:`tessera.plans.pit` is the compounded alternative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import alias_currency

MONTHLY_RETURN_COLUMNS = [
    "asset_id", "month", "exchange_code", "asset_class", "currency", "return_local", "return_usd",
    "return_eur", "median_price_local", "mean_volume", "trading_days",
]


def fx_monthly(clean_fx: DataFrame) -> DataFrame:
    """Per (currency, month): last / first USD rate within the month, minus 1."""
    usd = clean_fx.filter(F.col("quote_currency") == "USD")
    return usd.groupBy(
        F.col("base_currency").alias("fx_currency"), F.trunc("date", "month").alias("month")
    ).agg((F.max_by("rate", "date") / F.min_by("rate", "date") - F.lit(1.0)).alias("fx_return"))


def local_monthly(clean: DataFrame) -> DataFrame:
    """Per (asset_id, month) over clean rows of every flag."""
    return clean.groupBy("asset_id", F.trunc("date", "month").alias("month")).agg(
        (F.max_by("adjusted_close", "date") / F.min_by("adjusted_close", "date") - F.lit(1.0)).alias(
            "return_local"
        ),
        F.median("close").alias("median_price_local"),
        F.avg("volume").alias("mean_volume"),
        F.count(F.lit(1)).cast("int").alias("trading_days"),
    )


def monthly_returns(clean: DataFrame, dim_asset: DataFrame, clean_fx: DataFrame) -> DataFrame:
    """Monthly local, USD and EUR returns per instrument.

    The FX table has one row per currency and month, bounded by the number of
    currencies times the months of the sample, so it is broadcast.
    """
    m = local_monthly(clean).join(
        dim_asset.select("asset_id", "exchange_code", "asset_class", "currency"), "asset_id"
    )
    fx = F.broadcast(fx_monthly(clean_fx))
    eur = fx.filter(F.col("fx_currency") == "EUR").select("month", F.col("fx_return").alias("fx_eur"))
    m = m.withColumn("fx_currency", alias_currency("currency"))
    m = m.join(fx, ["fx_currency", "month"], "left").join(F.broadcast(eur), "month", "left")
    usd = F.when(F.col("currency") == "USD", F.col("return_local")).otherwise(
        (F.lit(1.0) + F.col("return_local")) * (F.lit(1.0) + F.col("fx_return")) - F.lit(1.0)
    )
    m = m.withColumn("return_usd", usd)
    m = m.withColumn(
        "return_eur",
        F.try_divide(F.lit(1.0) + F.col("return_usd"), F.lit(1.0) + F.col("fx_eur")) - F.lit(1.0),
    )
    return m.select(*MONTHLY_RETURN_COLUMNS)
