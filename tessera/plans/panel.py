"""The 24-column monthly research panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.params import DEFAULT_SETTINGS, NON_EQUITY_VENUES, PanelSettings
from tessera.plans.risk import BETA_STAT_COLUMNS

PANEL_COLUMNS = [
    "asset_id", "month", "exchange_code", "asset_class", "currency", "return_local",
    "excess_return_local", "return_usd", "excess_return_usd", "return_eur", "excess_return_eur",
    "beta_local", "beta_local_ts", "sigma_i", "sigma_m", "rho_im", "beta_global",
    "median_price_local", "mean_volume", "trading_days", "turnover_ratio", "n_daily", "n_3day",
    "data_quality_flag",
]


def quality_flag(s: PanelSettings = DEFAULT_SETTINGS):
    """'no_beta', then 'extreme', then 'thin', else 'clean'."""
    return (
        F.when(F.col("beta_local").isNull(), F.lit("no_beta"))
        .when(F.abs(F.col("return_local")) > F.lit(s.extreme_return), F.lit("extreme"))
        .when(F.col("trading_days") < F.lit(s.thin_days), F.lit("thin"))
        .otherwise(F.lit("clean"))
    )


def panel_build(
    monthly: DataFrame,
    betas: DataFrame,
    rf_by_month: DataFrame,
    venues: DataFrame,
    s: PanelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Returns left-joined to month-end betas and the regional risk-free rate.

    No row is filtered out; ``beta_global`` and ``turnover_ratio`` stay NULL
    here (see the ``global_beta`` and ``liquidity_flags`` jobs).
    """
    p = monthly.filter(~F.col("exchange_code").isin(*NON_EQUITY_VENUES))
    p = p.join(betas.select("asset_id", "month", *BETA_STAT_COLUMNS), ["asset_id", "month"], "left")
    vr = F.broadcast(
        venues.select("exchange_code", F.coalesce("rf_region", F.lit("Global")).alias("rf_region"))
    )
    rf = F.broadcast(rf_by_month.withColumnRenamed("region", "rf_region"))
    p = p.join(vr, "exchange_code", "left").join(rf, ["rf_region", "month"], "left")
    rfm = F.coalesce(F.col("rf_month"), F.lit(0.0))
    p = p.select(
        "*",
        (F.col("return_local") - rfm).alias("excess_return_local"),
        (F.col("return_usd") - rfm).alias("excess_return_usd"),
        F.col("return_eur").alias("excess_return_eur"),
        F.lit(None).cast("double").alias("beta_global"),
        F.lit(None).cast("double").alias("turnover_ratio"),
    )
    return p.withColumn("data_quality_flag", quality_flag(s)).select(*PANEL_COLUMNS)


def panel_flag_counts(panel: DataFrame) -> DataFrame:
    """Panel rows per quality flag, for the build report."""
    return panel.groupBy("data_quality_flag").agg(F.count(F.lit(1)).alias("n_rows"))
