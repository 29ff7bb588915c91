"""Rolling shrunk market betas (Frazzini-Pedersen style).

Per instrument: volatility of daily excess returns over 1 year of rows, the
correlation of overlapping 3-day log returns with the market over 5 years of
rows, and a beta shrunk toward the prior.  Frames count rows, not days.

Scale notes: after de-duplication an instrument has at most one row per day
(~15k rows over the sample), so partitioning by ``asset_id`` is not skewed.
The frames are computed with :func:`tessera.operators.rolling.trailing_sums`,
linear in the rows, on the partitioning of the single ``asset_id`` shuffle.  All
windows take an instrument's rows by date, so a task sorts its rows once and holds
them once.
The market series is one row per region and day: bounded by the calendar,
not by the data, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.rolling import add_row_index, frame_rows, pearson, sample_std, trailing_sums
from tessera.params import DEFAULT_SETTINGS, NON_EQUITY_VENUES, PanelSettings

DAILY_BETA_COLUMNS = [
    "asset_id", "date", "sigma_i", "sigma_m", "rho_im", "beta_local_ts", "beta_local", "n_daily", "n_3day",
]
BETA_STAT_COLUMNS = ["beta_local", "beta_local_ts", "sigma_i", "sigma_m", "rho_im", "n_daily", "n_3day"]


def venue_of(asset_id_col: str = "asset_id"):
    """An instrument's venue: the first ``:``-separated part of its ``asset_id``."""
    return F.split(F.col(asset_id_col), ":").getItem(0)


def venue_regions(venues: DataFrame, region_override: str | None = None) -> DataFrame:
    """Venue code -> market region (its beta region, or Global).

    The venue registry is a fixed-size table, so this map is always broadcast.
    """
    region = F.lit(region_override) if region_override is not None else F.coalesce("beta_region", F.lit("Global"))
    return venues.select("exchange_code", region.alias("region"))


def instrument_regions(dim_asset: DataFrame, venues: DataFrame, region_override: str | None = None) -> DataFrame:
    """Each eligible instrument's market region (for inspection and reports)."""
    eligible = dim_asset.filter(~F.col("exchange_code").isin(*NON_EQUITY_VENUES)).select("asset_id", "exchange_code")
    return eligible.join(F.broadcast(venue_regions(venues, region_override)), "exchange_code", "left").select(
        "asset_id", F.coalesce("region", F.lit(region_override or "Global")).alias("region")
    )


def market_rows(clean: DataFrame, venues: DataFrame, market: DataFrame, region_override: str | None = None,
                extra: Sequence[str] = ()) -> DataFrame:
    """Clean rows of equity venues on market days, with their region's market series.

    The instrument's region comes from its venue (the ``asset_id`` prefix) via
    the broadcast venue registry, so no per-instrument table is joined.
    """
    kept = ["asset_id", "date", "daily_return", *extra]
    rows = clean.filter(F.col("adjusted_close") > 0).select(*kept, venue_of().alias("exchange_code")).filter(
        ~F.col("exchange_code").isin(*NON_EQUITY_VENUES)
    )
    rows = rows.join(F.broadcast(venue_regions(venues, region_override)), "exchange_code", "left").select(
        *kept, F.coalesce("region", F.lit(region_override or "Global")).alias("region")
    )
    return rows.join(F.broadcast(market.select("region", "date", "rf", "r3_mkt", "sigma_m")), ["region", "date"])


def shifted_market(market: DataFrame, lag: int) -> DataFrame:
    """The market series with the market's own columns from ``lag`` trading days earlier (later if negative).

    Regions close at different times, so a market's move may show in others on the next day.
    The risk-free rate stays with its day.
    """
    w = Window.partitionBy("region").orderBy("date")
    moved = [F.lag(c, lag).over(w).alias(c) for c in ("mkt_rf", "r3_mkt", "sigma_m") if c in market.columns]
    return market.select("region", "date", "rf", *moved)


def numbered_rows(rows: DataFrame) -> DataFrame:
    """Adds ``_rn``, each row's place in its instrument's history, and ``_r3``, its three-row log return."""
    rows = add_row_index(rows, "asset_id", "date").select("*", F.log1p(F.col("daily_return")).alias("_lr"))
    w = Window.partitionBy("asset_id").orderBy("date")
    return rows.select(
        "*", F.when(F.col("_rn") >= 2, F.col("_lr") + F.lag("_lr", 1).over(w) + F.lag("_lr", 2).over(w)).alias("_r3")
    )


def volatility_terms() -> dict[str, Column]:
    """What the one-year frame sums up."""
    x = F.col("daily_return") - F.col("rf")
    ok = x.isNotNull()
    return {"_vn": F.when(ok, F.lit(1.0)), "_vs": F.when(ok, x), "_vss": F.when(ok, x * x)}


def correlation_terms() -> dict[str, Column]:
    """What the five-year frame sums up."""
    a, b = F.col("_r3"), F.col("r3_mkt")
    pair = a.isNotNull() & b.isNotNull()
    return {
        "_cn": F.when(pair, F.lit(1.0)),
        "_ca": F.when(pair, a),
        "_cb": F.when(pair, b),
        "_caa": F.when(pair, a * a),
        "_cbb": F.when(pair, b * b),
        "_cab": F.when(pair, a * b),
        "_c3": F.when(a.isNotNull(), F.lit(1.0)),
    }


def beta_statistics(sums: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Volatility, correlation and beta from both frames' sums at each row."""
    n = F.col("_vn")
    sigma_i = F.when(n >= s.vol_min, sample_std(n, F.col("_vs"), F.col("_vss")))
    n_daily = F.when(frame_rows(s.vol_window) >= s.vol_min, n.cast("int"))
    cn = F.col("_cn")
    rho = F.when(
        cn >= s.corr_min,
        pearson(cn, F.col("_ca"), F.col("_cb"), F.col("_caa"), F.col("_cbb"), F.col("_cab")),
    )
    n_3day = F.when(frame_rows(s.corr_window) >= s.corr_min, F.col("_c3").cast("int"))
    out = sums.select(
        "asset_id", "date", sigma_i.alias("sigma_i"), "sigma_m", rho.alias("rho_im"), n_daily.alias("n_daily"),
        n_3day.alias("n_3day"),
    )
    beta_ts = F.try_divide(F.col("rho_im") * F.col("sigma_i"), F.col("sigma_m"))
    out = out.select("*", beta_ts.alias("beta_local_ts"))
    out = out.select(
        "*",
        (F.lit(s.shrink_weight) * F.col("beta_local_ts") + F.lit((1 - s.shrink_weight) * s.shrink_prior)).alias(
            "beta_local"
        ),
    )
    return out.select(*DAILY_BETA_COLUMNS)


def daily_betas(
    clean: DataFrame,
    venues: DataFrame,
    market: DataFrame,
    s: PanelSettings = DEFAULT_SETTINGS,
    region_override: str | None = None,
) -> DataFrame:
    """Rolling beta statistics per instrument and market day."""
    j = market_rows(clean, venues, market, region_override)
    history = Window.partitionBy("asset_id").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    j = j.select("*", F.count(F.lit(1)).over(history).alias("_n_rows"))
    j = numbered_rows(j.filter(F.col("_n_rows") >= s.vol_min).drop("_n_rows"))
    j = trailing_sums(j, "asset_id", s.vol_window, volatility_terms(), "date")
    j = trailing_sums(j, "asset_id", s.corr_window, correlation_terms(), "date")
    return beta_statistics(j, s)


def monthly_beta(daily: DataFrame) -> DataFrame:
    """Month-end beta statistics: each column's last non-NULL value in the month."""
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in BETA_STAT_COLUMNS]
    m = daily.groupBy("asset_id", F.trunc("date", "month").alias("month")).agg(*aggs)
    return m.filter(F.col("beta_local").isNotNull() & F.col("sigma_i").isNotNull()).select(
        "asset_id", "month", *BETA_STAT_COLUMNS
    )
