"""Research queries and the tables behind the coverage and distribution charts.

Hard-coded choices of the original examples (venue, month, start date, model)
are parameters here.  Top-k results are ``orderBy().limit()`` (a distributed
take-ordered) followed by a rank over the k survivors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import norm_pdf, norm_ppf
from tessera.operators.order_stats import grouped_quantiles, rank_ranges, values_at_ranks
from tessera.params import MAIN_REGION_GROUPS


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def research_filter(panel: DataFrame, low: float = -1.0, high: float = 2.0) -> DataFrame:
    """The standard research filters: usable flag and a plausible return."""
    return panel.filter(
        F.col("data_quality_flag").isin("clean", "no_beta") & F.col("return_local").between(low, high)
    )


def price_history(raw_prices: DataFrame, asset_id: str, start: _dt.date) -> DataFrame:
    """One instrument's bars from ``start``, in date order."""
    return (
        raw_prices.filter((F.col("asset_id") == asset_id) & (F.col("date") >= F.lit(start)))
        .select("date", "open", "high", "low", "close", "adjusted_close", "volume")
        .orderBy("date")
    )


def panel_slice(panel: DataFrame, exchange_code: str, start_month: _dt.date) -> DataFrame:
    """One venue's panel rows from ``start_month`` under the research filters."""
    p = panel.filter((F.col("exchange_code") == exchange_code) & (F.col("month") >= F.lit(start_month)))
    return research_filter(p).select("asset_id", "month", "return_local", "beta_local")


def cross_section_top(panel: DataFrame, dim_asset: DataFrame, exchange_code: str, month: _dt.date,
                      k: int = 5) -> DataFrame:
    """The k best returns of one venue and month, with names."""
    p = research_filter(panel.filter((F.col("exchange_code") == exchange_code) & (F.col("month") == F.lit(month))))
    p = p.join(dim_asset.select("asset_id", "name"), "asset_id")
    r = _ranked(p, [F.desc("return_local"), F.asc("asset_id")], k)
    return r.select("rank", "asset_id", "name", "return_local", "beta_local", "median_price_local", "mean_volume")


def factor_pivot(factors: DataFrame, model: str, region: str, frequency: str, start: _dt.date,
                 names=("mkt_rf", "smb", "hml", "rf")) -> DataFrame:
    """One model's factors as a wide table, one row per date."""
    f = factors.filter(
        (F.col("model") == model) & (F.col("region") == region) & (F.col("frequency") == frequency)
        & (F.col("date") >= F.lit(start))
    )
    wide = f.groupBy("date").pivot("factor_name", list(names)).agg(F.first("value"))
    for n in names:
        if n not in wide.columns:
            wide = wide.withColumn(n, F.lit(None).cast("double"))
    return wide.select("date", *[F.col(n).cast("double").alias(n) for n in names])


def corporate_action_history(splits: DataFrame, dividends: DataFrame, dim_asset: DataFrame,
                             since: _dt.date) -> DataFrame:
    """Per instrument: all its splits (ratios in date order) and its dividends since ``since``."""
    ids = dim_asset.select("asset_id", "name")
    s = splits.join(ids.select("asset_id"), "asset_id", "left_semi").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.min("date").alias("first_split_date"),
        F.max("date").alias("last_split_date"),
        F.array_sort(F.collect_list(F.struct("date", "split_ratio"))).alias("_sr"),
    ).select("asset_id", "n_splits", "first_split_date", "last_split_date",
             F.transform("_sr", lambda x: x["split_ratio"]).alias("split_ratios"))
    d = dividends.filter(F.col("date") >= F.lit(since)).join(ids.select("asset_id"), "asset_id", "left_semi")
    d = d.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_dividends"), F.avg("value").alias("mean_dividend"))
    j = s.join(d, "asset_id", "full_outer").join(ids, "asset_id")
    return j.select(
        "asset_id", "name", "n_splits", "first_split_date", "last_split_date", "split_ratios",
        "n_dividends", "mean_dividend",
    )


def exchange_ranking(raw_prices: DataFrame, dim_asset: DataFrame, dim_exchange: DataFrame, k: int = 20) -> DataFrame:
    """Venues ranked by raw price observations."""
    per_asset = raw_prices.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    j = per_asset.join(dim_asset.select("asset_id", "exchange_code"), "asset_id")
    g = j.groupBy("exchange_code").agg(
        F.count(F.lit(1)).alias("instruments"), F.sum("n").alias("observations"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"),
    ).join(dim_exchange.select("exchange_code", "exchange_name", "region"), "exchange_code")
    r = _ranked(g, [F.desc("observations"), F.asc("exchange_code")], k)
    return r.select("rank", "exchange_code", "exchange_name", "region", "instruments", "observations",
                    "first_date", "last_date")


def universe_growth(raw_prices: DataFrame, dim_asset: DataFrame, dim_exchange: DataFrame) -> DataFrame:
    """Instruments with prices per year and region group, zero-filled."""
    ay = raw_prices.filter(F.col("date").isNotNull()).select("asset_id", F.year("date").alias("year")).distinct()
    rg = dim_asset.select("asset_id", "exchange_code").join(
        dim_exchange.filter(F.col("region").isNotNull()).select("exchange_code", "region"), "exchange_code"
    ).select(
        "asset_id",
        F.when(F.col("region").isin(*MAIN_REGION_GROUPS), F.col("region")).otherwise(F.lit("Other")).alias("region_group"),
    )
    counts = ay.join(rg, "asset_id").groupBy("year", "region_group").agg(F.count(F.lit(1)).alias("n_assets"))
    # The groups form a set of at most four names; each year expands over it.
    groups = counts.agg(F.array_sort(F.collect_set("region_group"))).scalar()
    grid = counts.select("year").distinct().select("year", F.explode(groups).alias("region_group"))
    return grid.join(counts, ["year", "region_group"], "left").select(
        F.col("year").cast("int"), "region_group", F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets")
    )


def survivorship(dim_asset: DataFrame) -> DataFrame:
    """Active and delisted counts for equities, ETFs and funds, and the delisted share."""
    d = dim_asset.filter(F.col("asset_class").isin("equity", "etf", "fund"))
    agg = [
        F.count_if(F.col("is_active") == F.lit(True)).alias("n_active"),
        F.count_if(~F.coalesce(F.col("is_active"), F.lit(False))).alias("n_delisted"),
    ]
    per = d.groupBy("asset_class").agg(*agg)
    allrow = d.agg(*agg).select(F.lit("all").alias("asset_class"), "n_active", "n_delisted")
    u = per.unionByName(allrow)
    return u.select("asset_class", "n_active", "n_delisted",
                    F.try_divide(F.col("n_delisted"), F.col("n_active") + F.col("n_delisted")).alias("delisted_share"))


def exit_years(raw_prices: DataFrame) -> DataFrame:
    """Instruments per calendar year of their last raw price."""
    last = raw_prices.groupBy("asset_id").agg(F.max("date").alias("last"))
    return last.filter(F.col("last").isNotNull()).groupBy(F.year("last").cast("int").alias("last_year")).agg(
        F.count(F.lit(1)).alias("n_assets")
    )


def _equal_width_histogram(values: DataFrame, measure: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of ``value``, empty bins included."""
    lo = values.agg(F.min("value")).scalar()
    hi = values.agg(F.max("value")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi > lo, F.least(F.floor((F.col("value") - lo) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n_assets"))
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    h = grid.join(counts, "bin", "left").select(
        F.lit(measure).alias("measure"), "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets"),
    )
    return h


def history_depth(raw_prices: DataFrame, year_bins: int = 40, day_bins: int = 50) -> DataFrame:
    """Histograms of years crossed and rows per instrument, with exact medians.

    One value per instrument: the medians are bounded by the instrument count.
    """
    per = raw_prices.groupBy("asset_id").agg(
        (F.year(F.max("date")) - F.year(F.min("date"))).cast("double").alias("years"),
        F.count(F.lit(1)).cast("double").alias("trading_days"),
    )
    out = None
    for measure, bins in (("years", year_bins), ("trading_days", day_bins)):
        v = per.select(F.col(measure).alias("value")).filter(F.col("value").isNotNull())
        h = _equal_width_histogram(v, measure, bins)
        med = grouped_quantiles(v.withColumn("measure", F.lit(measure)), ["measure"], "value", [0.5]).select(
            "measure", F.col("value").alias("median")
        )
        h = h.join(F.broadcast(med), "measure")
        out = h if out is None else out.unionByName(h)
    return out.select("measure", "bin", F.col("lower").cast("double"), F.col("upper").cast("double"),
                      "n_assets", F.col("median").cast("double"))


def monthly_breadth(panel: DataFrame) -> DataFrame:
    """Instruments per month and venue, month totals, and the peak month."""
    per = panel.groupBy("month", "exchange_code").agg(F.count_distinct("asset_id").alias("n_assets"))
    tot = per.groupBy("month").agg(F.sum("n_assets").alias("n_assets")).select(
        "month", F.lit(None).cast("string").alias("exchange_code"), "n_assets"
    )
    # One row per month: ranking all months in one window is cheap.
    peak = tot.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("n_assets"), F.asc("month"))))
    peak = peak.select("month", "exchange_code", "n_assets", (F.col("_r") == 1).alias("is_peak"))
    return per.withColumn("is_peak", F.lit(False)).unionByName(peak).select(
        "month", "exchange_code", F.col("n_assets").cast("bigint"), "is_peak"
    )


def research_returns(panel: DataFrame, low: float = -1.0, high: float = 2.0) -> DataFrame:
    """Monthly returns used by the distribution charts: non-NULL and in [low, high]."""
    return panel.filter(F.col("return_local").isNotNull() & F.col("return_local").between(low, high)).select(
        F.col("return_local").alias("r")
    )


def _moments(r: DataFrame) -> DataFrame:
    """n, mean and central moments m2..m4 (divisor n) in two passes."""
    mean = r.agg(F.avg("r")).scalar()
    d = F.col("r") - mean
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("r").alias("mean"),
        F.avg(d * d).alias("m2"),
        F.avg(d * d * d).alias("m3"),
        F.avg(d * d * d * d).alias("m4"),
    )


def return_moments(panel: DataFrame) -> DataFrame:
    """Count, mean, population std, bias-corrected skewness and excess kurtosis."""
    m = _moments(research_returns(panel))
    n = F.col("n").cast("double")
    g1 = F.col("m3") / F.pow(F.col("m2"), 1.5)
    g2 = F.col("m4") / (F.col("m2") * F.col("m2")) - F.lit(3.0)
    nonflat = F.col("m2") > 0
    skew = F.when((F.col("n") >= 3) & nonflat, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((F.col("n") >= 4) & nonflat, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return m.select(
        "n",
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n") > 0, F.sqrt("m2")).alias("std"),
        skew.alias("skew"),
        kurt.alias("kurt"),
    )


def return_histogram(panel: DataFrame, bins: int = 200) -> DataFrame:
    """Density histogram of monthly returns and the fitted normal density per bin."""
    r = research_returns(panel).withColumnRenamed("r", "value")
    lo = r.agg(F.min("value")).scalar()
    hi = r.agg(F.max("value")).scalar()
    stats = r.agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    n, mu, sd = (stats.select(c).scalar() for c in ("n", "mu", "sd"))
    flat = hi == lo
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi > lo, F.least(F.floor((F.col("value") - lo) / width) + 1, F.lit(bins))).otherwise(F.lit(1))
    counts = r.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n_in_bin"))
    grid = panel.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.filter(~flat | (F.col("bin") == 1)).filter(n > 0)
    h = grid.join(counts, "bin", "left").select(
        "bin",
        F.when(flat, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when(flat, hi).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.coalesce("n_in_bin", F.lit(0)).cast("bigint").alias("n_in_bin"),
    )
    centre = (F.col("lower") + F.col("upper")) / 2
    return h.select(
        "bin", "lower", "upper", "n_in_bin",
        F.when(~flat, F.col("n_in_bin") / (n * width)).alias("density"),
        F.when(sd > 0, norm_pdf(centre, mu, sd)).alias("normal_density"),
    )


def return_quantiles(panel: DataFrame, points: int = 2000) -> DataFrame:
    """Sorted monthly returns at evenly spaced ranks, paired with normal quantiles."""
    r = research_returns(panel).withColumnRenamed("r", "value")
    stats = r.agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    n, mu, sd = (stats.select(c).scalar() for c in ("n", "mu", "sd"))
    ranges, buckets = rank_ranges(r, "value")
    idx = panel.sparkSession.range(points).select(F.col("id").cast("int").alias("i")).filter(n > 0)
    num = F.col("i").cast("long") * (n - 1)
    targets = idx.select("i", ((num - num % F.lit(points - 1)) / F.lit(points - 1)).cast("long").alias("rank"))
    v = values_at_ranks(ranges, buckets, targets, "rank", "sample_value")
    p = (F.col("rank") + F.lit(0.5)) / n
    return v.select("i", "rank", "sample_value", (mu + sd * norm_ppf(p)).alias("normal_quantile"))


def currency_ranking(dim_asset: DataFrame, k: int = 15) -> DataFrame:
    """The k currencies with the most instruments."""
    g = dim_asset.filter(F.col("currency").isNotNull()).groupBy("currency").agg(
        F.count_distinct("asset_id").alias("n_assets")
    )
    return _ranked(g, [F.desc("n_assets"), F.asc("currency")], k).select("rank", "currency", "n_assets")


def approx_monthly_breadth(raw_prices: DataFrame, dim_asset: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows (exact) and distinct instruments (HLL sketch) per venue and month.

    The sketch is mergeable, so the same aggregate serves daily partials rolled
    up into months; small groups stay in the sketch's exact coupon mode.
    """
    j = raw_prices.filter(F.col("date").isNotNull()).join(dim_asset.select("asset_id", "exchange_code"), "asset_id")
    g = j.groupBy("exchange_code", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("asset_id", lg_k)).alias("n_assets"),
    )
    return g.select("exchange_code", "month", "n_rows", F.col("n_assets").cast("bigint"))


def approx_return_quantiles(panel: DataFrame, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate per-month quantiles of monthly returns (bounded-memory sketch)."""
    p = panel.filter(F.col("return_local").isNotNull())
    g = p.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return_local", list(probs), accuracy).alias("q"),
    )
    pv = F.array(*[F.lit(float(x)) for x in probs])
    z = g.select("month", "n", F.arrays_zip(pv.alias("p"), F.col("q").alias("value")).alias("z"))
    return z.select("month", "n", F.explode("z").alias("e")).select(
        "month", F.col("e.p").alias("p"), "n", F.col("e.value").alias("value")
    )


def outlier_sensitivity(panel: DataFrame, low_q: float = 0.01, high_q: float = 0.99) -> DataFrame:
    """Per month: percentile bounds, outlier count, and means with and without outliers.

    The bounds are exact interpolated percentiles from bucketed rank ranges, so
    a month's cross-section is never gathered into one task.
    """
    p = panel.filter(F.col("return_local").isNotNull()).select("month", F.col("return_local").alias("r"))
    q = grouped_quantiles(p, ["month"], "r", [low_q, high_q])
    b = q.groupBy("month").agg(
        F.max(F.when(F.col("p") == low_q, F.col("value"))).alias("p01"),
        F.max(F.when(F.col("p") == high_q, F.col("value"))).alias("p99"),
    )
    j = p.join(b, "month")
    out = (F.col("r") < F.col("p01")) | (F.col("r") > F.col("p99"))
    return j.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("p01").alias("p01"),
        F.first("p99").alias("p99"),
        F.count_if(out).alias("n_outliers"),
        F.avg("r").alias("mean_all"),
        F.avg(F.when(~out, F.col("r"))).alias("mean_trimmed"),
        F.avg(F.least(F.greatest(F.col("r"), F.col("p01")), F.col("p99"))).alias("mean_winsorized"),
    )
