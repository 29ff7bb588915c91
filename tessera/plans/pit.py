"""Point-in-time returns and look-ahead-free joins.

Everything here uses only information known at each date: unadjusted closes
plus the splits and dividends landed for past dates, share counts dated on or
before the day, and statement figures once they are public.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import alias_currency, nan_to_null
from tessera.operators.asof import asof_lookup, fill_daily
from tessera.operators.rolling import pearson

SPLIT_RATIO = r"^\s*([0-9]*\.?[0-9]+)\s*[/:]\s*([0-9]*\.?[0-9]+)\s*$"


def split_factor(ratio) -> F.Column:
    """'a/b' or 'a:b' with positive decimals -> a / b; anything else NULL."""
    a = F.regexp_extract(ratio, SPLIT_RATIO, 1).try_cast("double")
    b = F.regexp_extract(ratio, SPLIT_RATIO, 2).try_cast("double")
    return F.when(ratio.rlike(SPLIT_RATIO) & (a > 0) & (b > 0), a / b)


def _roll_forward(priced: DataFrame, events: DataFrame) -> DataFrame:
    """Move each event to its asset's first priced day on or after its date;
    events after the last priced day are dropped."""
    p = priced.select("asset_id", "date", F.lit(1).alias("_side"), F.col("date").alias("_pd"),
                      F.lit(None).cast("double").alias("factor"), F.lit(None).cast("double").alias("amount"))
    e = events.select("asset_id", "date", F.lit(0).alias("_side"), F.lit(None).cast("date").alias("_pd"),
                      "factor", "amount")
    u = p.unionByName(e)
    # Walk each history backwards (a priced day sorts before an event on the
    # same date), so a running last-non-NULL is the next priced day on or
    # after the event: linear, unlike an unbounded-following frame.
    w = (Window.partitionBy("asset_id").orderBy(F.desc("date"), F.desc("_side"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rolled = u.select("*", F.last("_pd", ignorenulls=True).over(w).alias("roll_date"))
    return rolled.filter((F.col("_side") == 0) & F.col("roll_date").isNotNull()).select(
        "asset_id", F.col("roll_date").alias("date"), "factor", "amount"
    )


def pit_total_return(raw_prices: DataFrame, splits: DataFrame, dividends: DataFrame,
                     sentinel: float = 99000.0) -> DataFrame:
    """Daily total return and index from unadjusted closes and known events."""
    priced = raw_prices.filter(F.col("close") > 0).select("asset_id", "date", "close")
    s = splits.select("asset_id", "date", split_factor(F.col("split_ratio")).alias("factor"),
                      F.lit(None).cast("double").alias("amount")).filter(F.col("factor").isNotNull())
    amt = F.coalesce(nan_to_null("unadjusted_value"), nan_to_null("value"))
    d = dividends.select("asset_id", "date", F.lit(None).cast("double").alias("factor"), amt.alias("amount")).filter(
        F.col("amount").isNotNull() & (F.col("amount") <= sentinel)
    )
    ev = _roll_forward(priced, s.unionByName(d)).groupBy("asset_id", "date").agg(
        F.product("factor").alias("split_factor"), F.sum("amount").alias("dividend")
    )
    j = priced.join(ev, ["asset_id", "date"], "left").select(
        "asset_id", "date", "close",
        F.coalesce("split_factor", F.lit(1.0)).alias("split_factor"),
        F.coalesce("dividend", F.lit(0.0)).alias("dividend"),
    )
    w = Window.partitionBy("asset_id").orderBy("date")
    j = j.select("*", F.lag("close").over(w).alias("prev_close"))
    tr = (F.col("close") + F.col("dividend")) * F.col("split_factor") / F.col("prev_close") - F.lit(1.0)
    j = j.select("*", tr.alias("total_return"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = F.coalesce(F.product(F.lit(1.0) + F.col("total_return")).over(run), F.lit(1.0))
    return j.select("asset_id", "date", "close", "split_factor", "dividend", "total_return",
                    idx.alias("tr_index"), "prev_close")


PIT_COLUMNS = ["asset_id", "date", "close", "split_factor", "dividend", "total_return", "tr_index"]


def vendor_return_check(pit: DataFrame, clean: DataFrame) -> DataFrame:
    """Per instrument: agreement of point-in-time and vendor-adjusted returns."""
    pairs = pit.join(clean.select("asset_id", "date", "daily_return"), ["asset_id", "date"]).filter(
        F.col("total_return").isNotNull() & F.col("daily_return").isNotNull()
    )
    a, b = F.col("total_return"), F.col("daily_return")
    g = pairs.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum(a).alias("sa"), F.sum(b).alias("sb"),
        F.sum(a * a).alias("saa"), F.sum(b * b).alias("sbb"), F.sum(a * b).alias("sab"),
        F.count_if(F.abs(a - b) > 0.01).alias("n_divergent"),
    )
    n = F.col("n_pairs").cast("double")
    corr = F.when(F.col("n_pairs") >= 3, pearson(n, F.col("sa"), F.col("sb"), F.col("saa"), F.col("sbb"), F.col("sab")))
    g = g.select("asset_id", "n_pairs", corr.alias("corr"), "n_divergent")
    split_days = pit.filter(F.col("split_factor") != 1.0)
    moved = F.col("close") * F.col("split_factor") / F.col("prev_close")
    sp = split_days.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_splits"),
        F.count_if(moved.between(0.5, 2.0)).alias("n_splits_shown"),
    )
    out = g.join(sp, "asset_id", "left")
    return out.select(
        "asset_id", "n_pairs", "corr", F.coalesce(F.col("corr") > 0.999, F.lit(False)).alias("passed"),
        "n_divergent", F.coalesce("n_splits", F.lit(0)).alias("n_splits"),
        F.coalesce("n_splits_shown", F.lit(0)).alias("n_splits_shown"),
    )


def monthly_compounded(pit: DataFrame, dim_asset: DataFrame, clean_fx: DataFrame) -> DataFrame:
    """Compounded monthly returns; FX at the instrument's own month-end dates.

    FX rates are densified to one row per currency and day.  That table is bounded by
    the currencies times the calendar, so it is broadcast to the month ends, most of
    which share a few currencies.  USD instruments look nothing up.
    """
    m = pit.groupBy("asset_id", F.trunc("date", "month").alias("month")).agg(
        F.max("date").alias("end_date"),
        F.product(F.lit(1.0) + F.col("total_return")).alias("_g"),
        F.count("total_return").alias("_n"),
    )
    m = m.select("asset_id", "month", "end_date", F.when(F.col("_n") > 0, F.col("_g") - 1.0).alias("return_local"))
    w = Window.partitionBy("asset_id").orderBy("month")
    m = m.select("*", F.lag("end_date").over(w).alias("prev_end"))
    m = m.join(dim_asset.select("asset_id", "currency"), "asset_id", "left")
    m = m.withColumn("fx_currency", F.when(F.col("currency") != "USD", alias_currency("currency")))
    usd = clean_fx.filter(F.col("quote_currency") == "USD").select(
        F.col("base_currency").alias("fx_currency"), "date", "rate"
    )
    until = pit.agg(F.max("date")).scalar()
    daily = fill_daily(usd, ["fx_currency"], "date", ["rate"], until)
    end_fx = daily.select("fx_currency", F.col("date").alias("end_date"), F.col("rate").alias("fx_end"))
    prev_fx = daily.select("fx_currency", F.col("date").alias("prev_end"), F.col("rate").alias("fx_prev"))
    m = m.join(F.broadcast(end_fx), ["fx_currency", "end_date"], "left")
    m = m.join(F.broadcast(prev_fx), ["fx_currency", "prev_end"], "left")
    conv = (F.lit(1.0) + F.col("return_local")) * F.col("fx_end") / F.col("fx_prev") - F.lit(1.0)
    ret_usd = F.when(F.col("currency") == "USD", F.col("return_local")).otherwise(conv)
    return m.select("asset_id", "month", "end_date", "return_local", ret_usd.alias("return_usd"))


def fx_consistency(fx_quotes: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Residual of direct x inverse USD quotes for currencies quoted both ways."""
    from tessera.operators.keyed import first_per_key

    q = fx_quotes.select("base_currency", "quote_currency", "date", nan_to_null("close").alias("close"), "landed_at")
    first = first_per_key(q, ["base_currency", "quote_currency", "date"], ["landed_at"], ["close"])
    direct = first.filter((F.col("quote_currency") == "USD") & (F.col("close") > 0)).select(
        F.col("base_currency").alias("currency"), "date", F.col("close").alias("direct_rate")
    )
    inverse = first.filter((F.col("base_currency") == "USD") & (F.col("close") > 0)).select(
        F.col("quote_currency").alias("currency"), "date", F.col("close").alias("inverse_rate")
    )
    j = direct.join(inverse, ["currency", "date"])
    resid = F.col("direct_rate") * F.col("inverse_rate") - F.lit(1.0)
    return j.select("currency", "date", "direct_rate", "inverse_rate", resid.alias("residual"),
                    (F.abs(resid) > tolerance).alias("flagged"))


def _shares_value(shares: DataFrame) -> DataFrame:
    return shares.select(
        "asset_id", "date",
        F.coalesce(F.col("shares_raw").cast("double"), F.col("shares_mln") * F.lit(1e6)).alias("shares"),
    )


def _month_ends(clean: DataFrame) -> DataFrame:
    return clean.groupBy("asset_id", F.trunc("date", "month").alias("month")).agg(
        F.max("date").alias("d"),
        F.max_by("close", "date").alias("close_end"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("volume") == 0).alias("n_zero_volume"),
        F.sum("volume").alias("volume_sum"),
        F.avg(F.when(F.col("daily_return").isNotNull() & (F.col("close") * F.col("volume") > 0),
                     F.abs("daily_return") / (F.col("close") * F.col("volume")))).alias("amihud"),
    )


def lagged_market_cap(clean: DataFrame, shares: DataFrame) -> DataFrame:
    """Beginning-of-month market value from the previous calendar month's end."""
    me = _month_ends(clean).select("asset_id", "month", "d", "close_end")
    me = asof_lookup(me, _shares_value(shares), ["asset_id"], "d", "date", ["shares"])
    me = me.select("asset_id", "month", "close_end", "shares", (F.col("close_end") * F.col("shares")).alias("mktcap_end"))
    prev = me.select("asset_id", F.add_months("month", 1).alias("month"), F.col("mktcap_end").alias("mktcap_beg"))
    return me.join(prev, ["asset_id", "month"], "left").select(
        "asset_id", "month", "close_end", "shares", "mktcap_end", "mktcap_beg"
    )


def liquidity_flags(clean: DataFrame, shares: DataFrame) -> DataFrame:
    """Zero-volume days, Amihud illiquidity and turnover per instrument-month."""
    me = _month_ends(clean)
    me = asof_lookup(me, _shares_value(shares), ["asset_id"], "d", "date", ["shares"])
    return me.select(
        "asset_id", "month", "n_days", "n_zero_volume", "amihud",
        F.try_divide(F.col("volume_sum").cast("double"), F.col("shares")).alias("turnover_ratio"),
    )


def fundamentals_as_of(panel: DataFrame, financials: DataFrame, quarterly_lag: int = 3, yearly_lag: int = 6) -> DataFrame:
    """Statement figures public before each panel month, as first reported.

    Per series (instrument, period, statement, line item) the best figure so
    far (latest report date among those available) changes only at
    availability events; each state is expanded over the months it covers and
    equi-joined to the panel, so no instrument's months are paired with all of
    its filings.
    """
    lag = F.when(F.col("period_type") == "quarterly", F.lit(quarterly_lag)).otherwise(F.lit(yearly_lag))
    # greatest() skips NULL, so a missing filing date leaves the lagged report date.
    avail = F.greatest(F.add_months("report_date", lag), F.col("filing_date"))
    f = financials.select("asset_id", "period_type", "statement_type", "line_item", "report_date", "value",
                          avail.alias("available_date"))
    f = f.withColumn("valid_from", F.add_months(F.trunc("available_date", "month"), 1))
    key = ["asset_id", "period_type", "statement_type", "line_item"]
    w = Window.partitionBy(*key).orderBy("available_date", "report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f = f.select(*key, "valid_from", F.max(F.struct("report_date", "available_date", "value")).over(w).alias("best"))
    states = f.groupBy(*key, "valid_from").agg(F.max("best").alias("best"))
    wn = Window.partitionBy(*key).orderBy("valid_from")
    states = states.select("*", F.lead("valid_from").over(wn).alias("valid_to"))
    last_month = panel.groupBy("asset_id").agg(F.max("month").alias("last_month"))
    states = states.join(last_month, "asset_id")
    end = F.coalesce(F.add_months("valid_to", -1), F.col("last_month"))
    states = states.filter(F.col("valid_from") <= end)
    exploded = states.select(*key, "best", F.explode(F.sequence("valid_from", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    j = exploded.join(panel.select("asset_id", "month"), ["asset_id", "month"])
    return j.select("asset_id", "month", "period_type", "statement_type", "line_item",
                    F.col("best.report_date").alias("report_date"),
                    F.col("best.available_date").alias("available_date"),
                    F.col("best.value").alias("value"))


def delisting_returns(panel: DataFrame, delistings: DataFrame) -> DataFrame:
    """Delisting return attached to each delisted instrument's final panel month."""
    last = panel.groupBy("asset_id").agg(F.max_by("return_local", "month").alias("return_local"),
                                         F.max("month").alias("month"))
    d = delistings.select("asset_id", "reason", "venue_group", nan_to_null("delisting_return").alias("vendor"))
    j = d.join(last, "asset_id")
    imputed = (
        F.when((F.col("reason") == "performance") & (F.col("venue_group") == "nyse_amex"), F.lit(-0.30))
        .when((F.col("reason") == "performance") & F.col("venue_group").isin("nasdaq", "otc"), F.lit(-0.55))
    )
    dr = F.coalesce(F.col("vendor"), imputed)
    flag = F.when(F.col("vendor").isNotNull(), "vendor").when(imputed.isNotNull(), "imputed").otherwise("none")
    j = j.select("asset_id", "month", "reason", "venue_group", "return_local", dr.alias("delisting_return"),
                 flag.alias("delisting_flag"))
    with_dl = F.when(F.col("delisting_return").isNull(), F.col("return_local")).otherwise(
        (F.lit(1.0) + F.col("return_local")) * (F.lit(1.0) + F.col("delisting_return")) - F.lit(1.0)
    )
    return j.select("*", with_dl.alias("return_with_delisting"))


def delisting_summary(adjusted: DataFrame) -> DataFrame:
    """Mean final-month return with and without the delisting adjustment."""
    return adjusted.agg(F.avg("return_local").alias("mean_without"), F.avg("return_with_delisting").alias("mean_with"))
