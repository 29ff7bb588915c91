"""Acceptance gates: structural integrity, coverage, factor alignment and
reconstruction, and placeholder detection."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.islands import run_ids
from tessera.operators.order_stats import grouped_quantiles
from tessera.operators.rolling import pearson
from tessera.plans.research import research_filter
from tessera.plans.risk import venue_of

# A Monday: weekday counts are measured from here.
_EPOCH_MONDAY = _dt.date(1970, 1, 5)


def _check(name: str, df: DataFrame, n: Column) -> DataFrame:
    return df.agg(n.alias("n_violations")).select(F.lit(name).alias("check"), F.col("n_violations").cast("bigint"))


def integrity_gate(raw_prices: DataFrame, dim_asset: DataFrame, splits: DataFrame, dividends: DataFrame,
                   panel: DataFrame, fx_raw: DataFrame) -> DataFrame:
    """Duplicate keys, orphans and NULL core fields, one row per check."""
    ids = dim_asset.select("asset_id")

    def dupes(name, df, keys):
        total = df.agg(F.count(F.lit(1)).alias("t"))
        distinct = df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("d"))
        return total.select(F.lit(name).alias("check"), (F.col("t") - distinct.select("d").scalar()).alias("n_violations"))

    def orphans(name, df):
        return _check(name, df.join(ids, "asset_id", "left_anti"), F.count(F.lit(1)))

    parts = [
        dupes("raw_price_duplicate_keys", raw_prices, ["asset_id", "date"]),
        orphans("raw_price_orphans", raw_prices),
        _check("raw_price_null_core", raw_prices,
               F.count_if(F.col("date").isNull() | F.col("close").isNull() | F.col("adjusted_close").isNull())),
        orphans("split_orphans", splits),
        orphans("dividend_orphans", dividends),
        dupes("panel_duplicate_keys", panel, ["asset_id", "month"]),
        orphans("panel_orphans", panel),
        dupes("fx_duplicate_keys", fx_raw, ["date", "base_currency", "quote_currency"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("n_violations").cast("bigint"), (F.col("n_violations") == 0).alias("passed"))


def weekdays_before(d: Column) -> Column:
    """Number of Monday-Friday days from a fixed Monday up to (excluding) ``d``."""
    k = F.datediff(d, F.lit(_EPOCH_MONDAY))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(5))


def opening_days(calendar: DataFrame) -> DataFrame:
    """Per venue and day of its ``calendar``: whether it is open, and how many more opening days than
    weekdays there were up to it.

    Days that the calendar leaves out count as weekdays do.  With this index, the opening days
    between any two dates are a difference of two lookups.
    """
    span = calendar.groupBy("exchange_code").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select("exchange_code", "hi", F.explode(F.sequence("lo", "hi")).alias("date"))
    weekday = F.dayofweek("date").between(2, 6)
    days = days.join(calendar, ["exchange_code", "date"], "left").select(
        "exchange_code", "date", "hi", F.coalesce("is_trading_day", weekday).alias("open"), weekday.alias("_weekday")
    )
    so_far = Window.partitionBy("exchange_code").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    more = F.sum(F.col("open").cast("int") - F.col("_weekday").cast("int")).over(so_far)
    return days.select("exchange_code", "date", "hi", "open", more.alias("more"))


def coverage_gate(clean: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Per instrument coverage against its venue's ``calendar``; days without an entry are open on weekdays.

    The index of opening days has one row per venue and calendar day, so it is broadcast.
    """
    c = clean.select("asset_id", "date", "return_flag", venue_of().alias("exchange_code"))
    weekday = F.dayofweek("date").between(2, 6)
    through = weekdays_before(F.date_add("date", 1))
    if calendar is None:
        c = c.select("*", weekday.alias("open"), through.alias("opened"))
    else:
        index = opening_days(calendar)
        last = index.filter(F.col("date") == F.col("hi")).select("exchange_code", F.col("hi").alias("_hi"), F.col("more").alias("_more"))
        c = c.join(F.broadcast(index.drop("hi")), ["exchange_code", "date"], "left").join(F.broadcast(last), "exchange_code", "left")
        after = F.when(F.col("date") > F.col("_hi"), F.col("_more")).otherwise(0)
        c = c.select("asset_id", "date", "return_flag", F.coalesce("open", weekday).alias("open"),
                     (through + F.coalesce("more", after)).alias("opened"))
    per_asset = Window.partitionBy("asset_id")
    c = c.select("*", F.min("date").over(per_asset).alias("first"), F.max("date").over(per_asset).alias("last"))
    # Gaps are measured between rows on opening days and the history's first and last rows.
    # A row on a closed day does not interrupt a run of missing days.
    bounds = c.filter(F.col("open") | (F.col("date") == F.col("first")) | (F.col("date") == F.col("last")))
    w = Window.partitionBy("asset_id").orderBy("date")
    gap = F.col("opened") - F.col("open").cast("int") - F.lag("opened").over(w)
    gaps = bounds.select("asset_id", gap.alias("gap")).groupBy("asset_id").agg(F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap"))
    g = c.groupBy("asset_id").agg(
        (F.max_by("opened", "date") - F.min_by(F.col("opened") - F.col("open").cast("int"), "date")).alias("expected"),
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("return_flag") == "sentinel").alias("n_sentinel"),
    ).join(gaps, "asset_id")
    return g.select(
        "asset_id", F.col("expected").cast("bigint").alias("expected"), "n_rows",
        F.try_divide(F.col("n_rows").cast("double"), F.col("expected").cast("double")).alias("completeness"),
        F.greatest(F.col("max_gap"), F.lit(0)).cast("bigint").alias("max_gap"),
        (F.col("n_sentinel") / F.col("n_rows")).alias("sentinel_share"),
    )


def calendar_disagreement(inferred: DataFrame, supplied: DataFrame) -> DataFrame:
    """Per venue: days with bars that the supplied calendar has closed, and open days without any bar.

    Only days that both calendars have are compared.
    """
    other = supplied.select("exchange_code", "date", F.col("is_trading_day").alias("open"))
    return inferred.join(other, ["exchange_code", "date"]).groupBy("exchange_code").agg(
        F.count_if(F.col("is_trading_day") & ~F.col("open")).alias("n_closed_with_bars"),
        F.count_if(~F.col("is_trading_day") & F.col("open")).alias("n_open_without_bars"),
    )


def factor_alignment(panel: DataFrame, factors: DataFrame, venue: str = "USX", lags=range(-3, 4),
                     anchor_month: _dt.date = _dt.date(2020, 3, 1), anchor_value: float = -0.1335,
                     anchor_tol: float = 0.005, gate: float = 0.95) -> DataFrame:
    """Correlation of the panel's market return with the published factor by lag,
    plus the anchor-month check."""
    m = research_filter(panel.filter(F.col("exchange_code") == venue)).groupBy("month").agg(
        F.avg("excess_return_usd").alias("m")
    ).filter(F.col("m").isNotNull())
    f = factors.filter(
        (F.col("region") == "US") & (F.col("model") == "FF3") & (F.col("frequency") == "monthly")
        & (F.col("factor_name") == "mkt_rf")
    ).select(F.col("date").alias("f_month"), F.col("value").alias("f"))
    shifted = f.select("f", "f_month", F.explode(F.array(*[F.lit(x) for x in lags])).alias("lag"))
    # A factor value is used only in its own month or later: month t uses f(t - lag).
    shifted = shifted.select("lag", "f", F.add_months("f_month", F.col("lag")).alias("month"))
    j = shifted.join(m, "month")
    a, b = F.col("m"), F.col("f")
    g = j.groupBy("lag").agg(
        F.count(F.lit(1)).alias("n"), F.sum(a).alias("sa"), F.sum(b).alias("sb"), F.sum(a * a).alias("saa"),
        F.sum(b * b).alias("sbb"), F.sum(a * b).alias("sab"),
    )
    n = F.col("n").cast("double")
    g = g.select(F.col("lag").cast("int"), F.col("n").cast("bigint"),
                 F.when(F.col("n") >= 3, pearson(n, F.col("sa"), F.col("sb"), F.col("saa"), F.col("sbb"), F.col("sab"))).alias("corr"))
    all_lags = panel.sparkSession.createDataFrame([(x,) for x in lags], "lag int")
    g = all_lags.join(g, "lag", "left").select("lag", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "corr")
    anchor = f.filter(F.col("f_month") == F.lit(anchor_month)).agg(F.first("f")).scalar()
    corr0 = g.filter(F.col("lag") == 0).agg(F.first("corr")).scalar()
    passed = F.coalesce((F.abs(anchor - F.lit(anchor_value)) <= anchor_tol) & (corr0 >= gate), F.lit(False))
    lag_rows = g.select("lag", "n", "corr", F.lit(None).cast("double").alias("anchor"), F.lit(None).cast("boolean").alias("passed"))
    gate_row = panel.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("lag"), F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("double").alias("corr"),
        anchor.cast("double").alias("anchor"), passed.alias("passed"),
    )
    return lag_rows.unionByName(gate_row)


def factor_reconstruction(panel: DataFrame, mktcap: DataFrame, book: DataFrame, factors: DataFrame,
                          venue: str = "USX", gate: float = 0.95) -> DataFrame:
    """Rebuild market, size and value factors from the panel and compare them
    with the published US monthly factors.

    Market: value-weighted excess USD return (beginning-of-month market value).
    Size: small-minus-big halves at the monthly median market value.  Value:
    top minus bottom 30% by book-to-market.  Breakpoints are monthly exact
    percentiles over one cross-section.
    """
    p = research_filter(panel.filter(F.col("exchange_code") == venue)).select(
        "asset_id", "month", "return_usd", "excess_return_usd"
    )
    p = p.join(mktcap.select("asset_id", "month", "mktcap_beg"), ["asset_id", "month"], "left")
    p = p.join(book, ["asset_id", "month"], "left")
    p = p.withColumn("btm", F.try_divide(F.col("book_equity"), F.col("mktcap_beg")))
    bp = p.groupBy("month").agg(
        F.percentile("mktcap_beg", 0.5).alias("size_med"),
        F.percentile("btm", 0.3).alias("btm_lo"),
        F.percentile("btm", 0.7).alias("btm_hi"),
    )
    p = p.join(bp, "month")
    wt = F.col("mktcap_beg")

    def weighted(ret: str, chosen: Column) -> Column:
        held = chosen & F.col(ret).isNotNull()
        return F.try_divide(F.sum(F.when(held, F.col(ret) * wt)), F.sum(F.when(held, wt)))

    own = p.groupBy("month").agg(
        weighted("excess_return_usd", F.lit(True)).alias("mkt_rf"),
        (weighted("return_usd", wt <= F.col("size_med")) - weighted("return_usd", wt > F.col("size_med"))).alias("smb"),
        (weighted("return_usd", F.col("btm") >= F.col("btm_hi")) - weighted("return_usd", F.col("btm") <= F.col("btm_lo"))).alias("hml"),
    )
    own_long = own.select("month", F.explode(F.array(*[
        F.struct(F.lit(n).alias("factor_name"), F.col(n).alias("own")) for n in ("mkt_rf", "smb", "hml")
    ])).alias("e")).select("month", "e.factor_name", "e.own")
    pub = factors.filter(
        (F.col("region") == "US") & (F.col("model") == "FF3") & (F.col("frequency") == "monthly")
    ).select(F.col("date").alias("month"), "factor_name", F.col("value").alias("published"))
    j = own_long.join(pub, ["month", "factor_name"]).filter(F.col("own").isNotNull())
    a, b = F.col("own"), F.col("published")
    g = j.groupBy("factor_name").agg(
        F.count(F.lit(1)).alias("n_months"), F.sum(a).alias("sa"), F.sum(b).alias("sb"), F.sum(a * a).alias("saa"),
        F.sum(b * b).alias("sbb"), F.sum(a * b).alias("sab"),
    )
    n = F.col("n_months").cast("double")
    corr = F.when(F.col("n_months") >= 3, pearson(n, F.col("sa"), F.col("sb"), F.col("saa"), F.col("sbb"), F.col("sab")))
    return g.select("factor_name", "n_months", corr.alias("corr"), F.coalesce(corr >= gate, F.lit(False)).alias("passed"))


def placeholder_runs(raw_prices: DataFrame, min_run: int = 5, early_days: int = 365) -> DataFrame:
    """Runs of repeated closes or zero volume, marking those in early history."""
    r = raw_prices.filter(F.col("date").isNotNull()).select("asset_id", "date", "close", "volume")
    w = Window.partitionBy("asset_id").orderBy("date")
    first = F.min("date").over(Window.partitionBy("asset_id"))
    r = r.select("*", first.alias("first_date"))
    flat_on = F.col("close").isNotNull()
    zero_on = F.coalesce(F.col("volume") == 0, F.lit(False))
    r = r.select(
        "*",
        (~(flat_on & F.coalesce(F.col("close") == F.lag("close").over(w), F.lit(False)))).alias("_flat_new"),
        (~(zero_on & F.coalesce(F.lag("volume").over(w) == 0, F.lit(False)))).alias("_zero_new"),
    )
    out = None
    for kind, on, starts in (("flat", flat_on, "_flat_new"), ("zero_volume", zero_on, "_zero_new")):
        k = run_ids(r, "asset_id", "date", F.col(starts), "_run")
        g = k.filter(on).groupBy("asset_id", "_run").agg(
            F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_rows"),
            F.first("first_date").alias("first_date"),
        ).filter(F.col("n_rows") >= min_run)
        g = g.select("asset_id", F.lit(kind).alias("kind"), "start_date", "end_date", "n_rows",
                     (F.datediff("start_date", "first_date") <= early_days).alias("early"))
        out = g if out is None else out.unionByName(g)
    return out


def benchmark_audit(integrity: DataFrame, alignment: DataFrame, vendor_check: DataFrame, clean: DataFrame,
                    delisted: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row per acceptance criterion with its evidence; ``verdict`` is added by :func:`with_verdict`."""
    def row(name: str, df: DataFrame, n: Column, value: Column, passed: Column) -> DataFrame:
        return df.agg(n.cast("long").alias("n"), value.cast("double").alias("value"), passed.cast("boolean").alias("passed")).select(
            F.lit(name).alias("criterion"), "n", "value", "passed"
        )

    no = F.lit(False)
    failed = F.count_if(~F.col("passed"))
    unflagged = clean.groupBy("asset_id").agg(F.every(F.coalesce(F.col("return_flag") == "clean", no)).alias("c")).filter("c")
    agreed = F.avg(F.col("passed").cast("double"))
    imputed = delisted.filter((F.col("delisting_flag") == "imputed") & F.col("return_local").isNotNull())
    bias = F.avg(F.col("return_with_delisting") - F.col("return_local"))
    last = F.col("lag").isNull()
    complete = coverage.select(F.lit("all").alias("g"), "completeness").filter(F.col("completeness").isNotNull())
    median = grouped_quantiles(complete, ["g"], "completeness", [0.5])
    covered = row("coverage", complete, F.count(F.lit(1)), F.lit(None), F.lit(None))
    parts = [
        row("integrity", integrity, failed, F.lit(None), failed == 0),
        row("anchor", alignment, F.coalesce(F.max(F.when(F.col("lag") == 0, F.col("n"))), F.lit(0)),
            F.max(F.when(last, F.col("anchor"))), F.coalesce(F.max(F.when(last, F.col("passed"))), no)),
        row("vendor_returns", vendor_check.join(unflagged, "asset_id", "left_semi"), F.count(F.lit(1)), agreed, F.coalesce(agreed == 1, no)),
        row("delisting_bias", imputed, F.count(F.lit(1)), bias, F.coalesce(bias < 0, no)),
        covered.select("criterion", "n", median.agg(F.max("value")).scalar().alias("value"), "passed"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_verdict(criteria: DataFrame) -> DataFrame:
    """The criteria and an overall row that passes when none of them failed."""
    failed = F.count_if(~F.col("passed"))
    verdict = criteria.agg(failed.alias("n"), (failed == 0).alias("passed"))
    return criteria.unionByName(verdict.select(F.lit("verdict").alias("criterion"), "n", F.lit(None).cast("double").alias("value"), "passed"))
