"""Studies over the finished panel and the landed bars: vendor revisions, factor
exposures and signal portfolios."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.asof import covering
from tessera.plans.ingest import price_revision_upsert
from tessera.plans.research import research_filter

FACTORS = ("mkt_rf", "smb", "hml")
#: Months of earlier returns that momentum compounds: t-12 to t-2.
MOMENTUM_MONTHS = (-12, -2)


def _months_as_known(bars: DataFrame, suffix: str) -> DataFrame:
    good = price_revision_upsert(bars).filter((F.col("close") > 0) & (F.col("adjusted_close") > 0))
    first, last = F.min_by("adjusted_close", "date"), F.max_by("adjusted_close", "date")
    return good.groupBy("asset_id", F.trunc("date", "month").alias("month")).agg(
        (last / first - 1).alias(f"return_{suffix}"), F.count(F.lit(1)).alias(f"days_{suffix}")
    )


def vintage_compare(bars: DataFrame, snapshot: _dt.datetime) -> DataFrame:
    """Monthly returns from the bars landed before ``snapshot`` against those from all bars."""
    old = _months_as_known(bars.filter(F.col("landed_at") < F.lit(snapshot).cast("timestamp_ntz")), "old")
    both = old.join(_months_as_known(bars, "new"), ["asset_id", "month"], "full")
    differs = (F.col("days_old") != F.col("days_new")) | (F.abs(F.col("return_old") - F.col("return_new")) > 1e-6)
    change = F.when(F.col("days_old").isNull(), "added").when(F.col("days_new").isNull(), "removed").when(differs, "revised")
    return both.select(
        "asset_id", "month", "return_old", "return_new", F.coalesce("days_old", F.lit(0)).alias("days_old"),
        F.coalesce("days_new", F.lit(0)).alias("days_new"), F.coalesce(change, F.lit("same")).alias("change"),
    )


def change_counts(compared: DataFrame) -> DataFrame:
    """Instrument-months per kind of change."""
    return compared.groupBy("change").agg(F.count(F.lit(1)).alias("n_months"))


def factor_exposures(panel: DataFrame, venues: DataFrame, factors: DataFrame, min_months: int = 24) -> DataFrame:
    """Least-squares regression of each instrument's excess returns on three factors.

    Coefficients come from one aggregate of centred moments per instrument; residuals are
    summed over its months, so a near-perfect fit loses no digits.  Factors without
    independent variation give NULL coefficients.
    """
    published = factors.filter((F.col("frequency") == "monthly") & (F.col("model") == "FF3"))
    wide = published.groupBy("region", F.col("date").alias("month")).agg(
        *[F.max(F.when(F.col("factor_name") == f, F.col("value"))).alias(f) for f in FACTORS]
    ).dropna()
    covered = published.select(F.col("region").alias("_covered")).distinct()
    regions = venues.select("exchange_code", "beta_region").join(covered, F.col("beta_region") == F.col("_covered"), "left")
    regions = regions.select("exchange_code", F.coalesce("_covered", F.lit("Global")).alias("region"))
    used = research_filter(panel).filter(F.col("excess_return_usd").isNotNull()).select(
        "asset_id", "exchange_code", "month", F.col("excess_return_usd").alias("y")
    )
    # Venues and factor months are bounded by the venue registry and the calendar.
    used = used.join(F.broadcast(regions), "exchange_code").join(F.broadcast(wide), ["region", "month"])

    pairs = [(a, b) for i, a in enumerate(FACTORS) for b in (*FACTORS[i:], "y")] + [("y", "y")]
    g = used.groupBy("asset_id").agg(
        F.first("region").alias("region"), F.count(F.lit(1)).alias("n_months"),
        *[F.avg(c).alias(f"mean_{c}") for c in (*FACTORS, "y")],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
        F.collect_list(F.struct("y", *FACTORS)).alias("months"),
    ).filter(F.col("n_months") >= min_months)

    m, s, h = FACTORS
    c = lambda a, b: F.col(f"{a}_{b}")
    cofactor = {
        (m, m): c(s, s) * c(h, h) - c(s, h) * c(s, h), (m, s): c(m, h) * c(s, h) - c(m, s) * c(h, h),
        (m, h): c(m, s) * c(s, h) - c(m, h) * c(s, s), (s, s): c(m, m) * c(h, h) - c(m, h) * c(m, h),
        (s, h): c(m, s) * c(m, h) - c(m, m) * c(s, h), (h, h): c(m, m) * c(s, s) - c(m, s) * c(m, s),
    }
    entry = lambda a, b: cofactor.get((a, b), cofactor.get((b, a)))
    total = lambda terms: terms[0] + terms[1] + terms[2]
    det = total([c(m, b) * entry(m, b) for b in FACTORS])
    independent = det > 1e-12 * c(m, m) * c(s, s) * c(h, h)
    g = g.withColumn("det", F.when(independent, det))
    g = g.select("*", *[(total([entry(a, b) * c(b, "y") for b in FACTORS]) / F.col("det")).alias(f"b_{a}") for a in FACTORS])
    g = g.withColumn("alpha", F.col("mean_y") - total([F.col(f"b_{a}") * F.col(f"mean_{a}") for a in FACTORS]))

    def squared_residual(x: Column) -> Column:
        return F.pow(x["y"] - F.col("alpha") - total([F.col(f"b_{a}") * x[a] for a in FACTORS]), F.lit(2.0))

    g = g.withColumn("residual", F.aggregate("months", F.lit(0.0), lambda done, x: done + squared_residual(x)))
    n = F.col("n_months").cast("double")
    distance = total([F.col(f"mean_{a}") * total([entry(a, b) * F.col(f"mean_{b}") for b in FACTORS]) for a in FACTORS])
    error = F.sqrt(F.col("residual") / (n - 4) * (1 + distance / F.col("det")) / n)
    return g.select(
        "asset_id", "region", "n_months", "alpha", F.col(f"b_{m}").alias("beta_mkt"), F.col(f"b_{s}").alias("beta_smb"),
        F.col(f"b_{h}").alias("beta_hml"), (1 - F.try_divide(F.col("residual"), n * c("y", "y"))).alias("r2"),
        F.try_divide(F.col("alpha"), error).alias("t_alpha"),
    )


#: Signals of the portfolio and premium studies.
SIGNALS = ("momentum", "reversal", "size", "beta")


def stock_signals(panel: DataFrame, screen: DataFrame, mktcap: DataFrame) -> DataFrame:
    """Common equity by month with its return and four signals, which use earlier months only.

    Signals are rounded to 10 decimals, so that equal ones stay equal.
    """
    def months_back(low: int, high: int):
        return Window.partitionBy("asset_id").orderBy("month_no").rangeBetween(low, high)

    p = panel.select(
        "asset_id", "month", "return_usd", "return_local", "beta_local", "data_quality_flag",
        (F.year("month") * 12 + F.month("month")).alias("month_no"),
    )
    past = F.collect_list("return_usd").over(months_back(*MOMENTUM_MONTHS))
    p = p.select(
        "*", past.alias("past"), F.max("return_usd").over(months_back(-1, -1)).alias("reversal"),
        F.max("beta_local").over(months_back(-1, -1)).alias("beta"),
    )
    complete = F.size("past") == MOMENTUM_MONTHS[1] - MOMENTUM_MONTHS[0] + 1
    momentum = F.when(complete, F.aggregate("past", F.lit(1.0), lambda a, r: a * (1 + r)) - 1)
    stocks = research_filter(p).filter(F.col("return_usd").isNotNull())
    stocks = stocks.join(screen.filter("is_common_equity").select("asset_id"), "asset_id", "left_semi")
    stocks = stocks.join(mktcap.select("asset_id", "month", F.col("mktcap_beg").alias("size")), ["asset_id", "month"], "left")
    signals = {"momentum": momentum, "reversal": F.col("reversal"), "size": F.col("size"), "beta": F.col("beta")}
    # Adding zero makes a negative zero equal to zero.
    return stocks.select("asset_id", "month", "return_usd", *[(F.round(v, 10) + F.lit(0.0)).alias(k) for k, v in signals.items()])


def signal_portfolios(panel: DataFrame, screen: DataFrame, mktcap: DataFrame) -> DataFrame:
    """Monthly low and high fifths of common equity by momentum, reversal, size and beta."""
    stocks = stock_signals(panel, screen, mktcap)
    entries = F.array(*[F.struct(F.lit(k).alias("signal"), F.col(k).alias("value")) for k in SIGNALS])
    long = stocks.select("asset_id", "month", "return_usd", F.explode(entries).alias("e")).select(
        "asset_id", "month", "return_usd", "e.signal", "e.value"
    ).filter(F.col("value").isNotNull())
    group = Window.partitionBy("signal", "month")
    ranked = long.select(
        "*", F.row_number().over(group.orderBy("value", "asset_id")).alias("rank"), F.count(F.lit(1)).over(group).alias("n")
    )
    fifth = F.floor(F.col("n") / 5)
    out = ranked.filter(F.col("n") >= 5).groupBy("signal", "month").agg(
        F.first("n").alias("n"), F.avg(F.when(F.col("rank") <= fifth, F.col("return_usd"))).alias("low_return"),
        F.avg(F.when(F.col("rank") > F.col("n") - fifth, F.col("return_usd"))).alias("high_return"),
    )
    return out.withColumn("spread", F.col("high_return") - F.col("low_return"))


def index_survivorship(membership: DataFrame, first_snapshots: DataFrame, clean: DataFrame) -> DataFrame:
    """Daily returns of each fund's members at the time, and of today's members carried backward.

    Members are joined with their own price rows, so a day costs as much as it has priced members.
    """
    # CODE.VENUE names the share VENUE:CODE:equity.
    parts = F.regexp_extract("member", r"^(.*)\.([^.]*)$", 1), F.regexp_extract("member", r"^(.*)\.([^.]*)$", 2)
    stays = membership.select(
        F.col("asset_id").alias("fund"), "member", "start_date", "end_date", F.concat_ws(":", parts[1], parts[0], F.lit("equity")).alias("asset_id")
    )
    # All stays of a member in one row: a price row is then counted once, however often the member came back.
    stays = stays.groupBy("fund", "member", "asset_id").agg(
        F.collect_list(F.struct("start_date", "end_date")).alias("stays"), F.max(F.col("end_date").isNull()).alias("today")
    )
    priced = clean.filter((F.col("return_flag") == "clean") & F.col("daily_return").isNotNull()).select("asset_id", "date", "daily_return")
    rows = stays.join(priced, "asset_id").join(first_snapshots.withColumnRenamed("asset_id", "fund"), "fund").filter("date >= first_snapshot")
    then = F.exists("stays", lambda s: (s["start_date"] <= F.col("date")) & (s["end_date"].isNull() | (F.col("date") < s["end_date"])))
    rows = rows.select("fund", "date", "daily_return", "today", then.alias("then")).filter(F.col("today") | F.col("then"))
    mean = lambda who: F.avg(F.when(F.col(who), F.col("daily_return")))
    days = rows.groupBy("fund", "date").agg(
        F.count_if("then").alias("n_priced"), mean("then").alias("return_then"),
        F.count_if("today").alias("n_priced_today"), mean("today").alias("return_today"),
    )
    held = covering(days.select("fund", "date"), membership.withColumnRenamed("asset_id", "fund"), ["fund"], "date", "start_date", "end_date")
    members = held.groupBy("fund", "date").agg(F.count_distinct("member").alias("n_members"))
    return days.join(members, ["fund", "date"], "left").select(
        F.col("fund").alias("asset_id"), "date", F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        "n_priced", "return_then", "n_priced_today", "return_today",
    )
