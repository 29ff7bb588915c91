"""Fundamentals payloads -> statements, earnings, shares, insiders, holdings,
profiles and index membership.

Payloads are parsed once into Spark's VARIANT type on the executors.  Unlike a
``from_json`` map schema, one ragged value (a section that is a string, a
member that is a number) does not null its neighbours: every level is read
with ``try_variant_get`` and non-objects simply yield nothing.  Numbers are
read leniently through their text form, so JSON numbers and numeric strings
both parse while booleans, 'None', '-' and other text give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import lenient_date, lenient_double, lenient_long
from tessera.operators.asof import covering
from tessera.operators.islands import run_ids
from tessera.operators.keyed import first_per_key

STATEMENTS = ("Balance_Sheet", "Income_Statement", "Cash_Flow")
PERIODS = ("quarterly", "yearly")
STATEMENT_META = ("date", "filing_date", "currency_symbol")


def _obj(v: Column, path: str = "$") -> Column:
    """The object at ``path`` as map<string, variant>; NULL unless an object."""
    return F.try_variant_get(v, path, "map<string,variant>")


def _arr(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _text(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "string")


def _member(m: Column, key: str) -> Column:
    """Member ``key`` of a map<string, variant>, as variant (NULL if absent)."""
    return F.try_element_at(m, F.lit(key))


def _num(v: Column) -> Column:
    return lenient_double(_text(v))


def parsed_payloads(fundamentals: DataFrame) -> DataFrame:
    """(asset_id, landed_at, v, is_object) with the payload parsed to VARIANT."""
    p = fundamentals.select("asset_id", "landed_at", F.try_parse_json("payload").alias("v"))
    return p.withColumn("is_object", _obj(F.col("v")).isNotNull())


def quarantined_payloads(fundamentals: DataFrame) -> DataFrame:
    """Payloads that are not valid JSON objects, for the quarantine table."""
    return parsed_payloads(fundamentals).filter(~F.col("is_object")).select("asset_id", "landed_at")


def latest_payloads(fundamentals: DataFrame) -> DataFrame:
    """Each instrument's latest-landed parseable payload."""
    p = parsed_payloads(fundamentals).filter(F.col("is_object"))
    latest = p.groupBy("asset_id").agg(F.max("landed_at").alias("landed_at"))
    return p.join(latest, ["asset_id", "landed_at"]).dropDuplicates(["asset_id", "landed_at"])


def financials_load(fundamentals: DataFrame) -> DataFrame:
    """Statement line items, long, as first reported."""
    p = parsed_payloads(fundamentals).filter(F.col("is_object"))
    sections = F.array(*[
        F.struct(F.lit(st).alias("statement_type"), F.lit(pt).alias("period_type"),
                 _obj(F.col("v"), f"$.Financials.{st}.{pt}").alias("entries"))
        for st in STATEMENTS for pt in PERIODS
    ])
    s = p.select("asset_id", "landed_at", F.explode(sections).alias("s")).select(
        "asset_id", "landed_at", "s.statement_type", "s.period_type", "s.entries"
    )
    e = s.select(
        "asset_id", "landed_at", "statement_type", "period_type",
        F.explode("entries").alias("report_key", "entry"),
    ).withColumn("items", _obj(F.col("entry"))).filter(F.col("items").isNotNull())
    e = e.select(
        "asset_id", "landed_at", "statement_type", "period_type",
        lenient_date("report_key").alias("report_date"),
        lenient_date(_text(_member(F.col("items"), "filing_date"))).alias("filing_date"),
        _text(_member(F.col("items"), "currency_symbol")).alias("currency_symbol"),
        F.map_filter("items", lambda k, _v: ~k.isin(*STATEMENT_META)).alias("items"),
    ).filter(F.col("report_date").isNotNull())
    rows = e.select(
        "asset_id", "landed_at", "statement_type", "period_type", "report_date", "filing_date",
        "currency_symbol", F.explode("items").alias("line_item", "raw"),
    ).withColumn("value", _num(F.col("raw"))).filter(F.col("value").isNotNull())
    keys = ["asset_id", "report_date", "period_type", "statement_type", "line_item"]
    return first_per_key(rows, keys, ["landed_at"], ["filing_date", "currency_symbol", "value"]).select(
        *keys, "filing_date", "currency_symbol", "value"
    )


def earnings_load(fundamentals: DataFrame) -> DataFrame:
    """EPS actual, estimate, difference and surprise per report date."""
    p = parsed_payloads(fundamentals).filter(F.col("is_object"))
    e = p.select("asset_id", "landed_at", F.explode(_obj(F.col("v"), "$.Earnings.History")).alias("k", "entry"))
    e = e.withColumn("m", _obj(F.col("entry"))).filter(F.col("m").isNotNull())
    rd = _text(_member(F.col("m"), "reportDate"))
    chosen = F.when(rd.isNotNull() & (rd != ""), rd).otherwise(F.col("k"))
    rows = e.select(
        "asset_id", "landed_at", lenient_date(chosen).alias("report_date"),
        _num(_member(F.col("m"), "epsActual")).alias("eps_actual"),
        _num(_member(F.col("m"), "epsEstimate")).alias("eps_estimate"),
        _num(_member(F.col("m"), "epsDifference")).alias("eps_difference"),
        _num(_member(F.col("m"), "surprisePercent")).alias("surprise_pct"),
    ).filter(F.col("report_date").isNotNull())
    vals = ["eps_actual", "eps_estimate", "eps_difference", "surprise_pct"]
    return first_per_key(rows, ["asset_id", "report_date"], ["landed_at"], vals).select(
        "asset_id", "report_date", *vals
    )


def shares_outstanding_load(fundamentals: DataFrame) -> DataFrame:
    """Shares outstanding per date; quarterly beats annual within a payload."""
    p = parsed_payloads(fundamentals).filter(F.col("is_object"))
    secs = F.array(
        F.struct(F.lit(0).alias("prio"), _obj(F.col("v"), "$.outstandingShares.quarterly").alias("m")),
        F.struct(F.lit(1).alias("prio"), _obj(F.col("v"), "$.outstandingShares.annual").alias("m")),
    )
    s = p.select("asset_id", "landed_at", F.explode(secs).alias("s")).select("asset_id", "landed_at", "s.prio", "s.m")
    e = s.select("asset_id", "landed_at", "prio", F.explode("m").alias("k", "entry"))
    e = e.withColumn("o", _obj(F.col("entry"))).filter(F.col("o").isNotNull())
    df_ = _text(_member(F.col("o"), "dateFormatted"))
    chosen = F.when(df_.isNotNull() & (df_ != ""), df_).otherwise(F.col("k"))
    rows = e.select(
        "asset_id", "landed_at", "prio", lenient_date(chosen).alias("date"),
        _num(_member(F.col("o"), "sharesMln")).alias("shares_mln"),
        lenient_long(_text(_member(F.col("o"), "shares"))).alias("shares_raw"),
    ).filter(F.col("date").isNotNull())
    return first_per_key(rows, ["asset_id", "date"], ["landed_at", "prio"], ["shares_mln", "shares_raw"]).select(
        "asset_id", "date", "shares_mln", "shares_raw"
    )


def _valid_date_text(c: Column) -> Column:
    return lenient_date(c)


def insider_load(fundamentals: DataFrame) -> DataFrame:
    """Insider transactions from each instrument's latest payload (list or map)."""
    p = latest_payloads(fundamentals)
    items = F.coalesce(_arr(F.col("v"), "$.InsiderTransactions"), F.map_values(_obj(F.col("v"), "$.InsiderTransactions")))
    e = p.select("asset_id", F.explode(items).alias("t")).withColumn("o", _obj(F.col("t"))).filter(
        F.col("o").isNotNull()
    )
    m = F.col("o")
    date = F.coalesce(_valid_date_text(_text(_member(m, "date"))), _valid_date_text(_text(_member(m, "transactionDate"))))
    rows = e.select(
        "asset_id", date.alias("date"),
        _text(_member(m, "ownerName")).alias("owner_name"),
        _text(_member(m, "transactionType")).alias("transaction_type"),
        lenient_long(_text(_member(m, "transactionShares"))).alias("shares"),
        _num(_member(m, "transactionValue")).alias("value"),
        _text(_member(m, "ownerTitle")).alias("owner_title"),
        _text(_member(m, "securityName")).alias("security_name"),
    )
    return rows.filter(F.col("date").isNotNull())


def etf_holdings_load(fundamentals: DataFrame) -> DataFrame:
    """Holdings of each fund's latest payload."""
    p = latest_payloads(fundamentals)
    e = p.select("asset_id", F.explode(_obj(F.col("v"), "$.ETF_Data.Holdings")).alias("k", "h"))
    e = e.withColumn("o", _obj(F.col("h"))).filter(F.col("o").isNotNull())
    m = F.col("o")
    return e.select(
        "asset_id",
        _text(_member(m, "Code")).alias("holding_code"),
        _text(_member(m, "Name")).alias("holding_name"),
        _text(_member(m, "ISIN")).alias("holding_isin"),
        _num(_member(m, "Assets_%")).alias("weight_pct"),
        _text(_member(m, "Sector")).alias("sector"),
        _text(_member(m, "Country")).alias("country"),
        _text(_member(m, "Asset_Class")).alias("asset_class"),
    )


def index_membership_as_of(fundamentals: DataFrame) -> DataFrame:
    """Membership intervals from dated holdings snapshots.

    A member on date t means ``start_date <= t < end_date`` (or no end date).
    """
    p = parsed_payloads(fundamentals).filter(F.col("is_object")).dropDuplicates(["asset_id", "landed_at"])
    p = p.withColumn("h", _obj(F.col("v"), "$.ETF_Data.Holdings")).filter(F.col("h").isNotNull())
    snaps = p.select("asset_id", "landed_at", F.to_date("landed_at").alias("snap_date"), "h")
    w = Window.partitionBy("asset_id").orderBy("landed_at")
    snaps = snaps.withColumn("s_idx", F.row_number().over(w))
    members = snaps.select("asset_id", "s_idx", "snap_date", F.explode(F.map_keys("h")).alias("member")).distinct()
    members = members.withColumn("fund_member", F.concat_ws("\u0000", "asset_id", "member"))
    wm = Window.partitionBy("fund_member").orderBy("s_idx")
    members = run_ids(members, "fund_member", "s_idx", F.col("s_idx") != F.lag("s_idx").over(wm) + 1)
    runs = members.groupBy("asset_id", "member", "run_id").agg(
        F.min("snap_date").alias("start_date"), F.max("s_idx").alias("last_idx")
    )
    nxt = snaps.select("asset_id", (F.col("s_idx") - 1).alias("last_idx"), F.col("snap_date").alias("end_date"))
    return runs.join(nxt, ["asset_id", "last_idx"], "left").select("asset_id", "member", "start_date", "end_date")


def first_snapshots(fundamentals: DataFrame) -> DataFrame:
    """Date of each fund's first usable holdings snapshot."""
    held = parsed_payloads(fundamentals).filter(F.col("is_object")).filter(_obj(F.col("v"), "$.ETF_Data.Holdings").isNotNull())
    return held.groupBy("asset_id").agg(F.to_date(F.min("landed_at")).alias("first_snapshot"))


def members_on(membership: DataFrame, dates: DataFrame) -> DataFrame:
    """Members of each fund on each of the given ``date`` values: (asset_id, date, member)."""
    return covering(dates.select("date").distinct(), membership, [], "date", "start_date", "end_date").select("asset_id", "date", "member")


# Profile attributes: (column, section, member, type).  Sections are the eight
# descriptive objects of a fundamentals payload.
PROFILE_FIELDS = (
    ("code", "General", "Code", "string"),
    ("security_type", "General", "Type", "string"),
    ("name", "General", "Name", "string"),
    ("exchange", "General", "Exchange", "string"),
    ("currency_code", "General", "CurrencyCode", "string"),
    ("country_iso", "General", "CountryISO", "string"),
    ("isin", "General", "ISIN", "string"),
    ("lei", "General", "LEI", "string"),
    ("cusip", "General", "CUSIP", "string"),
    ("sector", "General", "Sector", "string"),
    ("industry", "General", "Industry", "string"),
    ("ipo_date", "General", "IPODate", "date"),
    ("full_time_employees", "General", "FullTimeEmployees", "long"),
    ("description", "General", "Description", "string"),
    ("gics_sector", "General", "GicSector", "string"),
    ("gics_group", "General", "GicGroup", "string"),
    ("gics_industry", "General", "GicIndustry", "string"),
    ("gics_sub_industry", "General", "GicSubIndustry", "string"),
    ("fiscal_year_end", "General", "FiscalYearEnd", "string"),
    ("international_domestic", "General", "InternationalDomestic", "string"),
    ("address", "General", "Address", "string"),
    ("phone", "General", "Phone", "string"),
    ("web_url", "General", "WebURL", "string"),
    ("logo_url", "General", "LogoURL", "string"),
    ("primary_ticker", "General", "PrimaryTicker", "string"),
    ("home_category", "General", "HomeCategory", "string"),
    ("market_cap", "Highlights", "MarketCapitalization", "double"),
    ("pe_ratio", "Highlights", "PERatio", "double"),
    ("earnings_share", "Highlights", "EarningsShare", "double"),
    ("dividend_yield", "Highlights", "DividendYield", "double"),
    ("profit_margin", "Highlights", "ProfitMargin", "double"),
    ("market_cap_mln_usd", "Highlights", "MarketCapitalizationMlnUSD", "double"),
    ("ebitda", "Highlights", "EBITDA", "double"),
    ("peg_ratio", "Highlights", "PEGRatio", "double"),
    ("book_value", "Highlights", "BookValue", "double"),
    ("dividend_share", "Highlights", "DividendShare", "double"),
    ("eps_estimate_current_year", "Highlights", "EPSEstimateCurrentYear", "double"),
    ("eps_estimate_next_year", "Highlights", "EPSEstimateNextYear", "double"),
    ("operating_margin_ttm", "Highlights", "OperatingMarginTTM", "double"),
    ("return_on_assets_ttm", "Highlights", "ReturnOnAssetsTTM", "double"),
    ("return_on_equity_ttm", "Highlights", "ReturnOnEquityTTM", "double"),
    ("revenue_ttm", "Highlights", "RevenueTTM", "double"),
    ("revenue_per_share_ttm", "Highlights", "RevenuePerShareTTM", "double"),
    ("gross_profit_ttm", "Highlights", "GrossProfitTTM", "double"),
    ("diluted_eps_ttm", "Highlights", "DilutedEpsTTM", "double"),
    ("trailing_pe", "Valuation", "TrailingPE", "double"),
    ("forward_pe", "Valuation", "ForwardPE", "double"),
    ("price_book_mrq", "Valuation", "PriceBookMRQ", "double"),
    ("enterprise_value", "Valuation", "EnterpriseValue", "double"),
    ("price_sales_ttm", "Valuation", "PriceSalesTTM", "double"),
    ("enterprise_value_revenue", "Valuation", "EnterpriseValueRevenue", "double"),
    ("enterprise_value_ebitda", "Valuation", "EnterpriseValueEbitda", "double"),
    ("shares_outstanding", "SharesStats", "SharesOutstanding", "long"),
    ("shares_float", "SharesStats", "SharesFloat", "long"),
    ("percent_insiders", "SharesStats", "PercentInsiders", "double"),
    ("percent_institutions", "SharesStats", "PercentInstitutions", "double"),
    ("shares_short", "SharesStats", "SharesShort", "long"),
    ("shares_short_prior_month", "SharesStats", "SharesShortPriorMonth", "long"),
    ("short_ratio", "SharesStats", "ShortRatio", "double"),
    ("short_percent_outstanding", "SharesStats", "ShortPercentOutstanding", "double"),
    ("short_percent_float", "SharesStats", "ShortPercentFloat", "double"),
    ("beta", "Technicals", "Beta", "double"),
    ("week_52_high", "Technicals", "52WeekHigh", "double"),
    ("week_52_low", "Technicals", "52WeekLow", "double"),
    ("day_50_average", "Technicals", "50DayMA", "double"),
    ("day_200_average", "Technicals", "200DayMA", "double"),
    ("analyst_rating", "AnalystRatings", "Rating", "double"),
    ("analyst_target_price", "AnalystRatings", "TargetPrice", "double"),
    ("analyst_buy", "AnalystRatings", "Buy", "long"),
    ("analyst_strong_buy", "AnalystRatings", "StrongBuy", "long"),
    ("analyst_hold", "AnalystRatings", "Hold", "long"),
    ("analyst_sell", "AnalystRatings", "Sell", "long"),
    ("analyst_strong_sell", "AnalystRatings", "StrongSell", "long"),
    ("esg_score", "ESGScores", "totalEsg", "double"),
    ("esg_environment", "ESGScores", "environmentScore", "double"),
    ("esg_social", "ESGScores", "socialScore", "double"),
    ("esg_governance", "ESGScores", "governanceScore", "double"),
    ("etf_isin", "ETF_Data", "ISIN", "string"),
    ("etf_company_name", "ETF_Data", "Company_Name", "string"),
    ("etf_domicile", "ETF_Data", "Domicile", "string"),
    ("etf_net_expense_ratio", "ETF_Data", "Net_Expense_Ratio", "double"),
    ("etf_total_assets", "ETF_Data", "Total_Assets", "double"),
    ("etf_holdings_count", "ETF_Data", "Holdings_Count", "long"),
    ("etf_company_url", "ETF_Data", "Company_URL", "string"),
    ("etf_asset_class", "ETF_Data", "Asset_Class", "string"),
    ("etf_yield", "ETF_Data", "Yield", "double"),
    ("etf_inception_date", "ETF_Data", "Inception_Date", "date"),
)


def profile_flatten(fundamentals: DataFrame) -> DataFrame:
    """One wide profile row per instrument from its latest parseable payload.

    A section that is not an object leaves its columns NULL; CUSIP stays NULL
    when the vendor does not send it.
    """
    p = latest_payloads(fundamentals)
    cols = [F.col("asset_id"), F.col("landed_at")]
    for name, section, member, typ in PROFILE_FIELDS:
        raw = _member(_obj(F.col("v"), f"$.{section}"), member)
        txt = _text(raw)
        if typ == "double":
            c = lenient_double(txt)
        elif typ == "long":
            c = lenient_long(txt)
        elif typ == "date":
            c = lenient_date(txt)
        else:
            c = txt
        cols.append(c.alias(name))
    return p.select(*cols)


def vintage_manifest(fundamentals: DataFrame, macro_series: DataFrame) -> DataFrame:
    """Content hash, size and element count per landed payload."""
    f = fundamentals.select(F.lit("fundamentals").alias("source"), F.col("asset_id").alias("request"), "landed_at", "payload")
    m = macro_series.select(
        F.lit("macro_series").alias("source"),
        F.concat_ws(":", "country_iso2", "indicator").alias("request"), "landed_at", "payload",
    )
    u = f.unionByName(m)
    v = F.try_parse_json("payload")
    n_el = F.coalesce(F.size(_obj(v)), F.size(_arr(v)))
    return u.select(
        "source", "request", "landed_at", F.to_date("landed_at").alias("vintage"),
        F.sha2("payload", 256).alias("sha256"),
        F.octet_length("payload").cast("bigint").alias("n_bytes"),
        F.when(v.isNotNull(), n_el).cast("bigint").alias("n_elements"),
    )


def manifest_source_hashes(manifest: DataFrame) -> DataFrame:
    """Per source: an order-independent digest of all payload hashes.

    The digest is the exact sum of each hash's leading 60 bits, so it does not
    depend on row order or partitioning and can be merged across vintages.
    """
    part = F.conv(F.substring("sha256", 1, 15), 16, 10).cast("decimal(38,0)")
    # Equal payloads are counted before the shuffle by source.
    hashes = manifest.groupBy("source", "sha256").agg(F.count(F.lit(1)).alias("n"), F.sum(part).alias("part"))
    found = hashes.groupBy("source").agg(
        F.sum("n").alias("n_payloads"), F.count("sha256").alias("n_distinct"), F.sum("part").alias("digest")
    )
    sources = manifest.sparkSession.createDataFrame([("fundamentals",), ("macro_series",)], "source string")
    return sources.join(found, "source", "left").select(
        "source", F.coalesce("n_payloads", F.lit(0)).alias("n_payloads"), F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.coalesce("digest", F.lit(0)).cast("decimal(38,0)").alias("digest"),
    )
