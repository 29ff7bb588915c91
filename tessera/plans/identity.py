"""Security identity: listing intervals, permanent entities and primary lines.

Entities are connected components of a link graph whose edges never pair all
members of a block: each ISIN block links its intervals to the block's first
interval (a star), and intervals of one ticker or one issuer link to the one before
them unless that would join two ISINs.  Components come from min-label propagation, each round
checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import asset_class_of
from tessera.operators.asof import asof_lookup
from tessera.operators.islands import run_ids
from tessera.session import checkpoint_dir


def listing_intervals(raw_prices: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Per instrument, intervals of its price history split at gaps over ``max_gap_days``."""
    r = raw_prices.filter(F.col("date").isNotNull()).select("asset_id", "date")
    w = Window.partitionBy("asset_id").orderBy("date")
    r = run_ids(r, "asset_id", "date", F.datediff("date", F.lag("date").over(w)) > max_gap_days, "interval_no")
    g = r.groupBy("asset_id", "interval_no").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )
    parts = F.split("asset_id", ":")
    return g.select(
        "asset_id", F.col("interval_no").cast("int"), F.element_at(parts, 1).alias("exchange_code"),
        F.try_element_at(parts, F.lit(2)).alias("ticker"), "first_date", "last_date", "n_rows",
    )


#: Longest break in trading after which a ticker still counts as the same security
#: when no ISIN says so.
ADJACENT_DAYS = 366
#: Longest break between a security's last day under one ticker and its first under another.
RENAMED_DAYS = 31


def interval_isins(intervals: DataFrame, listings: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Attach to each interval the ISIN its ticker was listed with while it traded.

    A share and a warrant may have one ticker, so a listing belongs to the instrument of
    its own class.  A landing's ISIN counts for the interval that was current (the latest one
    starting on or before the landing date).
    """
    obs = listings.filter(F.col("isin").isNotNull() & (F.col("isin") != "")).select(
        "exchange_code", F.col("code").alias("ticker"), asset_class_of("vendor_type").alias("class"), "landed_on", "isin"
    )
    ids = dim_asset.select("asset_id", "exchange_code", "ticker", F.element_at(F.split("asset_id", ":"), -1).alias("class"))
    obs = obs.join(ids, ["exchange_code", "ticker", "class"]).select("asset_id", "landed_on", "isin").distinct()
    starts = intervals.select("asset_id", "interval_no", "first_date")
    tagged = asof_lookup(obs, starts.withColumnRenamed("first_date", "start"), ["asset_id"], "landed_on", "start",
                         ["interval_no"])
    tagged = tagged.filter(F.col("interval_no").isNotNull())
    best = tagged.groupBy("asset_id", "interval_no").agg(F.max_by("isin", "landed_on").alias("isin"))
    return intervals.join(best, ["asset_id", "interval_no"], "left")


def _components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by min-label propagation, until no label changes.

    Each round also takes over the label's own label, so long chains need few rounds.
    """
    checkpoint_dir(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    while True:
        proposals = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        near = labels.unionByName(proposals).groupBy("node").agg(F.min("label").alias("label")).checkpoint(eager=True)
        further = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = near.join(further, "label").select("node", F.least("label", "next").alias("label")).checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            return labels


def with_issuers(intervals: DataFrame, dim_asset: DataFrame) -> DataFrame:
    """Attach ``issuer``: name, domicile, currency and class as one key; NULL where one is unknown."""
    name = F.trim(F.regexp_replace(F.upper("name"), r"[^\p{L}\p{N}]+", " "))
    known = F.when(name != "", F.concat(name, F.lit("|"), "country_domicile", F.lit("|"), "currency", F.lit("|"), "asset_class"))
    return intervals.join(dim_asset.select("asset_id", known.alias("issuer")), "asset_id", "left")


def _succession(iv: DataFrame, key: str, max_gap: int, method: str, confidence: float) -> DataFrame:
    """Links from each interval to the one before it with the same ``key``, if it ended shortly before.

    Intervals that overlap are two securities.  Each has one predecessor, so links grow with the intervals.
    """
    w = Window.partitionBy(key).orderBy("first_date", "node")
    before = lambda c: F.lag(c).over(w).alias(f"_{c}")
    linked = iv.filter(F.col(key).isNotNull()).select("*", *[before(c) for c in ("node", "isin", "asset_id", "last_date")])
    gap = F.datediff("first_date", "_last_date")
    return linked.filter(F.col("_node").isNotNull() & gap.between(1, max_gap)).select(
        F.col("_node").alias("src"), F.col("_isin").alias("src_isin"), F.col("node").alias("dst"), F.col("isin").alias("dst_isin"),
        gap.alias("gap"), F.lit(method).alias("method"), F.lit(confidence).alias("confidence"),
    )


def entity_resolution(intervals_with_isin: DataFrame) -> DataFrame:
    """Permanent entity per listing interval, with the link method and confidence.

    Intervals with one ISIN are one entity.  An interval without an ISIN follows the one before it
    that has its ticker or, where the ticker is new, its ``issuer`` (if the column is there), and may
    be followed in the same way.  Such links could join two ISINs by way of intervals without one.  So
    these are first grouped among themselves, and each group goes to the one ISIN with the surest
    link, the shortest break deciding between equals; its links to others are refused.
    """
    issuer = F.col("issuer") if "issuer" in intervals_with_isin.columns else F.lit(None).cast("string")
    iv = intervals_with_isin.select(
        "asset_id", "interval_no", "first_date", "last_date", "isin", issuer.alias("issuer"),
        F.concat_ws("#", "asset_id", F.lpad(F.col("interval_no").cast("string"), 6, "0")).alias("node"),
    )
    checkpoint_dir(iv.sparkSession)
    iv = iv.checkpoint(eager=True)
    same_ticker = _succession(iv, "asset_id", ADJACENT_DAYS, "adjacency", 0.6)
    renamed = _succession(iv, "issuer", RENAMED_DAYS, "name", 0.5)
    weak = same_ticker.unionByName(renamed)

    # Groups of intervals without an ISIN, and the ISIN that each belongs to.
    free = weak.filter(F.col("src_isin").isNull() & F.col("dst_isin").isNull())
    groups = _components(iv.filter(F.col("isin").isNull()).select("node"), free.select("src", "dst"))
    end = lambda node, isin, other: F.struct(F.col(node).alias("node"), F.col(isin).alias("isin"), F.col(other).alias("other"))
    ends = F.when(F.col("src_isin").isNull(), end("src", "dst_isin", "dst")).otherwise(end("dst", "src_isin", "src"))
    half = weak.filter(F.col("src_isin").isNull() != F.col("dst_isin").isNull()).select("*", ends.alias("_e"))
    half = half.select("*", "_e.node", "_e.isin").join(groups, "node")
    surest = half.groupBy("label").agg(F.min(F.struct(-F.col("confidence"), "gap", "isin")).alias("_best"))
    kept = half.join(surest, "label").filter(F.col("isin") == F.col("_best.isin"))

    hub = iv.filter(F.col("isin").isNotNull()).groupBy("isin").agg(F.min(F.struct("first_date", "node")).alias("h"))
    star = iv.join(hub, "isin").filter(F.col("node") != F.col("h.node")).select(
        F.col("h.node").alias("src"), F.col("node").alias("dst"), F.lit("isin").alias("method"), F.lit(1.0).alias("confidence")
    )
    columns = ["src", "dst", "method", "confidence"]
    edges = star.unionByName(free.select(*columns)).unionByName(kept.select(*columns)).checkpoint(eager=True)
    labels = _components(iv.select("node"), edges)
    link = edges.groupBy(F.col("dst").alias("node")).agg(F.max(F.struct("confidence", "method")).alias("l"))
    out = iv.join(labels, "node").join(link, "node", "left")
    return out.select(
        "asset_id", F.col("interval_no").cast("int"), "first_date", "last_date", "isin",
        F.sha2(F.col("label"), 256).substr(1, 16).alias("entity_id"),
        F.coalesce(F.col("l.method"), F.lit("root")).alias("method"),
        F.coalesce(F.col("l.confidence"), F.lit(1.0)).alias("confidence"),
    )


def entity_check(entities: DataFrame) -> DataFrame:
    """Intervals of a listed ticker that start before another entity's have ended (should be none)."""
    w = Window.partitionBy("asset_id").orderBy("first_date", "last_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    per = entities.select("*", F.max(F.struct("last_date", "entity_id")).over(before).alias("_b"))
    return per.filter((F.col("first_date") <= F.col("_b.last_date")) & (F.col("entity_id") != F.col("_b.entity_id"))).drop("_b")


CLASS_WORDS = r"\b(CLASS|CL|SERIES|SER)\s+[A-Z]\b|\b(ORD|ORDINARY|SHARES?|PREF(ERRED)?|COMMON|STOCK|ADR|UNITS?)\b"


def primary_listing(entities: DataFrame, dim_asset: DataFrame, venues: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Primary line per entity: home-domicile venue first, then median dollar volume.

    Share classes group into one company by normalised issuer name and domicile; an
    instrument without a name is a company of its own.
    """
    dollar = raw_prices.filter((F.col("close") > 0) & (F.col("volume") >= 0)).groupBy("asset_id").agg(
        F.median(F.col("close") * F.col("volume")).alias("median_dollar_volume")
    )
    ent = entities.groupBy("asset_id").agg(F.max_by("entity_id", "interval_no").alias("entity_id"))
    a = dim_asset.select("asset_id", "exchange_code", "name", "country_domicile").join(ent, "asset_id")
    a = a.join(F.broadcast(venues.select("exchange_code", "country_iso2")), "exchange_code", "left")
    a = a.join(dollar, "asset_id", "left")
    issuer = F.trim(F.regexp_replace(F.upper(F.coalesce("name", F.lit(""))), CLASS_WORDS, " "))
    issuer = F.regexp_replace(issuer, r"\s+", " ")
    a = a.select("*", issuer.alias("issuer"))
    a = a.select("*", F.sha2(F.concat_ws("|", F.when(F.col("issuer") != "", F.col("issuer")).otherwise(F.col("asset_id")), F.coalesce("country_domicile", F.lit(""))), 256).substr(1, 16).alias("company_id"))
    home = F.coalesce(F.col("country_iso2") == F.col("country_domicile"), F.lit(False))
    w = Window.partitionBy("entity_id").orderBy(
        F.desc(home), F.desc_nulls_last("median_dollar_volume"), F.asc("asset_id")
    )
    return a.select(
        "asset_id", "entity_id", "company_id", "issuer", home.alias("home_listing"), "median_dollar_volume",
        (F.row_number().over(w) == 1).alias("is_primary"),
    )
