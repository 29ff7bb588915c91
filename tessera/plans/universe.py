"""Instrument and venue dimensions from landed symbol lists.

The symbol lists land several times; each landing is one run of the upsert,
applied in ``landed_on`` order.  Rather than replaying runs one by one, the
final state of every instrument follows from one aggregate per ``asset_id``:
its first run supplies the fixed fields, its last run supplies the refreshed
ones (``is_active``, ``last_seen``, ``name``) and the latest non-empty ISIN wins.
That is one shuffle by ``asset_id`` however many landings there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import asset_class_of
from tessera.params import SPECIAL_LIST_VENUES, UNIVERSE_SKIP_VENUES

DIM_ASSET_COLUMNS = [
    "asset_id", "ticker", "exchange_code", "isin", "name", "asset_class", "vendor_type",
    "currency", "country_domicile", "is_active", "ticker_api", "first_seen", "last_seen",
]


def _blank_to_null(c):
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(None).cast("string")).otherwise(F.col(c))


def universe_entries(listings: DataFrame) -> DataFrame:
    """Per run (``landed_on``), the entries that the symbol-list upsert applies.

    Active entries are active; a delisted entry counts only when its code has
    no active entry for the same venue in the same landing.
    """
    lst = listings.filter(~F.col("exchange_code").isin(*UNIVERSE_SKIP_VENUES))
    active = lst.filter(F.col("list_kind") == "active")
    delisted = lst.filter(F.col("list_kind") == "delisted").join(
        active.select("exchange_code", "landed_on", "code").distinct(),
        ["exchange_code", "landed_on", "code"],
        "left_anti",
    )
    entries = active.withColumn("is_active", F.lit(True)).unionByName(
        delisted.withColumn("is_active", F.lit(False))
    )
    cls = asset_class_of("vendor_type")
    return entries.select(
        F.concat_ws(":", "exchange_code", "code", cls).alias("asset_id"),
        F.col("code").alias("ticker"),
        "exchange_code",
        _blank_to_null("isin").alias("isin"),
        "name",
        cls.alias("asset_class"),
        "vendor_type",
        "currency",
        _blank_to_null("country").alias("country_domicile"),
        "is_active",
        F.concat_ws(".", "code", "exchange_code").alias("ticker_api"),
        F.col("landed_on").alias("run_date"),
    )


def universe_build(listings: DataFrame) -> DataFrame:
    """The instrument dimension after applying every landing in date order."""
    e = universe_entries(listings)
    first_fields = F.struct(
        "run_date", "ticker", "exchange_code", "asset_class", "vendor_type", "currency",
        "country_domicile", "ticker_api", "is_active", "name", "isin",
    )
    last_fields = F.struct("run_date", "is_active", "name")
    isin_fields = F.when(F.col("isin").isNotNull(), F.struct("run_date", "isin"))
    agg = e.groupBy("asset_id").agg(
        F.min(first_fields).alias("f"),
        F.max(last_fields).alias("l"),
        F.max(isin_fields).alias("i"),
    )
    return agg.select(
        "asset_id",
        F.col("f.ticker").alias("ticker"),
        F.col("f.exchange_code").alias("exchange_code"),
        F.col("i.isin").alias("isin"),
        F.col("l.name").alias("name"),
        F.col("f.asset_class").alias("asset_class"),
        F.col("f.vendor_type").alias("vendor_type"),
        F.col("f.currency").alias("currency"),
        F.col("f.country_domicile").alias("country_domicile"),
        F.col("l.is_active").alias("is_active"),
        F.col("f.ticker_api").alias("ticker_api"),
        F.col("f.run_date").alias("first_seen"),
        F.col("l.run_date").alias("last_seen"),
    )


def universe_run_counts(listings: DataFrame) -> DataFrame:
    """Per run date: instruments new in that run and known instruments it updates."""
    e = universe_entries(listings).select("asset_id", "run_date").distinct()
    first = e.groupBy("asset_id").agg(F.min("run_date").alias("first_run"))
    tagged = e.join(first, "asset_id")
    return tagged.groupBy("run_date").agg(
        F.count_if(F.col("run_date") == F.col("first_run")).alias("n_new"),
        F.count_if(F.col("run_date") > F.col("first_run")).alias("n_updated"),
    )


def special_list_entries(listings: DataFrame) -> DataFrame:
    """Instruments of the currency, crypto, index and government-bond lists."""
    lst = listings.filter(F.col("exchange_code").isin(*SPECIAL_LIST_VENUES))
    ex = F.col("exchange_code")
    vt_listed = F.col("vendor_type")
    gbond_vt = F.coalesce(vt_listed, F.lit("Bond"))
    asset_class = (
        F.when(ex == "FOREX", F.lit("forex"))
        .when(ex == "CC", F.lit("crypto"))
        .when(ex == "INDX", F.lit("index"))
        .otherwise(asset_class_of(gbond_vt))
    )
    vendor_type = (
        F.when(ex == "FOREX", F.lit("Currency"))
        .when(ex == "CC", F.lit("Crypto"))
        .when(ex == "INDX", F.coalesce(vt_listed, F.lit("Index")))
        .otherwise(gbond_vt)
    )
    currency = F.when(ex == "CC", F.lit("USD")).otherwise(F.coalesce(F.col("currency"), F.lit("USD")))
    return lst.select(
        F.concat_ws(":", ex, F.col("code"), asset_class).alias("asset_id"),
        F.col("code").alias("ticker"),
        ex.alias("exchange_code"),
        F.lit(None).cast("string").alias("isin"),
        "name",
        asset_class.alias("asset_class"),
        vendor_type.alias("vendor_type"),
        currency.alias("currency"),
        F.lit(None).cast("string").alias("country_domicile"),
        F.lit(True).alias("is_active"),
        F.concat_ws(".", "code", "exchange_code").alias("ticker_api"),
        F.col("landed_on").alias("run_date"),
    )


def universe_special_lists(listings: DataFrame, built: DataFrame) -> DataFrame:
    """Special-list instruments not produced by :func:`universe_build`; insert only,
    so the first landing listing an id supplies all of its fields."""
    e = special_list_entries(listings).join(built.select("asset_id"), "asset_id", "left_anti")
    fields = [c for c in DIM_ASSET_COLUMNS if c not in ("asset_id", "first_seen", "last_seen")]
    first = e.groupBy("asset_id").agg(F.min(F.struct("run_date", *fields)).alias("f"))
    return first.select(
        "asset_id",
        *[F.col(f"f.{c}").alias(c) for c in fields],
        F.col("f.run_date").alias("first_seen"),
        F.col("f.run_date").alias("last_seen"),
    ).select(*DIM_ASSET_COLUMNS)


def dim_asset(listings: DataFrame) -> DataFrame:
    """The whole instrument dimension: symbol-list instruments plus special lists."""
    built = universe_build(listings)
    return built.unionByName(universe_special_lists(listings, built))


def dim_exchange(venues: DataFrame, codes: Sequence[str] | None = None, max_tier: int | None = None) -> DataFrame:
    """Venue dimension for the processed venues; an unknown tier counts as 4.

    ``codes`` chooses venues by name.  Without it, ``max_tier`` chooses those up to a tier.
    """
    out = venues.filter(~F.col("exchange_code").isin(*UNIVERSE_SKIP_VENUES)).select(
        "exchange_code", "exchange_name", "country_iso2", "country_name", "region",
        "default_currency", "timezone", F.coalesce("tier", F.lit(4)).alias("tier"), "mic_code",
    )
    if codes is not None:
        return out.filter(F.col("exchange_code").isin(*codes))
    return out if max_tier is None else out.filter(F.col("tier") <= max_tier)
