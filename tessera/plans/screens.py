"""Static (name and type) and dynamic (return path) screens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.islands import run_ids

# Name tokens that mark a line as not common equity, in reporting order:
# (label, pattern over one upper-cased name word).
NAME_TOKENS = (
    ("PREF", "^PREF.*$"),
    ("WARRANT", "^WARRANTS?$"),
    ("RIGHT", "^RIGHTS?$"),
    ("UNIT", "^UNITS?$"),
    ("ETF", "^ETFS?$"),
    ("FUND", "^FUNDS?$"),
    ("BOND", "^BONDS?$"),
    ("DUPLICATE", "^DUPLICATE$"),
    ("ADR", "^ADRS?$"),
)
COMMON_STOCK_TYPE = "Common Stock"


def _matches(pattern: str):
    def test(word):
        return word.rlike(pattern)

    return test


def static_screen(dim_asset: DataFrame, by_country: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Common-equity flag from vendor type and name tokens; REITs are kept.

    ``by_country`` adds tokens for names of one domicile: country -> label -> pattern over an
    upper-cased word, such as ``{"DE": {"GENUSS": "^GENUSSSCHEINE?$"}}``.
    """
    words = F.regexp_extract_all(F.upper(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    reason = F.lit(None).cast("string")
    for label, pattern in reversed(NAME_TOKENS):
        reason = F.when(F.exists(words, _matches(pattern)), F.lit(label)).otherwise(reason)
    for country, tokens in (by_country or {}).items():
        for label, pattern in tokens.items():
            own = (F.col("country_domicile") == country) & F.exists(words, _matches(pattern))
            reason = F.coalesce(reason, F.when(own, F.lit(label)))
    reason = F.when(F.coalesce(F.col("vendor_type") != COMMON_STOCK_TYPE, F.lit(True)), F.lit("type")).otherwise(reason)
    out = dim_asset.select("asset_id", reason.alias("screen_reason"))
    return out.select("asset_id", F.col("screen_reason").isNull().alias("is_common_equity"), "screen_reason")


def dynamic_screens(clean: DataFrame, price_floor: float = 1.0, reversal_jump: float = 3.0,
                    reversal_net: float = 0.5, extreme: float = 2.0, stale_run: int = 5) -> DataFrame:
    """Bitmask of screens per daily return; reversed returns are nulled."""
    w = Window.partitionBy("asset_id").orderBy("date")
    c = clean.select("asset_id", "date", "close", "daily_return")
    r = F.col("daily_return")
    prev_r, next_r = F.lag("daily_return").over(w), F.lead("daily_return").over(w)

    def reversal(p, q):
        return p.isNotNull() & q.isNotNull() & (F.greatest(p, q) >= reversal_jump) & (
            (F.lit(1.0) + p) * (F.lit(1.0) + q) - F.lit(1.0) < reversal_net
        )

    c = c.select(
        "*",
        F.coalesce(F.lag("close").over(w) < price_floor, F.lit(False)).alias("_low"),
        (F.coalesce(reversal(prev_r, r), F.lit(False)) | F.coalesce(reversal(r, next_r), F.lit(False))).alias("_rev"),
        F.coalesce(F.abs(r) > extreme, F.lit(False)).alias("_ext"),
    )
    c = run_ids(c, "asset_id", "date", ~F.col("close").eqNullSafe(F.lag("close").over(w)), "_run")
    c = c.select("*", F.count(F.lit(1)).over(Window.partitionBy("asset_id", "_run")).alias("_run_len"))
    flags = (
        F.when(F.col("_low"), 1).otherwise(0)
        + F.when(F.col("_rev"), 2).otherwise(0)
        + F.when(F.col("_ext"), 4).otherwise(0)
        + F.when(F.col("_run_len") >= stale_run, 8).otherwise(0)
    )
    return c.select(
        "asset_id", "date", "daily_return",
        F.when(F.col("_rev"), F.lit(None).cast("double")).otherwise(r).alias("screened_return"),
        flags.cast("int").alias("flags"),
    )


SCREENS = {"low_price": 1, "reversal": 2, "extreme": 4, "stale": 8}


def screen_counts(screened: DataFrame) -> DataFrame:
    """Rows and instruments that each screen flags, and its share of all rows.

    Rows are counted per instrument first, so one pass gives both counts.
    """
    per_asset = screened.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("flags").bitwiseAND(b) != 0).alias(s) for s, b in SCREENS.items()]
    )
    entries = F.array(*[
        F.struct(F.lit(s).alias("screen"), F.lit(b).alias("bit"), F.coalesce(F.sum(s), F.lit(0)).alias("n_rows"),
                 F.count_if(F.col(s) > 0).alias("n_instruments"))
        for s, b in SCREENS.items()
    ])
    total = per_asset.agg(F.sum("n").alias("n"), entries.alias("e")).select("n", F.explode("e").alias("e"))
    return total.select("e.*", F.try_divide(F.col("e.n_rows").cast("double"), F.col("n").cast("double")).alias("share"))
