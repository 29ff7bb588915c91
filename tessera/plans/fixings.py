"""Currency fixings in today's units, checked against each other.

A currency that drops zeros keeps its code, so its history has a jump.  The factors of all later
redenominations, multiplied, restate a rate in today's units.  A rate is then compared with
the cross rates over every third currency: one wrong fixing contradicts most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import nan_to_null
from tessera.operators.keyed import first_per_key


def restated_fixings(series: DataFrame) -> DataFrame:
    """``base_currency``, ``quote_currency``, ``date`` and ``rate_today`` of the earliest-landed valid fixings.

    A pair's units change with those of its two currencies.
    """
    valid = series.select("series", "code", "currency", "date", nan_to_null("value").alias("value"), "landed_at").filter("value > 0")
    kept = first_per_key(valid, ["series", "code", "currency", "date"], ["landed_at"], ["value"])
    # A currency has a handful of redenominations at most.
    steps = kept.filter(F.col("series") == "redenomination").groupBy("code").agg(F.collect_list(F.struct("date", "value")).alias("steps"))
    later = lambda steps: F.aggregate(
        F.filter(F.coalesce(steps, F.array().cast("array<struct<date:date,value:double>>")), lambda s: s["date"] > F.col("date")),
        F.lit(1.0), lambda product, s: product * s["value"],
    )
    side = lambda name: steps.select(F.col("code").alias(name), F.col("steps").alias(f"_{name}"))
    rates = kept.filter(F.col("series") == "fixing").select(
        F.col("code").alias("base_currency"), F.col("currency").alias("quote_currency"), "date", "value"
    )
    rates = rates.join(side("base_currency"), "base_currency", "left").join(side("quote_currency"), "quote_currency", "left")
    today = F.col("value") * later(F.col("_base_currency")) / later(F.col("_quote_currency"))
    return rates.select("base_currency", "quote_currency", "date", today.alias("rate_today"))


def fx_triangulation(fixings: DataFrame, tolerance: float = 0.001, least: int = 3) -> DataFrame:
    """Each fixing with the median deviation from its cross rates, flagged if beyond ``tolerance``.

    With fewer than ``least`` triangles nothing tells which of the legs is wrong, so ``flagged`` is NULL.
    """
    leg = lambda a, b, rate, given: F.struct(a.alias("a"), b.alias("b"), rate.alias("rate"), F.lit(given).alias("given"))
    base, quote, rate = (F.col(c) for c in ("base_currency", "quote_currency", "rate_today"))
    both = fixings.select("date", F.explode(F.array(leg(base, quote, rate, 0), leg(quote, base, 1 / rate, 1))).alias("l"))
    # A pair's own fixing counts before the inverse of the opposite one.
    legs = both.groupBy("date", "l.a", "l.b").agg(F.min_by("l.rate", "l.given").alias("rate"))
    out = legs.select("date", F.col("a").alias("base_currency"), F.col("b").alias("third"), F.col("rate").alias("_out"))
    back = legs.select("date", F.col("a").alias("third"), F.col("b").alias("quote_currency"), F.col("rate").alias("_back"))
    third: Column = F.col("third")
    triangles = fixings.join(out, ["date", "base_currency"]).filter((third != base) & (third != quote))
    triangles = triangles.join(back, ["date", "third", "quote_currency"]).groupBy("base_currency", "quote_currency", "date").agg(
        F.count(F.lit(1)).alias("n_triangles"), F.median(rate / (F.col("_out") * F.col("_back")) - 1).alias("residual")
    )
    n = F.coalesce("n_triangles", F.lit(0))
    return fixings.join(triangles, ["base_currency", "quote_currency", "date"], "left").select(
        "base_currency", "quote_currency", "date", "rate_today", n.cast("bigint").alias("n_triangles"), "residual",
        F.when(n >= least, F.abs("residual") > tolerance).alias("flagged"),
    )
