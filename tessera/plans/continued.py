"""Betas that continue from stored sums instead of an instrument's whole history.

A five-year frame needs five years of rows, but a new day changes little in it: it gains one
row and loses one.  What the next rows' frames will still hold of the past is known
beforehand, so it is summed up once: for each of the coming rows, the sums over the part of
its frame that lies before them.  A new row adds the rows since then.  Nothing is subtracted.

``beta_state`` makes these sums, ``continued_betas`` goes on from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.params import DEFAULT_SETTINGS, PanelSettings
from tessera.plans.risk import beta_statistics, correlation_terms, market_rows, numbered_rows, volatility_terms

#: Coming rows for which sums are kept: about half a year of trading days.
STATE_ROWS = 128


def beta_state(clean: DataFrame, venues: DataFrame, market: DataFrame, s: PanelSettings = DEFAULT_SETTINGS,
               rows: int = STATE_ROWS) -> DataFrame:
    """Per instrument and coming row ``ahead`` (from 0): the sums over what its frames hold of ``clean``.

    ``n_before`` is the number of rows so far.  ``rows`` must be fewer than the shorter window has.
    """
    if rows >= min(s.vol_window, s.corr_window):
        raise ValueError("sums can be kept for fewer rows than the shorter window has")
    past = numbered_rows(market_rows(clean, venues, market))
    past = past.select("*", F.count(F.lit(1)).over(Window.partitionBy("asset_id")).alias("n_before"))
    past = past.filter(F.col("_rn") > F.col("n_before") - max(s.vol_window, s.corr_window))
    back = Window.partitionBy("asset_id").orderBy(F.desc("_rn")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_the_end = lambda terms: [F.sum(F.coalesce(e.cast("double"), F.lit(0.0))).over(back).alias(n) for n, e in terms.items()]
    volatility, correlation = volatility_terms(), correlation_terms()
    past = past.select("asset_id", "_rn", "n_before", *to_the_end(volatility), *to_the_end(correlation))

    def kept(window: int, terms: dict) -> DataFrame:
        # The frame of the row ``ahead`` starts at the row n_before + ahead + 1 - window, or at the first.
        ahead = F.col("_rn") + window - 1 - F.col("n_before")
        first = F.when(F.col("_rn") == 0, F.lit(0)).otherwise(ahead)
        reached = past.filter((ahead >= 0) & (first < rows))
        return reached.select(
            "asset_id", "n_before", F.explode(F.sequence(first, F.least(ahead, F.lit(rows - 1)))).alias("ahead"), *terms
        )

    both = kept(s.vol_window, volatility).unionByName(kept(s.corr_window, correlation), allowMissingColumns=True)
    return both.groupBy("asset_id", "ahead").agg(
        F.max("n_before").alias("n_before"), *[F.max(n).alias(n) for n in (*volatility, *correlation)]
    )


def last_rows(clean: DataFrame, market: DataFrame) -> DataFrame:
    """Rows of ``clean`` that later returns refer to: each instrument's last one, and its last two on market days."""
    days = market.select("date").distinct().withColumn("_open", F.lit(True))
    rows = clean.join(F.broadcast(days), "date", "left")
    later = Window.partitionBy("asset_id").orderBy(F.desc("date"))
    rows = rows.select("*", F.row_number().over(later).alias("_n"), F.count("_open").over(later).alias("_open_days"))
    return rows.filter((F.col("_n") == 1) | (F.col("_open") & (F.col("_open_days") <= 2))).select(*clean.columns)


def continued_betas(clean: DataFrame, before: DataFrame, state: DataFrame, venues: DataFrame, market: DataFrame,
                    s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``daily_betas`` of the rows in ``clean``, which follow those that ``state`` sums up.

    ``before`` has the last rows before them.  An instrument may have as many rows as ``state`` has sums for.
    """
    new = F.lit(True).alias("_new")
    rows = clean.select("*", new).unionByName(before.select("*", (~new).alias("_new")))
    rows = numbered_rows(market_rows(rows, venues, market, extra=["_new"])).filter("_new").drop("_rn")
    order = Window.partitionBy("asset_id").orderBy("date")
    rows = rows.select("*", (F.row_number().over(order) - 1).alias("ahead"))
    terms = volatility_terms() | correlation_terms()
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("asset_id", "date", "sigma_m", "ahead",
                       *[F.sum(F.coalesce(e.cast("double"), F.lit(0.0))).over(so_far).alias(f"_new{n}") for n, e in terms.items()])
    rows = rows.join(state, ["asset_id", "ahead"], "left")
    zero = F.lit(0.0)
    rows = rows.select(
        "asset_id", "date", "sigma_m", (F.coalesce("n_before", F.lit(0)) + F.col("ahead")).alias("_rn"),
        *[(F.col(f"_new{n}") + F.coalesce(n, zero)).alias(n) for n in terms],
    )
    return beta_statistics(rows, s)
