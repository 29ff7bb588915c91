"""Per-instrument quality scores of the price history and their distribution."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import round_half_up
from tessera.operators.order_stats import grouped_quantiles
from tessera.params import QUALITY_WEIGHTS


def history_stats(clean: DataFrame) -> DataFrame:
    """Per instrument: first and last date, rows, extreme and sentinel counts."""
    return clean.groupBy("asset_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("return_flag") == "extreme").alias("n_extreme"),
        F.count_if(F.col("return_flag") == "sentinel").alias("n_sentinel"),
    )


def quality_scores(clean: DataFrame, dim_asset: DataFrame, calendar: DataFrame, as_of: _dt.date) -> DataFrame:
    """Five scores and their weighted total per instrument, as long rows.

    ``as_of`` is required so that scores do not depend on the wall clock.
    """
    st = history_stats(clean).join(dim_asset.select("asset_id", "exchange_code"), "asset_id", "left")
    venue_days = calendar.groupBy("exchange_code").agg(
        F.count_if(F.col("is_trading_day")).alias("T")
    )
    st = st.join(F.broadcast(venue_days), "exchange_code", "left").withColumn("T", F.coalesce("T", F.lit(0)))
    asof = F.lit(as_of)
    years = F.datediff("last_date", "first_date") / F.lit(365.25)
    n = F.col("n").cast("double")
    completeness = F.when(
        F.col("T") > 0,
        F.when(F.col("first_date") >= asof, F.lit(0.0)).otherwise(F.least(n / F.col("T"), F.lit(1.0))),
    ).otherwise(F.least(n / (F.lit(252.0) * F.greatest(years, F.lit(0.1))), F.lit(1.0)))
    consistency = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("n_extreme") / (n - F.lit(1.0))
    )
    age = F.datediff(asof, "last_date")
    timeliness = (
        F.when(age <= 5, 1.0).when(age <= 30, 0.8).when(age <= 90, 0.6).when(age <= 365, 0.3).otherwise(0.1)
    )
    accuracy = F.greatest(F.lit(1.0) - F.lit(10.0) * F.col("n_sentinel") / n, F.lit(0.0))
    depth = (
        F.when(years >= 20, 1.0).when(years >= 10, 0.8).when(years >= 5, 0.6).when(years >= 2, 0.4)
        .when(years >= 1, 0.2).otherwise(0.1)
    )
    scores = {
        "completeness": completeness,
        "consistency": consistency,
        "timeliness": timeliness,
        "accuracy": accuracy,
        "depth": depth,
    }
    wide = st.select(
        "asset_id", "n", "n_extreme", "n_sentinel", *[e.alias(k) for k, e in scores.items()]
    )
    total = sum((F.col(k) * F.lit(w) for k, w in QUALITY_WEIGHTS), F.lit(0.0))
    wide = wide.withColumn("total", total)
    detail = F.format_string("n_obs=%d, extreme=%d, sentinel=%d", "n", "n_extreme", "n_sentinel")
    dims = [k for k, _ in QUALITY_WEIGHTS] + ["total"]
    long = wide.select(
        "asset_id",
        detail.alias("detail"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("score")) for d in dims])).alias("_s"),
    )
    return long.select(
        "asset_id", F.col("_s.dimension").alias("dimension"),
        round_half_up(F.col("_s.score"), 4).alias("score"), "detail",
    )


def quality_summary(scores: DataFrame) -> DataFrame:
    """Per dimension: mean, median, min, max and interpolated 10th percentile.

    Exact percentiles come from bucketed rank ranges, so no task gathers all
    of a dimension's scores.
    """
    basic = scores.groupBy("dimension").agg(
        F.avg("score").alias("mean_score"), F.min("score").alias("min_score"), F.max("score").alias("max_score")
    )
    q = grouped_quantiles(scores, ["dimension"], "score", [0.5, 0.1])
    q = q.groupBy("dimension").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median_score"),
        F.max(F.when(F.col("p") == 0.1, F.col("value"))).alias("p10_score"),
    )
    return basic.join(q, "dimension", "left").select(
        "dimension", "mean_score", "median_score", "min_score", "max_score", "p10_score"
    )
