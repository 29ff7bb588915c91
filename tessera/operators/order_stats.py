"""Exact order statistics of a large column without a single-task sort.

Values are first collapsed to (distinct value, multiplicity), so a value
repeated a billion times is one row.  Distinct values are cut into fixed-width
buckets between the column's min and max; bucket totals (one row per bucket)
give each bucket's starting rank, and a running sum inside each bucket gives
every distinct value its rank range ``[start, end)``.  A requested rank is then
answered by an equi-join on the bucket plus a range filter.  No step holds
more than one bucket's distinct values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_ranges(values: DataFrame, col: str, n_buckets: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Return (ranges, buckets).

    ``ranges`` has one row per distinct non-NULL value: ``value``, ``_bkt``,
    ``start``, ``end`` (0-based ranks covered, end exclusive).  ``buckets`` has
    one row per non-empty bucket: ``_bkt``, ``b_start``, ``b_end``.
    """
    v = values.select(F.col(col).alias("value")).filter(F.col("value").isNotNull())
    lo = v.agg(F.min("value")).scalar()
    hi = v.agg(F.max("value")).scalar()
    width = (hi - lo) / F.lit(float(n_buckets))
    d = v.groupBy("value").agg(F.count(F.lit(1)).alias("cnt"))
    raw_bkt = F.when(width > 0, F.floor((F.col("value") - lo) / width)).otherwise(F.lit(0))
    d = d.withColumn("_bkt", F.least(raw_bkt.cast("long"), F.lit(n_buckets - 1)))
    totals = d.groupBy("_bkt").agg(F.sum("cnt").alias("b_cnt"))
    # At most n_buckets rows: a single ordered window over them is cheap.
    before = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    buckets = totals.select(
        "_bkt",
        F.coalesce(F.sum("b_cnt").over(before), F.lit(0)).alias("b_start"),
        "b_cnt",
    ).select("_bkt", "b_start", (F.col("b_start") + F.col("b_cnt")).alias("b_end"))
    within = Window.partitionBy("_bkt").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = d.join(F.broadcast(buckets.select("_bkt", "b_start")), "_bkt").select(
        "value", "_bkt", (F.col("b_start") + F.sum("cnt").over(within)).alias("end"), "cnt"
    )
    ranges = ranges.select("value", "_bkt", (F.col("end") - F.col("cnt")).alias("start"), "end")
    return ranges, buckets


def values_at_ranks(ranges: DataFrame, buckets: DataFrame, targets: DataFrame, rank_col: str,
                    out_col: str = "value") -> DataFrame:
    """Attach to each target row the value at 0-based rank ``rank_col``."""
    t = targets.join(
        F.broadcast(buckets),
        (F.col(rank_col) >= F.col("b_start")) & (F.col(rank_col) < F.col("b_end")),
    ).drop("b_start", "b_end")
    r = ranges.withColumnRenamed("value", out_col)
    j = t.join(r, "_bkt").filter((F.col(rank_col) >= F.col("start")) & (F.col(rank_col) < F.col("end")))
    return j.drop("_bkt", "start", "end")


def count_of(values: DataFrame, col: str) -> Column:
    """Scalar subquery: number of non-NULL values of ``col``."""
    return values.agg(F.count(F.col(col))).scalar()


def grouped_quantiles(values: DataFrame, groups: list[str], col: str, probs, n_buckets: int = 1024) -> DataFrame:
    """Exact linearly interpolated quantiles per group, without gathering a
    group's values into one task.

    For each group and probability p the result is the value at position
    ``p * (n - 1)`` of the group's ascending non-NULL values, interpolating
    between neighbours (the rule of ``percentile``).  Returns ``groups``, ``p``
    and ``value``.  Values collapse to (distinct value, count) first; each
    group's range is cut into ``n_buckets`` fixed-width buckets whose starting
    ranks come from a running sum over at most ``n_buckets`` rows per group.
    """
    g = list(groups)
    v = values.select(*g, F.col(col).alias("value")).filter(F.col("value").isNotNull())
    stats = v.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    d = v.groupBy(*g, "value").agg(F.count(F.lit(1)).alias("cnt")).join(stats, g)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(n_buckets))
    raw_bkt = F.when(width > 0, F.floor((F.col("value") - F.col("lo")) / width)).otherwise(F.lit(0))
    d = d.select(*g, "value", "cnt", F.least(raw_bkt.cast("long"), F.lit(n_buckets - 1)).alias("_bkt"))
    totals = d.groupBy(*g, "_bkt").agg(F.sum("cnt").alias("b_cnt"))
    before = Window.partitionBy(*g).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    buckets = totals.select(*g, "_bkt", F.coalesce(F.sum("b_cnt").over(before), F.lit(0)).alias("b_start"), "b_cnt")
    buckets = buckets.select(*g, "_bkt", "b_start", (F.col("b_start") + F.col("b_cnt")).alias("b_end"))
    within = Window.partitionBy(*g, "_bkt").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = d.join(buckets.select(*g, "_bkt", "b_start"), [*g, "_bkt"]).select(
        *g, "_bkt", "value", (F.col("b_start") + F.sum("cnt").over(within)).alias("end"), "cnt"
    ).select(*g, "_bkt", "value", (F.col("end") - F.col("cnt")).alias("start"), "end")
    pv = F.array(*[F.lit(float(p)) for p in probs])
    t = stats.select(*g, "n", F.explode(pv).alias("p"))
    pos = F.col("p") * (F.col("n") - F.lit(1))
    t = t.select(*g, "p", pos.alias("pos"), F.floor(pos).cast("long").alias("r_lo"), F.ceil(pos).cast("long").alias("r_hi"))
    ranks = t.select(*g, "p", F.explode(F.array(F.col("r_lo"), F.col("r_hi"))).alias("rank")).distinct()
    located = ranks.join(buckets, g).filter((F.col("rank") >= F.col("b_start")) & (F.col("rank") < F.col("b_end")))
    found = located.select(*g, "p", "rank", "_bkt").join(ranges, [*g, "_bkt"]).filter(
        (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end"))
    ).select(*g, "p", "rank", "value")
    lo_v = found.withColumnRenamed("rank", "r_lo").withColumnRenamed("value", "v_lo")
    hi_v = found.withColumnRenamed("rank", "r_hi").withColumnRenamed("value", "v_hi")
    out = t.join(lo_v, [*g, "p", "r_lo"]).join(hi_v, [*g, "p", "r_hi"])
    frac = F.col("pos") - F.col("r_lo")
    return out.select(*g, "p", (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("value"))
