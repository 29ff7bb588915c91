"""As-of lookups without a native as-of join.

Spark SQL has no as-of join.  For keys with bounded history (an instrument's
filings or share counts) the left and right rows are unioned, sorted once per
key, and each left row takes the last right value seen so far
(``last(..., ignorenulls=True)``).  For a small right side shared by many left
keys (FX rates by currency) :func:`fill_daily` densifies the right side to one
row per calendar day so the lookup becomes an ordinary equi-join that spreads
evenly over the cluster instead of piling a hot currency onto one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """For every left row, the ``values`` of the latest right row of the same
    keys whose ``right_time`` is <= ``left_time`` (< when ``strict``).

    Right rows must be unique per (keys, right_time).  Values of left rows with
    no such right row are NULL.  Returns the left columns plus ``values``.
    """
    keys = list(keys)
    lcols = left.columns
    tagged_left = left.select(
        *[F.col(c) for c in lcols],
        F.col(left_time).alias("_t"),
        F.lit(1 if not strict else 0).alias("_side"),
        *[F.lit(None).cast(right.schema[v].dataType).alias(f"_r_{v}") for v in values],
        F.lit(None).cast("boolean").alias("_has"),
    )
    tagged_right = right.select(
        *[
            (F.col(c) if c in keys else F.lit(None).cast(left.schema[c].dataType)).alias(c)
            for c in lcols
        ],
        F.col(right_time).alias("_t"),
        F.lit(0 if not strict else 1).alias("_side"),
        *[F.col(v).alias(f"_r_{v}") for v in values],
        F.lit(True).alias("_has"),
    )
    u = tagged_left.unionByName(tagged_right)
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_t"), F.col("_side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The struct is non-NULL only on right rows, so one ignore-nulls pass picks
    # every value of the same right row, NULL values included.
    packed = F.when(F.col("_has"), F.struct(*[F.col(f"_r_{v}").alias(v) for v in values]))
    filled = u.withColumn("_last", F.last(packed, ignorenulls=True).over(w))
    return filled.filter(F.col("_has").isNull()).select(
        *lcols, *[F.col(f"_last.{v}").alias(v) for v in values]
    )


def fill_daily(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    until: Column,
) -> DataFrame:
    """Densify a small dated series to one row per key and calendar day.

    Each key runs from its first date to ``until`` (a column or scalar
    subquery); a day takes the latest value dated on or before it.  The result
    has ``keys``, ``time`` and ``values`` and is unique per (keys, time).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(time)
    spans = df.select(
        *keys,
        F.col(time),
        *values,
        F.lead(time).over(w).alias("_next"),
    )
    end = F.coalesce(F.date_sub(F.col("_next"), 1), F.greatest(F.col(time), until))
    return spans.select(
        *keys,
        F.explode(F.sequence(F.col(time), end)).alias("_day"),
        *values,
    ).withColumnRenamed("_day", time)


def covering(points: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str, start: str, end: str,
             bin_days: int = 64) -> DataFrame:
    """Each point with every interval of the same ``keys`` that contains it: ``start <= time < end``.

    An interval without an end goes on.  Points and intervals are cut into bins of time, so they
    meet by an equi-join: a point is compared with the intervals of its own bin only.  ``keys`` may be
    empty.  Columns of both sides are returned, and no other columns may share a name.
    """
    number = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / bin_days)
    last = F.lit(points.agg(F.max(time)).first()[0]).cast("date")
    until = F.least(F.coalesce(F.date_sub(end, 1), last), last)
    # A null or empty interval, or one after all points, has no bins.
    bins = intervals.filter(F.col(start) <= until).withColumn("_bin", F.explode(F.sequence(number(F.col(start)), number(until))))
    joined = points.withColumn("_bin", number(F.col(time))).join(bins, [*keys, "_bin"])
    return joined.filter((F.col(start) <= F.col(time)) & (F.col(end).isNull() | (F.col(time) < F.col(end)))).drop("_bin")
