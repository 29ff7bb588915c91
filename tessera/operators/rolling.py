"""Trailing row-frame sums in linear time.

A native ``rowsBetween(-(w-1), 0)`` frame re-aggregates its whole buffer as rows
leave it, which costs O(n * w) per partition: for a five-year frame that is the
dominant cost of the beta job.  Subtracting lagged running sums is O(n) but
loses precision after a spike (a bad tick's square stays in every later sum).

Here the sums of 6 rows are added up from single rows, those of 36 rows from sums
of 6, and so on; a frame is put together from a few of them, like a number from its
digits.  Each frame sum adds only values inside the frame, and nothing is ever
subtracted.  Every step looks back over rows in the same order, so a task sorts its
rows once, however many sums are taken.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sums of one length that make up one of the next length: more take fewer passes over the rows, but more columns.
RUN_STEP = 6


def add_row_index(df: DataFrame, part: str, order: str, name: str = "_rn") -> DataFrame:
    """0-based position of each row within ``part`` ordered by ``order``."""
    w = Window.partitionBy(part).orderBy(order)
    return df.withColumn(name, F.row_number().over(w) - 1)


def trailing_sums(
    df: DataFrame,
    part: str,
    size: int,
    exprs: Mapping[str, Column],
    order: str = "_rn",
) -> DataFrame:
    """Add, per name in ``exprs``, the sum of that expression over the trailing
    ``size`` rows (current row included) of its ``part`` partition.

    Rows are taken by ``order``; when ``df`` comes from a window in that order,
    they are not sorted again.  NULL expression values count as 0; mask them in
    the expression when a count of valid rows is needed.
    """
    w = Window.partitionBy(part).orderBy(order)
    base = df.columns
    runs = {n: f"_run{size}_{n}" for n in exprs}

    def added(run: str, back: int, span: int, times: int) -> list[Column]:
        """``times`` sums of ``span`` rows each, the newest of them ``back`` rows ago."""
        return [F.lag(run, k, 0.0).over(w) if k else F.col(run) for k in range(back, back + span * times, span)]

    out = df.select(*base, *[F.coalesce(e.cast("double"), F.lit(0.0)).alias(runs[n]) for n, e in exprs.items()])
    span, done, left = 1, 0, size
    while left:
        left, times = divmod(left, RUN_STEP)
        so_far = {n: [F.col(n)] if done else [] for n in exprs}
        totals = [reduce(add, so_far[n] + added(run, done, span, times)).alias(n) for n, run in runs.items() if done or times]
        longer = [reduce(add, added(run, 0, span, RUN_STEP)).alias(run) for run in runs.values() if left]
        out = out.select(*base, *totals, *longer)
        span, done = span * RUN_STEP, done + span * times
    return out


def frame_rows(size: int, index: str = "_rn") -> Column:
    """Number of rows in the trailing frame of ``size`` rows ending at each row."""
    return F.least(F.col(index) + F.lit(1), F.lit(size))


def sample_std(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares."""
    sxx = ss - s * s / n
    return F.sqrt(F.greatest(sxx, F.lit(0.0)) / (n - F.lit(1)))


def pearson(n: Column, sa: Column, sb: Column, saa: Column, sbb: Column, sab: Column,
            rel_eps: float = 1e-12) -> Column:
    """Pearson correlation from moment sums; NULL when either side is flat."""
    va = saa - sa * sa / n
    vb = sbb - sb * sb / n
    cov = sab - sa * sb / n
    flat = (va <= F.lit(rel_eps) * saa) | (vb <= F.lit(rel_eps) * sbb)
    r = cov / F.sqrt(va * vb)
    return F.when(~flat, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
