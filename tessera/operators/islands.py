"""Gaps-and-islands: number maximal runs within an ordered partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_ids(df: DataFrame, part: str, order: str, starts_run: Column, name: str = "run_id") -> DataFrame:
    """Add a run number that increases by one at every row where ``starts_run``.

    ``starts_run`` may use ``lag`` over the same ordering; a NULL counts as a
    run start, so the first row of every partition opens a run.
    """
    w = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flag = F.when(F.coalesce(starts_run, F.lit(True)), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn(f"_{name}_start", flag).withColumn(
        name, F.sum(F.col(f"_{name}_start")).over(w)
    ).drop(f"_{name}_start")
