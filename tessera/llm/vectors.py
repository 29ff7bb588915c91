"""Clean vector columns and cut them into parts of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """The vector as doubles if it has components and all are finite numbers, else null."""
    x = vector.cast("array<double>")
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when((F.size(x) > 0) & good, x)


def part_of(column: str, rows: int, size: int) -> Column:
    """An even part number for each row, so that a part has about ``size`` rows."""
    return F.pmod(F.xxhash64(column), F.lit(max(1, -(-rows // size)))).cast("int")


def matrix(rows: pd.Series | np.ndarray, kind: type = np.float64) -> np.ndarray:
    return np.stack(list(rows)).astype(kind, copy=False)


def by_dimension(vectors: DataFrame) -> DataFrame:
    """Add ``dims``; only vectors of one length can be compared."""
    return vectors.withColumn("dims", F.size("vector"))
