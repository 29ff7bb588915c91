"""Keyed de-duplication and merges on plain Parquet tables.

Plain Parquet has no MERGE, so keyed writes are expressed as anti-joins and
unions.  De-duplication uses an aggregate (``min``/``max`` of a struct whose
leading fields are the arrival order) rather than a window, so duplicates
collapse map-side before the shuffle: a key re-landed thousands of times costs
one row per map task, not thousands of shuffled rows.  Trailing struct fields
are the values themselves, which makes ties resolve the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values, latest: bool):
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(v).alias(v) for v in values],
    )
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that arrived first by ``order`` (first write wins)."""
    return _pick(df, keys, order, values, latest=False)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that arrived last by ``order`` (last write wins)."""
    return _pick(df, keys, order, values, latest=True)


def insert_if_absent(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet stored; append them to keep old rows."""
    return batch.join(existing.select(*keys), list(keys), "left_anti")


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table after a last-write-wins merge of ``batch`` into ``existing``."""
    kept = existing.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*existing.columns))
