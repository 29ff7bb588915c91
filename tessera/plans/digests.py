"""Content digests of built tables, and the comparison of two builds by them.

A part's digest does not depend on row order or file layout, so it stays the same when a table
is built again with other partitions, and changes when one cell does.  Digests are small:
once stored, a build can be compared with later ones after its tables are gone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def row_text(df: DataFrame) -> Column:
    """All columns of a row as text, with NULLs; zero has one sign."""
    signless = lambda f: F.col(f.name) + 0.0 if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    return F.to_json(F.struct(*[signless(f).alias(f.name) for f in fields]), {"ignoreNullFields": "false"})


def part_digests(df: DataFrame, parts: dict[str, Column]) -> DataFrame:
    """``n_rows`` and ``digest`` of the rows with equal ``parts``.

    Each row's hash is cut in two numbers that are added up exactly, so tasks sum their own rows first.
    """
    half = lambda at: F.conv(F.substring("_hash", at, 15), 16, 10).cast("decimal(20,0)")
    hashed = df.select(*[c.alias(n) for n, c in parts.items()], F.sha2(row_text(df), 256).alias("_hash"))
    sums = hashed.groupBy(*parts).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(half(1)).alias("_a"), F.sum(half(16)).alias("_b"))
    return sums.select(*parts, "n_rows", F.sha2(F.concat_ws(":", "n_rows", "_a", "_b"), 256).alias("digest"))


def build_digests(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Digests by table, venue and year of ``tables``, given with the column that dates their rows."""
    out = None
    for name, (df, day) in tables.items():
        venue = F.split("asset_id", ":").getItem(0)
        own = part_digests(df, {"table_name": F.lit(name), "exchange_code": venue, "year": F.year(day)})
        out = own if out is None else out.unionByName(own)
    return out


def source_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and digest of each table as a whole; a table without rows has none."""
    return reduce(DataFrame.unionByName, [part_digests(df, {"source": F.lit(name)}) for name, df in tables.items()])


def compared(old: DataFrame, new: DataFrame, keys: Sequence[str] = ("table_name", "exchange_code", "year")) -> DataFrame:
    """One row per part of either build, and whether both hold the same rows there."""
    side = lambda df, s: df.select(*keys, F.col("n_rows").alias(f"rows_{s}"), F.col("digest").alias(f"digest_{s}"))
    both = side(old, "old").join(side(new, "new"), list(keys), "full")
    count = lambda s: F.coalesce(f"rows_{s}", F.lit(0)).cast("bigint").alias(f"rows_{s}")
    same = F.coalesce(F.col("digest_old") == F.col("digest_new"), F.lit(False))
    return both.select(*keys, count("old"), count("new"), same.alias("identical"), "digest_old", "digest_new")
