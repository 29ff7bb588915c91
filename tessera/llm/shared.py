"""Helpers that several corpus operators share: stored intermediate tables,
streaming over sorted groups, block pairs of large groups and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def shared_path(df_or_spark, name: str) -> str:
    """A new path in the folder that all executors share (``spark.checkpoint.dir``)."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Consecutive rows with equal keys, as column arrays, across batch borders.

    The partition must be sorted by ``keys``.  Only one group is held at a time.
    """
    rest: pd.DataFrame | None = None
    for batch in batches:
        if rest is not None and len(rest):
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        change = np.zeros(len(batch) - 1, bool)
        for k in keys:
            v = batch[k].to_numpy()
            change |= v[1:] != v[:-1]
        cuts = np.flatnonzero(change) + 1
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        start = 0
        for end in cuts.tolist():
            yield {c: v[start:end] for c, v in columns.items()}
            start = end
        rest = batch.iloc[start:]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest.columns}


def block_pairs(members: DataFrame, group: str, member: str, weight: Column, capacity: int) -> DataFrame:
    """Split each group into blocks of about ``capacity`` weight and copy every member
    to each pair of blocks that its own block belongs to.

    Adds ``low`` and ``high`` (the block pair) and ``block`` (the member's own).
    Every two members of a group meet in at least one pair, and no task needs more
    than two blocks.  A group that fits one block is not copied.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) / capacity).cast("int").alias("blocks"))
    sizes = sizes.select(F.col(group).alias("_group"), "blocks")
    placed = members.join(sizes, F.col(group) == F.col("_group")).drop("_group")
    placed = placed.withColumn("block", F.pmod(F.xxhash64(member), F.greatest("blocks", F.lit(1))).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    placed = placed.withColumn("_other", other)
    return placed.select(
        *members.columns, "block",
        F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
    )


def spanning_edges(adjacent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of a symmetric boolean matrix, as two index arrays."""
    n = len(adjacent)
    unseen = np.ones(n, bool)
    left, right = [], []
    for root in range(n):
        if not unseen[root]:
            continue
        unseen[root] = False
        frontier = [root]
        while frontier:
            u = frontier.pop()
            new = np.flatnonzero(adjacent[u] & unseen)
            unseen[new] = False
            left.append(np.full(len(new), u))
            right.append(new)
            frontier.extend(new.tolist())
    if not left:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(left), np.concatenate(right)


def both_ways(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, in one pass."""
    turned = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return edges.select(F.explode(turned).alias("e")).select("e.a", "e.b")


def are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` and no ``b`` is an ``a`` itself."""
    role = lambda c, child: F.struct(F.col(c).alias("id"), F.lit(child).alias("child"), F.lit(1 - child).alias("parent"))
    ends = edges.select(F.explode(F.array(role("a", 1), role("b", 0))).alias("e"))
    ids = ends.groupBy("e.id").agg((F.sum("e.child") + F.max("e.parent")).alias("roles"))
    return ids.where("roles > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``edges`` (a, b).

    Alternates large-star and small-star steps until every id points to its component.
    Each step is a grouped minimum joined back, so a node with very many edges is
    pre-aggregated before the shuffle and its join can be split.
    """
    current = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while not are_stars(current):
        both = both_ways(current)
        least = both.groupBy(F.col("a").alias("k")).agg(F.min(F.least("a", "b")).alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        joined = large.join(least, F.col("a") == F.col("k"))
        ends = joined.select("m", F.explode(F.array("a", "b")).alias("a"))
        current = stored(ends.where("a != m").select("a", F.col("m").alias("b")).distinct(), "edges")
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
