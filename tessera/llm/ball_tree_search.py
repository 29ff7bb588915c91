"""Exact top-k search by inner product with ball trees.

The vectors are dealt into shards.  A task builds a ball tree over one shard and answers
a block of queries by branch and bound: no point of a ball with centre ``c`` and radius
``r`` scores above ``q.c + |q| r``, so the more promising child is visited first and a
ball below the query's k-th best score is skipped.  One pilot shard is searched first;
the k-th best scores found there are handed to the searches of all other shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import stored
from tessera.llm.vectors import by_dimension, finite, matrix, part_of

#: Vectors in a shard, queries in a block, vectors in a leaf.
SHARD, BLOCK, LEAF = 16_384, 2_048, 512


class BallTree:
    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.nodes: list[tuple[np.ndarray, float, tuple[int, int] | np.ndarray]] = []
        self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray) -> int:
        held = self.points[members]
        centre = held.mean(axis=0)
        away = ((held - centre) ** 2).sum(axis=1)
        number = len(self.nodes)
        # The radius is rounded up, so that bounds stay above every score.
        self.nodes.append((centre, float(np.sqrt(away.max())) * (1 + 1e-9) + 1e-9, members))
        if len(members) > LEAF and away.max() > 0:
            far = held[away.argmax()]
            other = held[((held - far) ** 2).sum(axis=1).argmax()]
            side = np.argsort(held @ (other - far), kind="stable")
            half = len(members) // 2
            children = (self._build(np.sort(members[side[:half]])), self._build(np.sort(members[side[half:]])))
            self.nodes[number] = (*self.nodes[number][:2], children)
        return number

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best ``k`` scores and ids per query, from the best; -inf where there are fewer.

        ``floor`` is a score that k other vectors are known to reach.  Ties go to the
        smaller id, and a query's own id is no result.
        """
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        length = np.sqrt((queries**2).sum(axis=1)) * (1 + 1e-9)

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            centre, radius, _ = self.nodes[node]
            top = queries[rows] @ centre + length[rows] * radius
            return top + 1e-9 * np.abs(top) + 1e-6

        def visit(node: int, rows: np.ndarray) -> None:
            rows = rows[bound(node, rows) >= np.maximum(scores[rows, -1], floor[rows])]
            if not len(rows):
                return
            below = self.nodes[node][2]
            if isinstance(below, tuple):
                left_first = bound(below[0], rows) >= bound(below[1], rows)
                for first, second, some in ((*below, rows[left_first]), (*below[::-1], rows[~left_first])):
                    visit(first, some)
                    visit(second, some)
                return
            new = queries[rows] @ self.points[below].T
            new[ids[rows][:, None] == self.ids[below]] = -np.inf
            if new.shape[1] > k:  # ties at the k-th place matter: keep all that reach it
                kth = np.partition(new, -k, axis=1)[:, -k]
                column = np.flatnonzero((new >= kth[:, None]).any(axis=0))
                new, below = new[:, column], below[column]
            new = np.concatenate([scores[rows], new], axis=1)
            who = np.concatenate([found[rows], np.broadcast_to(self.ids[below], (len(rows), len(below)))], axis=1)
            best = np.lexsort((who, -new), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(new, best, 1)
            found[rows] = np.take_along_axis(who, best, 1)

        if len(self.ids):
            visit(0, np.arange(len(queries)))
        return scores, found


def search_shards(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best ``k`` of each shard for each query block, no worse than the query's ``floor``."""

    def answer(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            tree = BallTree(right["vec_id"].to_numpy(), matrix(right["vector"]))
            ids, floor = left["query_id"].to_numpy(), left["floor"].to_numpy()
            scores, found = tree.search(ids, matrix(left["vector"]), k, floor)
            row, column = np.nonzero((scores > -np.inf) & (scores >= floor[:, None]))
            out = {"query_id": ids[row], "vec_id": found[row, column], "score": scores[row, column]}
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["dims", "shard", "block"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(answer, "query_id long, vec_id long, score double")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query vector.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` picks the queries among its rows.
    Candidates are all other ids with as many components.  Null vectors and those with a
    null or non-finite component take no part; nor do rows without an id.  Repeated
    rows count once, and of several vectors with one id the smallest is taken.  Scores
    are exact while they stay below 2^53 in whole numbers.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    """
    clean = vectors.select(F.col("vec_id").cast("long"), finite(F.col("vector")).alias("vector"))
    clean = clean.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    clean = stored(by_dimension(clean), "vectors")
    queries = clean.where(is_query)
    rows, asked = clean.count(), queries.count()
    shards, blocks = max(1, -(-rows // SHARD)), max(1, -(-asked // BLOCK))

    shard_of = part_of("vec_id", rows, SHARD)
    candidates = clean.select("vec_id", "vector", "dims", shard_of.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.col("dims").alias("dims"), part_of("vec_id", asked, BLOCK).alias("block"))
    pilot = queries.withColumns({"shard": F.lit(0), "floor": F.lit(float("-inf"))})
    first = stored(search_shards(pilot, candidates.where("shard = 0"), k), "pilot")
    reached = first.groupBy(F.col("query_id").alias("_id")).agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
    others = queries.join(reached, F.col("query_id") == F.col("_id"), "left").select(
        "query_id", "vector", "dims", "block", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"),
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s > 0)).alias("shard"),
    )
    found = first.unionByName(search_shards(others, candidates.where("shard > 0"), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
