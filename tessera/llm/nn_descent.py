"""Near-duplicate vectors by NN-descent.

A neighbour graph keeps the best few neighbours of every vector.  It starts from a few cells of
random hyperplanes and is refined by joining each vector with its neighbours' neighbours,
until the lists stop improving.  A list that holds only near-duplicates is saturated and may
miss some, so it grows.  The share of a sample's near-duplicates that the graph connects is
measured by brute force, with a sample large enough to hold a number of them.  While the share
falls short, or where none were seen to measure it by, new cells are added and the refinement
goes on, at most until the cells alone would find nearly all.

Edges at the threshold connect vectors to families.  Inside a family, every pair is checked
in double precision, in blocks, so link counts are exact for groups of any size and pairs
of a group are never written out.  Exact copies are one vector with a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import block_pairs, components, sorted_groups, spanning_edges, stored
from tessera.llm.vectors import by_dimension, finite, matrix

#: Neighbours kept at first and at most; families settle what longer lists would hold.
NEIGHBOURS, MOST_NEIGHBOURS = 6, 24
CELL_BLOCK, FAMILY_BLOCK = 2_048, 4_096
#: Sets of cells to start from, and the share of possible new list entries below which lists stop improving.
FIRST_SETS, IMPROVING = 4, 0.002
#: Vectors of the audit at first and at most, near-duplicate pairs that it must see, and the
#: share of them that must be connected.
AUDITED, MOST_AUDITED, SEEN, RECALL = 200, 12_800, 50, 0.99
#: Single precision is off by less than this; families recheck in double precision.
SLACK = 1e-5


def cell_bits(rows: int) -> int:
    """Hyperplanes of a set, so that a cell has about 64 vectors."""
    return max(1, round(math.log2(max(2, rows / 64))))


def sufficient_sets(rows: int, threshold: float) -> int:
    """Sets in which a pair at the threshold shares a cell with probability 0.999."""
    same = (1 - math.acos(threshold) / math.pi) ** cell_bits(rows)
    return max(1, math.ceil(math.log(0.001) / math.log(1 - same)))


def random_cells(vectors: DataFrame, rows: int, tables: int, seed: int) -> DataFrame:
    """Cell numbers of every vector in ``tables`` sets of random hyperplanes."""
    bits = cell_bits(rows)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                planes = np.random.default_rng([seed, dims]).normal(size=(dims, tables * bits))
                side = (matrix(part["vector"]) @ planes > 0).reshape(len(part), tables, bits)
                code = side @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
                yield pd.DataFrame({"id": part["id"], "vector": part["vector"], "cell": [c + (dims << 48) for c in code]})

    return vectors.select("id", "dims", "vector").mapInPandas(assign, "id long, vector array<float>, cell array<long>")


def cell_edges(threshold: float):
    """From every cell: each member's best neighbour, and a forest of its near-duplicates."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in sorted_groups(batches, ["cell", "low", "high"]):
            if len(g["id"]) < 2:
                continue
            x = matrix(g["vector"], np.float32)
            cosine = x @ x.T
            np.fill_diagonal(cosine, -2)
            best = cosine.argmax(axis=1)
            a, b = spanning_edges(cosine >= threshold - SLACK)
            a, b = np.concatenate([np.arange(len(x)), a, b]), np.concatenate([best, b, a])
            yield pd.DataFrame({"id": g["id"][a], "other": g["id"][b], "cosine": cosine[a, b]})

    return compare


def best_neighbours(edges: DataFrame, sizes: DataFrame | None, threshold: float) -> DataFrame:
    """``id``, ``size`` and the list ``near`` of the best ``size`` neighbours.

    Where the last list was saturated, ``size`` doubles up to its limit.
    """
    distinct = edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    if sizes is None:
        size = F.lit(NEIGHBOURS)
    else:
        distinct = distinct.join(sizes.select(F.col("id").alias("_id"), "size", "saturated"), F.col("id") == F.col("_id"), "left")
        grown = F.least(F.col("size") * 2, F.lit(MOST_NEIGHBOURS))
        size = F.coalesce(F.when(F.col("saturated"), grown).otherwise(F.col("size")), F.lit(NEIGHBOURS))
    # A member of a huge group has many near-duplicates as candidates.  Spreading them
    # over parts first keeps every aggregate small.
    entry = F.struct((-F.col("cosine")).alias("far"), F.col("other"))
    part = F.pmod(F.xxhash64("other"), F.lit(16))
    lists = distinct.select("id", size.alias("size"), entry.alias("entry"), part.alias("part")).groupBy("id", "part").agg(
        F.first("size").alias("size"), F.slice(F.array_sort(F.collect_list("entry")), 1, MOST_NEIGHBOURS).alias("near")
    )
    lists = lists.groupBy("id").agg(F.max("size").alias("size"), F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    lists = lists.select("id", "size", F.slice("near", F.lit(1), F.col("size")).alias("near"))
    full = (F.size("near") == F.col("size")) & (-F.element_at("near", -1)["far"] >= threshold - SLACK)
    return lists.withColumn("saturated", full)


def edges_of(lists: DataFrame) -> DataFrame:
    return lists.select("id", F.explode("near").alias("n")).select("id", F.col("n.other").alias("other"), (-F.col("n.far")).alias("cosine"))


def neighbours_of_neighbours(lists: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Candidates that improve a list, from the lists of its members.

    Each neighbour carries the vectors of its own list, so that one join brings them
    to all vectors that point to it.
    """
    known = vectors.select(F.col("id").alias("_id"), "vector")
    edges = edges_of(lists)
    carried = edges.join(known, F.col("other") == F.col("_id")).groupBy(F.col("id").alias("via")).agg(
        F.collect_list(F.struct("other", "vector")).alias("list")
    ).select("via", "list.other", F.flatten("list.vector").alias("vectors"))
    # A saturated list of full length needs no more: its family is compared throughout.
    done = F.col("saturated") & (F.col("size") == MOST_NEIGHBOURS)
    kth = F.when(done, 2.0).when(F.size("near") == F.col("size"), -F.element_at("near", -1)["far"]).otherwise(-2.0)
    kth = F.when(F.col("saturated") & ~done, F.lit(threshold - SLACK)).otherwise(kth)
    asking = lists.select("id", kth.alias("kth"), F.explode("near.other").alias("_via"))
    asking = asking.join(known, F.col("id") == F.col("_id")).select("id", "kth", "_via", "vector")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at : at + 1024]
                number = part["other"].str.len().to_numpy()
                row, who = np.repeat(np.arange(len(part)), number), np.concatenate(part["other"].to_numpy())
                x = matrix(part["vector"], np.float32)
                cosine = np.einsum("ij,ij->i", np.concatenate(part["vectors"].to_numpy()).reshape(len(who), -1), x[row])
                ids = part["id"].to_numpy()[row]
                better = (cosine > part["kth"].to_numpy()[row]) & (who != ids)
                out.append(pd.DataFrame({"id": ids[better], "other": who[better], "cosine": cosine[better]}))
            if out:
                yield pd.concat(out)

    joined = asking.join(carried, F.col("_via") == F.col("via")).select("id", "kth", "vector", "other", "vectors")
    return joined.mapInPandas(compare, "id long, other long, cosine float")


def audited_recall(vectors: DataFrame, label: DataFrame, threshold: float, audited: int = AUDITED) -> float | None:
    """Share of a sample's near-duplicate pairs that have the same component in ``label``.

    The sample has the smallest hashes of all vectors and is compared with every vector.  It
    grows until it has ``SEEN`` pairs.  None if there are none in the largest one.
    """
    sample = vectors.select("id", "dims", "vector").orderBy(F.xxhash64("id"), "id").limit(audited).toPandas()
    if not len(sample):
        return None

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                asked = sample[sample["dims"] == dims]
                if len(asked):
                    near = matrix(asked["vector"], np.float32) @ matrix(part["vector"], np.float32).T >= threshold + SLACK
                    a, b = np.nonzero(near)
                    yield pd.DataFrame({"a": asked["id"].to_numpy()[a], "b": part["id"].to_numpy()[b]})

    pairs = vectors.select("id", "dims", "vector").mapInPandas(compare, "a long, b long").where("a != b")
    pairs = pairs.join(label.select(F.col("id").alias("_a"), F.col("component").alias("ca")), F.col("a") == F.col("_a"), "left")
    pairs = pairs.join(label.select(F.col("id").alias("_b"), F.col("component").alias("cb")), F.col("b") == F.col("_b"), "left")
    total, hit = pairs.agg(F.count("*"), F.count_if(F.col("ca") == F.col("cb"))).first()
    if total < SEEN and audited < MOST_AUDITED and len(sample) == audited:
        return audited_recall(vectors, label, threshold, 8 * audited)
    return hit / total if total else None


def counted_links(threshold: float):
    """Exact links of every member of a family, and a forest of them."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in sorted_groups(batches, ["family", "low", "high"]):
            ids, block, x = g["id"], g["block"], matrix(g["vector"])
            x = x / np.sqrt((x**2).sum(axis=1))[:, None]
            # A pair counts in one task only: its blocks differ, or the task has one block.
            for at in range(0, len(x), 1024):
                near = x[at : at + 1024] @ x.T >= threshold
                if g["low"][0] != g["high"][0]:
                    near &= block[at : at + 1024, None] != block[None, :]
                own = ids[at : at + 1024]
                yield pd.DataFrame({"a": own, "b": own, "links": near @ g["copies"]})
                a, b = connecting(near, own, ids)
                yield pd.DataFrame({"a": a, "b": b, "links": np.zeros(len(a), np.int64)})

    return compare


def connecting(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links with the same components as the matrix of links between two lists of ids.

    Rows with a common link are joined through it, and every column with one row.
    """
    shared = near.astype(np.float32)
    a, b = spanning_edges(shared @ shared.T > 0)
    middle = np.array([np.argmax(near[i] & near[j]) for i, j in zip(a, b)], int)
    column = np.flatnonzero(near.any(axis=0))
    return (
        np.concatenate([left[a], left[b], left[near[:, column].argmax(axis=0)]]),
        np.concatenate([right[middle], right[middle], right[column]]),
    )


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more.

    ``vectors`` has ``vec_id`` and ``vector``.  Returns a row per input row: ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (smallest vec_id reachable by links,
    itself included) and ``kept`` (whether it is that one).  Vectors that are null or
    zero, or hold a null or non-finite component, link with nothing, and so do rows
    without an id.  Repeated rows link with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), finite(F.col("vector")).alias("vector"))
    rows = rows.withColumn("vector", F.when(F.exists("vector", lambda c: c != 0) & F.col("vec_id").isNotNull(), F.col("vector")))
    rows = stored(rows.withColumn("print", F.when(F.col("vector").isNotNull(), F.sha2(F.array_join("vector", ","), 256))), "rows")
    copies = rows.where("vector is not null").groupBy("print").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("full")
    )
    scale = lambda x: F.transform(x, lambda c: c / F.array_max(F.transform(x, F.abs)))
    length = F.sqrt(F.aggregate("full", F.lit(0.0), lambda s, c: s + c * c))
    copies = copies.withColumn("full", scale(F.col("full"))).withColumn("length", length)
    unit = F.transform("full", lambda c: (c / F.col("length")).cast("float"))
    base = stored(by_dimension(copies.select(F.xxhash64("print").alias("id"), "print", "vec_id", "copies", "full", unit.alias("vector"))), "distinct")
    number = base.count()

    edges, lists, used, sets = None, None, 0, FIRST_SETS
    enough = sufficient_sets(number, threshold)
    while True:
        sets = min(sets, enough - used)
        cells = random_cells(base, number, sets, used).select("id", "vector", F.explode("cell").alias("cell"))
        placed = block_pairs(cells.select("cell", "id"), "cell", "id", F.lit(1), CELL_BLOCK)
        placed = placed.join(base.select(F.col("id").alias("_id"), "vector"), F.col("id") == F.col("_id"))
        placed = placed.select("cell", "low", "high", "id", "vector").repartition("cell", "low", "high")
        found = placed.sortWithinPartitions("cell", "low", "high").mapInPandas(cell_edges(threshold), "id long, other long, cosine float")
        found = stored(found, "cell-edges")
        near = found.where(F.col("cosine") >= threshold - SLACK).select(F.col("id").alias("a"), F.col("other").alias("b"))
        edges = near if edges is None else edges.union(near)
        lists = stored(best_neighbours(found if lists is None else found.union(edges_of(lists)), lists, threshold), "lists")
        while True:
            better = stored(neighbours_of_neighbours(lists, base, threshold), "better")
            listed = edges_of(lists).select(F.col("id").alias("_id"), F.col("other").alias("_other"))
            new = stored(better.join(listed, (F.col("id") == F.col("_id")) & (F.col("other") == F.col("_other")), "left_anti"), "new")
            near = new.where(F.col("cosine") >= threshold - SLACK)
            edges = edges.union(near.select(F.col("id").alias("a"), F.col("other").alias("b")))
            lists = stored(best_neighbours(edges_of(lists).union(better), lists, threshold), "lists")
            if new.count() <= IMPROVING * number * NEIGHBOURS:
                break
        edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "near")
        label = components(edges)
        used += sets
        recall = None if used >= enough else audited_recall(base, label, threshold)
        if used >= enough or (recall or 0) >= RECALL:
            break
        sets = enough if recall is None else 2 * sets

    family = label.select(F.col("id").alias("_id"), F.col("component").alias("family"))
    members = base.join(family, F.col("id") == F.col("_id")).select("family", "id", "copies", F.col("full").alias("vector"))
    members = block_pairs(members, "family", "id", F.lit(1), FAMILY_BLOCK).repartition("family", "low", "high")
    links = stored(members.sortWithinPartitions("family", "low", "high").mapInPandas(counted_links(threshold), "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("_a")).agg(F.sum("links").alias("links"))
    joined = components(links).select(F.col("id").alias("_c"), "component")

    # A vector's own copies are in its count already, and it is no link of itself.
    named = base.join(counts, F.col("id") == F.col("_a"), "left").join(joined, F.col("id") == F.col("_c"), "left")
    named = named.select("print", "vec_id", F.coalesce("links", "copies").alias("links"), F.coalesce("component", "id").alias("component"))
    smallest = named.groupBy(F.col("component").alias("_s")).agg(F.min("vec_id").alias("component_id"))
    named = named.join(smallest, F.col("component") == F.col("_s")).select(F.col("print").alias("_print"), "links", "component_id")
    out = rows.join(named, F.col("print") == F.col("_print"), "left")
    return out.select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
