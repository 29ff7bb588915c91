"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a partition stand in order, and each run of eight nodes
is hashed into its parent until one node remains, the partition's root.  The roots of all
partitions form a tree of the same kind.

A parent keeps its hash state as it was before each child.  To fold a changed row, the state
before its slot takes in the new digest and the siblings to the right; what stands left of it
is never hashed again.  Checking a row costs one such step a level.

Leaves are handled in groups of 512, which are whole subtrees, so no task holds more than
those.  The tops of the groups are the leaves of a smaller tree, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import sorted_groups, stored

WIDTH, GROUP_LEVELS = 8, 3
GROUP = WIDTH**GROUP_LEVELS


def leaf(values: Sequence[Column]) -> Column:
    """Digest of a row: of each value its bytes, or ``-`` if null, behind each other."""
    spelled = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in spelled]
    return F.sha2(F.concat(*parts), 256)


class Subtree:
    """The nodes above up to ``GROUP`` leaves, with the parents' hash states."""

    def __init__(self, leaves: list[bytes], levels: int):
        self.levels, self.states = [leaves], []
        for _ in range(levels):
            above, before = [], []
            for first in range(0, len(leaves), WIDTH):
                state = sha256()
                for digest in leaves[first : first + WIDTH]:
                    before.append(state.copy())
                    state.update(digest)
                above.append(state.hexdigest().encode())
            self.states.append(before)
            self.levels.append(leaves := above)
        self.top = leaves[0]

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """Digests left and right of a leaf and of each node above it, below the top."""
        for nodes in self.levels[:-1]:
            first = at - at % WIDTH
            yield b"".join(nodes[first:at]), b"".join(nodes[at + 1 : first + WIDTH])
            at //= WIDTH

    def folded(self, at: int, digest: bytes) -> bytes:
        """The top if the leaf were ``digest``."""
        for nodes, states in zip(self.levels, self.states):
            state = states[at].copy()
            state.update(digest)
            state.update(b"".join(nodes[at + 1 : at - at % WIDTH + WIDTH]))
            digest, at = state.hexdigest().encode(), at // WIDTH
        return digest


def levels_above(nodes: int) -> int:
    """Levels that a group has above its leaves in a tree of so many nodes."""
    levels = 0
    while nodes > 1 and levels < GROUP_LEVELS:
        nodes, levels = -(-nodes // WIDTH), levels + 1
    return levels


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``at``, the place in its ``tree`` from 0, and ``n``, the tree's size.

    The rows are sorted over all tasks, so a tree may span any number of them.  ``nodes`` is
    read twice and should be stored.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_row", 33).alias("part")
    runs = ranged.groupBy("tree", part).agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    shift = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    runs = stored(runs.select(F.struct("tree", "part").alias("_run"), shift.alias("_shift"), F.sum("rows").over(tree).alias("n")), "runs")
    placed = ranged.join(runs, F.struct("tree", part) == F.col("_run"))
    return stored(placed.select(*nodes.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n"), "numbered")


def in_groups(nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """``nodes`` dealt to tasks in whole groups, in order.

    With ``above``, each group starts with a row that has the ``way`` from its top to the root.
    """
    rows = nodes.withColumn("group", F.floor(F.col("at") / GROUP))
    if above is not None:
        lead = above.withColumnRenamed("at", "group").withColumns({"at": F.lit(-1).cast("long"), "n": F.lit(0).cast("long")})
        rows = rows.unionByName(lead, allowMissingColumns=True)
    return rows.repartition("tree", "group").sortWithinPartitions("tree", "group", "at")


def tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = []
    for g in sorted_groups(batches, ["tree", "group"]):
        tree = Subtree([d.encode() for d in g["digest"]], levels_above(g["n"][0]))
        rows.append((g["tree"][0], g["group"][0], -(-g["n"][0] // GROUP), tree.top.decode()))
    yield pd.DataFrame(rows, columns=["tree", "at", "n", "digest"])


def ways_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for g in sorted_groups(batches, ["tree", "group"]):
        tree = Subtree([d.encode() for d in g["digest"][1:]], levels_above(g["n"][1]))
        own = [[side.decode() for both in tree.siblings(i) for side in both] for i in range(len(g["at"]) - 1)]
        yield pd.DataFrame({"tree": g["tree"][1:], "at": g["at"][1:], "way": [[*w, *g["way"][0]] for w in own], "root": g["root"][0]})


def group_ways(nodes: DataFrame) -> DataFrame:
    """The way up from each group of ``nodes`` (tree, at, n, digest).

    Columns: ``tree``, ``at`` (the group's number), ``way`` (digests left and right of the group's
    top, of its parent and so on, in turn) and ``root``.
    """
    found = in_groups(nodes.select("tree", "at", "n", "digest")).mapInPandas(tops, "tree string, at long, n long, digest string")
    found = stored(found, "tops")
    if found.where("n > 1").isEmpty():
        return found.select("tree", "at", F.array().cast("array<string>").alias("way"), F.col("digest").alias("root"))
    return node_ways(found)


def node_ways(nodes: DataFrame) -> DataFrame:
    """The same for each of ``nodes`` itself."""
    rows = in_groups(nodes.select("tree", "at", "n", "digest"), group_ways(nodes))
    return stored(rows.mapInPandas(ways_up, "tree string, at long, way array<string>, root string"), "ways")


def proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Proof of every leaf, and the root that its present state leads to."""
    for g in sorted_groups(batches, ["tree", "group"]):
        tree = Subtree([d.encode() for d in g["digest"][1:]], levels_above(g["n"][1]))
        way = [side.encode() for side in g["way"][0]]
        outer, states = b"".join(way), [(sha256(a), b) for a, b in zip(way[::2], way[1::2])]
        proof, folded = [], []
        for i, present in enumerate(g["present"][1:]):
            proof.append(sha256(b"".join(a + b for a, b in tree.siblings(i)) + outer).hexdigest())
            digest = tree.folded(i, present.encode())
            for before, right in states:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        yield pd.DataFrame({
            "doc_id": g["doc_id"][1:], "leaf": g["digest"][1:], "subroot": g["subroot"][0], "root": g["root"][0],
            "proof_sha256": proof, "folded_root": folded,
        })


def manifest(docs: DataFrame, fields: Sequence[str], partition: str, present: dict[str, Column] | None = None) -> DataFrame:
    """Leaf, roots and proof of every row, and a check of the rows as they are at present.

    ``fields`` make up a leaf.  ``partition`` names the column whose values have a tree each; its rows
    stand by ``doc_id``, those without one first.  ``present`` gives the columns that may have changed as
    they are found now.

    Columns: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all siblings up
    to the root), ``folded_root`` (what the present row and those siblings lead to) and ``verified``
    (whether that is the root).  Repeated rows are a leaf each.  An empty table gives an empty result.
    """
    now = [(present or {}).get(c, F.col(c)) for c in fields]
    # A null partition comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("-"))
    leaves = docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf([F.col(c) for c in fields]).alias("digest"), leaf(now).alias("present"),
    )
    leaves = numbered(stored(leaves, "leaves"), ["doc_id", "digest"])
    inner = stored(group_ways(leaves), "ways")
    # The partitions' roots are leaves of one more tree.
    subroots = inner.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")).distinct()
    subroots = numbered(stored(subroots, "subroots"), ["name"])
    outer = node_ways(subroots).select(F.col("at").alias("_at"), F.col("way").alias("_way"), F.col("root").alias("_root"))
    outer = stored(subroots.join(outer, F.col("at") == F.col("_at")).select("name", "_way", "_root"), "outer")
    ways = inner.join(outer, F.col("tree") == F.col("name")).select(
        "tree", "at", F.concat("way", "_way").alias("way"), F.col("root").alias("subroot"), F.col("_root").alias("root")
    )
    # As text, ids pass through pandas unchanged beside nulls.
    rows = in_groups(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), ways)
    out = rows.mapInPandas(proofs, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return out.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("verified", F.col("folded_root") == F.col("root"))
