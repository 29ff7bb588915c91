"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text, then of their id: a random order in which
copies lie side by side.  The order is cut into shards without sorting it first:

1. The key space is cut into cells, and the exact bytes and rows of every cell are counted
   where the documents lie.  The counts below a cell's edge are those of all cells before it.
2. Cells in which a shard has to end, and cells too large for one task, are counted again in
   finer steps until the nearest edge is close enough.
3. Every document then knows its shard, and moves once.

Equal texts share a shard unless there are too many of them to keep the sizes equal.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import stored

#: Bytes that one task sorts at most, unless a single document is larger.
TASK_BYTES = 2 << 30
#: Digits of a text's hash, and of the whole key, which has the id's hash behind it.
TEXT_DIGITS, KEY_DIGITS = 16, 32


def text_size() -> Column:
    """Bytes of the text in UTF-8, and one for its end; a null text has the end alone."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def sort_key() -> Column:
    """The place of a document in the order, as hexadecimal digits."""
    digits = lambda c: F.lpad(F.hex(F.xxhash64(c)), 16, "0")
    return F.concat(digits("text"), digits("doc_id"))


def probe_lengths(total: int) -> list[int]:
    """Leading digits of the key that tell cells apart, round by round.

    The first round has cells that a task can sort.  Once a cell is thousands of times finer,
    what is too large in it are copies of a text, so next come whole texts, then their ids.
    """
    first = 3
    while 16**first * 0.8 * TASK_BYTES < total:
        first += 1
    return [first, first + 3, *range(TEXT_DIGITS, KEY_DIGITS, 3), KEY_DIGITS]


def counted(keyed: DataFrame, digits: int) -> DataFrame:
    return keyed.groupBy(F.left("key", F.lit(digits)).alias("cell")).agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), (F.min("key") < F.max("key")).alias("divisible")
    )


def located(cells: DataFrame, total: int, shards: int) -> DataFrame:
    """``cells`` with the bytes before each, and the shard that holds its middle."""
    # The cells are few however many documents there are, so one task can add them up.
    before = F.sum("size").over(Window.orderBy("cell")) - F.col("size")
    middle = (2 * F.col("before") + F.col("size")) * shards / (2 * total)
    return cells.withColumn("before", before).withColumn("shard", F.floor(middle).cast("int"))


def shard_cells(keyed: DataFrame, shards: int, tolerance: float) -> tuple[DataFrame, list[int]]:
    """Cells with the shard of each, and the different lengths of their names.

    ``keyed`` has ``key`` and ``size``, and is read once a round.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 1
    largest = min(TASK_BYTES, total / 1024)
    lengths = probe_lengths(total)
    cells = stored(counted(keyed, lengths[0]), "cells")
    used = lengths[:1]
    for digits in lengths[1:]:
        at = located(cells, total, shards)
        next_end = (F.floor(F.col("before") * shards / total) + 1) * total / shards
        cut = (next_end < F.col("before") + F.col("size")) & (F.col("size") > tolerance * total / shards)
        coarse = stored(at.where(F.col("divisible") & (cut | (F.col("size") > largest))).select("cell"), "coarse")
        if coarse.isEmpty():
            break
        inside = keyed.join(F.broadcast(coarse), F.left("key", F.lit(used[-1])) == F.col("cell"), "left_semi")
        cells = stored(cells.join(F.broadcast(coarse), "cell", "left_anti").unionByName(counted(inside, digits)), "cells")
        used.append(digits)
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    return stored(located(cells, total, shards).select("cell", "shard", first.alias("first")), "shards"), used


def equal_shards(docs: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Shards differ by no more than ``tolerance`` of their size, or by the document at
    their border if that is larger.  Null and empty texts are copies of each other like any
    text.  Rows that repeat an id and its text stay together.  Columns of ``docs`` that are named
    ``shard`` or ``slot`` are replaced.  An empty table gives an empty result.
    """
    keyed = stored(docs.select(sort_key().alias("key"), text_size().alias("size")), "keys")
    cells, lengths = shard_cells(keyed, shards, tolerance)
    rows = docs.select(F.struct("*").alias("row"), sort_key().alias("key"))
    places = []
    for digits in lengths:
        # Cells of one length are a few thousand for each border and oversized text.
        own = cells.where(F.length("cell") == digits).select(F.col("cell").alias(f"cell{digits}"), F.struct("*").alias(f"place{digits}"))
        rows = rows.join(F.broadcast(own), F.left("key", F.lit(digits)) == F.col(f"cell{digits}"), "left")
        places.append(f"place{digits}")
    rows = rows.select("row", "key", F.coalesce(*places).alias("place")).select("row", "key", "place.*")
    slot = F.col("first") + F.row_number().over(Window.partitionBy("cell").orderBy("key")) - 1
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.select("row", "shard", slot.alias("slot")).select(*kept, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
