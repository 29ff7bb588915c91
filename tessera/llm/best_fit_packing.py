"""Pack pieces of text into as few fixed-size sequences as possible.

Pieces of equal length are interchangeable, so the packing problem is fully given by
how many pieces have each length: at most ``capacity`` counts, however large the
corpus.  Spark counts the lengths, the plan is made from the counts, and Spark
assigns every piece its place.

The plan first applies Martello and Toth's dominance criterion: a sequence filled by a
small set of pieces is fixed for good where no other set that holds its largest piece
can do better.  What remains is packed best-fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import stored
from tessera.llm.token_ids import token_pieces

#: Rows numbered by one task; larger length classes are split over several.
NUMBERED_TOGETHER = 200_000


def dominant_sets(counts: dict[int, int], capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Fix dominating sequences; return them with their multiplicity, and the rest.

    With ``j`` a piece, taken from the largest on, and ``k`` the largest that fits beside
    it, ``{j}`` is fixed if nothing fits, and ``{j, k}`` if it fills
    the sequence, if no third piece fits, or if at most two more pieces fit beside
    ``j`` and no two that fit weigh more than ``k``.  Any sequence holding ``j`` can
    then be exchanged for the fixed one without using more sequences.  Pieces that
    settle no criterion remain, and count as alternatives for smaller ones.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    lengths = sorted(left)
    fixed: list[tuple[tuple[int, ...], int]] = []

    def take(length: int, number: int) -> None:
        left[length] -= number
        if not left[length]:
            del left[length]
            lengths.pop(bisect_left(lengths, length))

    def smallest(how_many: int, without: int) -> list[int]:
        out: list[int] = []
        for n in lengths:
            out += [n] * min(left[n] - (n == without), how_many - len(out))
            if len(out) == how_many:
                break
        return out

    for j in sorted(counts, reverse=True):
        while left.get(j):
            room = capacity - j
            at = bisect_left(lengths, room + 1) - 1
            if at >= 0 and lengths[at] == j and left[j] == 1:
                at -= 1
            if at < 0:
                fixed.append(((j,), left[j]))
                take(j, left[j])
                break
            k = lengths[at]
            least = smallest(3, j)
            settled = k == room or len(least) < 2 or sum(least[:2]) > room
            if not settled and (len(least) < 3 or sum(least) > room):
                settled = best_pair(lengths, left, j, room) <= k
            if not settled:
                break
            # The criterion holds on until one of the two lengths is used up: fewer
            # pieces can only rule out alternatives.
            number = left[j] // 2 if j == k else min(left[j], left[k])
            fixed.append(((j, k), number))
            take(j, number)
            take(k, number)
    return fixed, left


def best_pair(lengths: list[int], left: dict[int, int], j: int, room: int) -> int:
    """Largest weight up to ``room`` of two pieces besides one of length ``j``."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        enough = left[a] - (a == j) >= (2 if low == high else 1) and left[b] - (b == j) >= 1
        if a + b > room or left[b] - (b == j) < 1:
            high -= 1
        else:
            best = max(best, a + b) if enough else best
            low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counted lengths: equal sequences are filled together."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(held: tuple[int, ...], number: int, room: int) -> None:
        if number:
            if room not in open_by_room:
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((held, number))

    for length in sorted(counts, reverse=True):
        todo = counts[length]
        while todo:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                put((length,) * each, todo // each, capacity - each * length)
                put((length,) * (todo % each), int(todo % each > 0), capacity - (todo % each) * length)
                break
            room = rooms[at]
            held, number = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room]
                rooms.pop(at)
            used = min(number, todo)
            put(held, number - used, room)
            put((*held, length), used, room - length)
            todo -= used
    return [group for groups in open_by_room.values() for group in groups]


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    Row: pieces of ``length`` numbered ``first`` and up take ``offset`` in the sequences
    numbered ``sequence`` and up, one each, until the next row of that length.
    """
    fixed, rest = dominant_sets(counts, capacity)
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for held, number in fixed + best_fit(rest, capacity):
        offset = 0
        for length in held:
            rows.append((length, used[length], sequence, offset))
            used[length] += number
            offset += length
        sequence += number
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces of a sequence follow each other without gaps from offset 0.  ``key`` names
    the columns that spread pieces of one length over tasks while they are numbered;
    repeated keys are fine.  An empty table gives an empty result.  ``pieces`` is read
    twice, so it should be stored.
    """
    total = F.count("*")
    salts = F.greatest(F.lit(1), F.ceil(total / NUMBERED_TOGETHER)).cast("int")
    lengths = pieces.groupBy("length").agg(total.alias("n"), salts.alias("salts")).toPandas()
    if not len(lengths):
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    if lengths["length"].min() < 1 or lengths["length"].max() > capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = packing_plan(dict(zip(lengths["length"].tolist(), lengths["n"].tolist())), capacity)

    # Number the pieces of each length from 0, in salted groups of bounded size.
    spread = int(lengths["salts"].max())
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(spread)).cast("int"))
    sizes = salted.groupBy("length", "_salt").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count")
    sizes = sizes.select(F.col("length").alias("_l"), F.col("_salt").alias("_s"), before.alias("_before"))
    own = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*key)) - 1
    numbered = salted.withColumn("_own", own).join(sizes, (F.col("length") == F.col("_l")) & (F.col("_salt") == F.col("_s")))
    numbered = numbered.select(*pieces.columns, (F.col("_own") + F.col("_before")).alias("_number"))

    code = plan["length"].to_numpy() * 2.0**42 + plan["first"].to_numpy()
    sequence, offset, first = (plan[c].to_numpy() for c in ("sequence", "offset", "first"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = batch.pop("_number").to_numpy()
            at = np.searchsorted(code, batch["length"].to_numpy() * 2.0**42 + number, side="right") - 1
            batch["sequence_id"] = sequence[at] + number - first[at]
            batch["offset"] = offset[at]
            yield batch

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise whole documents and pack their pieces.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.
    Null and empty texts hold the end token alone.  Repeated rows are packed each.
    """
    pieces = token_pieces(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(stored(pieces, "pieces"), capacity, ["doc_id", "piece"])
