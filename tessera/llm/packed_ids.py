"""Fixed-width matrices of token ids for training.

Documents are cut into pieces that fit a sequence, and each task packs its own documents:
longest first, each piece into the open sequence with the least room that suffices.  A
segment tree over the amounts of room finds that sequence.  No ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.token_ids import TEXT_TOGETHER, word_encoder

#: Tokens that a task gathers before it packs them.
POOL = 4_000_000


class RoomTree:
    """Open sequences by the room they have left, with search for the least that suffices."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Room and number of the tightest sequence with ``need`` room, or None."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right is above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pieces of every sequence, by their place in ``lengths``."""
    tree, held = RoomTree(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found = capacity, len(held)
            held.append([])
        held[found[1]].append(i)
        if found[0] > length:
            tree.put(found[0] - length, found[1])
    return held


COLUMNS = {
    "sequence_id": pa.int64(), "input_ids": pa.list_(pa.int32()), "cumulative_lengths": pa.list_(pa.int32()),
    "position_ids": pa.list_(pa.int32()), "doc_ids": pa.list_(pa.int64()), "pieces": pa.list_(pa.int32()),
}


class Pool:
    """Pieces that wait to be packed: their ids, documents and places in those."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self.ids: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.pieces: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for piece, at in enumerate(range(0, len(ids), self.capacity)):
            self.ids.append(ids[at : at + self.capacity])
            self.doc_ids.append(doc_id)
            self.pieces.append(piece)
        self.size += len(ids)

    def packed(self, first: int, padding: int) -> Iterator[pa.RecordBatch]:
        """The rows of all pieces, numbered from ``first``.  Columns are filled flat and cut by offsets."""
        capacity = self.capacity
        lengths = np.array([*map(len, self.ids)])
        fill = np.full(capacity, padding, np.uint32)
        sequences = best_fit_decreasing(lengths, capacity)
        for start in range(0, len(sequences), 512):
            rows = sequences[start : start + 512]
            members = np.array([i for row in rows for i in row])
            held = np.array([*map(len, rows)])
            ends = np.cumsum(held)
            used = np.add.reduceat(lengths[members], ends - held)
            chosen = members.tolist()
            flat, at = [], 0
            for n, room in zip(held.tolist(), (capacity - used).tolist()):
                flat += [self.ids[i] for i in chosen[at : at + n]]
                flat.append(fill[:room])
                at += n
            # Segments with the padding behind each row's last one.
            segments = np.insert(lengths[members], ends, capacity - used)
            starts = np.cumsum(segments) - segments
            positions = np.arange(len(rows) * capacity) - np.repeat(starts, segments)
            row_starts = np.insert(np.cumsum(lengths[members]), 0, 0)[np.concatenate([[0], ends])]
            inner = np.cumsum(lengths[members]) - np.repeat(row_starts[:-1], held)
            lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            whole = np.arange(len(rows) + 1) * capacity
            cut = np.concatenate([[0], ends])
            columns = [
                pa.array(np.arange(len(rows)) + first + start), lists(whole, pa.array(np.concatenate(flat).view(np.int32))),
                lists(cut + np.arange(len(rows) + 1), pa.array(np.insert(inner, ends - held, 0).astype(np.int32))),
                lists(whole, pa.array(positions.astype(np.int32))),
                lists(cut, pa.array([self.doc_ids[i] for i in chosen], pa.int64())),
                lists(cut, pa.array([self.pieces[i] for i in chosen], pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(COLUMNS))


def packed_id_matrix(docs: DataFrame, tokenizer: str, capacity: int = 2048, padding: int = 0, end_id: int = 0) -> DataFrame:
    """Rows of exactly ``capacity`` ids.

    Columns: ``sequence_id``, ``input_ids``, ``cumulative_lengths`` (from 0 to the number of ids before
    the padding), ``position_ids`` (from 0 again at each piece and at the padding), and the
    ``doc_ids`` and ``pieces`` that the segments hold.  Joining a document's pieces in order
    gives all its ids.  Null and empty texts have their end token alone.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], np.uint32)
        number, pool = TaskContext.get().partitionId() << 33, Pool(capacity)
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            together = np.cumsum([len(t) for t in texts]) // TEXT_TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(together)) + 1).tolist(), len(texts)]
            for low, high in zip(cuts, cuts[1:]):
                for doc_id, ids in zip(doc_ids[low:high], encoder.encode(texts[low:high])):
                    pool.add(doc_id, np.concatenate([ids, end]))
                if pool.size >= POOL:
                    for out in pool.packed(number, padding):
                        number += len(out)
                        yield out
                    pool = Pool(capacity)
        if pool.size:
            yield from pool.packed(number, padding)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        gather,
        "sequence_id long, input_ids array<int>, cumulative_lengths array<int>, position_ids array<int>, doc_ids array<long>, pieces array<int>",
    )
