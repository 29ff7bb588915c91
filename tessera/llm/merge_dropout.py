"""Encode texts with a SentencePiece BPE model under seeded merge-dropout, and decode them.

The agenda holds the possible merges of neighbouring pieces, best score first.  Each one
that comes up is skipped with the given probability.  Every occurrence of a word draws its
own skips, from a hash of seed, document, place in the text and number of the merge.  The
hash makes them reproducible: they do not depend on partitions or retries.  All
segmentations decode to the text that went in.

Texts fall apart into units, roughly words, that no merge crosses.  The agendas of all
units of many texts are worked off together, one merge of each unit at a time, as numpy
operations on piece numbers.  Only long units have an agenda of their own.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.bbit_minhash import mixed

#: The model's sign for a blank.
BLANK = "▁"
#: Odd factors that set places and merges apart in the hash.
PLACE, MERGE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Most characters of units whose agendas are worked off together, by size of their table.
WIDTHS = (5, 8, 12, 20, 40)
#: Bytes of text that a worker encodes at a time; a longer text is encoded alone.
BYTES_TOGETHER = 1_000_000
#: Units worked off together, which bounds the memory that a very long text takes.
UNITS_TOGETHER = 50_000
#: Cost of a pair that cannot be merged.
NEVER = np.int32(2**31 - 1)


class DropoutEncoder:
    def __init__(self, model: str, dropout: float, seed: int):
        sp = SentencePieceProcessor(model_file=model)
        self.limit, self.seed = np.uint64(round(dropout * 2**53)), np.uint64(xxhash.xxh3_64_intdigest(str(seed)))
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(size)]
        pieces = [sp.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if sp.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not sp.is_byte(i)}
        self.spelled = [
            bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if special[i] else p.replace(BLANK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        # No piece has a line break, or a blank after another character: texts fall apart there.
        self.apart = not any("\n" in p or re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids)

        # Numbers from ``size`` on stand for characters that are no pieces; the last one never merges.
        symbols = dict(self.ids)
        for p in self.ids:
            for c in p:
                symbols.setdefault(c, size + len(symbols))
        self.other = max(size, *symbols.values()) + 1
        self.symbol_of = np.full(0x110000, self.other, np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol_of[ord(s)] = i
        self.symbol_of[ord(" ")], self.symbol_of[ord(BLANK)] = symbols[BLANK], self.other
        self.is_piece = np.zeros(self.other + 1, bool)
        self.is_piece[list(self.ids.values())] = True
        # Equal scores have equal costs, so that the leftmost merge comes first.
        self.cost = np.full(size + 1, NEVER)
        numbers = list(self.ids.values())
        self.cost[numbers] = np.unique([-sp.get_score(i) for i in numbers], return_inverse=True)[1]
        self.none = size
        pairs = sorted(
            (symbols[p[:i]] * (self.other + 1) + symbols[p[i:]], number)
            for p, number in self.ids.items() for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols
        )
        self.pairs = np.array([k for k, _ in pairs] + [2**62])
        self.merged = np.array([number for _, number in pairs] + [self.none], np.int32)

    def _both(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or ``none``."""
        key = left.astype(np.int64) * (self.other + 1) + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], self.none)

    def _skipped(self, units: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Whether the merge with this number is skipped, by the hash of its unit."""
        return mixed(units + merges.astype(np.uint64) * MERGE) >> np.uint64(11) < self.limit

    def _merge_together(self, symbols: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Work off the agendas of units of similar length, one per row of ``symbols``.

        The first and last column hold ``other``.  A piece stands in the column of its first
        character; the columns of its further ones become -1.
        """
        rows, width = symbols.shape
        both = np.full((rows, width), self.none, np.int32)
        both[:, :-1] = self._both(symbols[:, :-1], symbols[:, 1:])
        costs = self.cost[both]
        # The tables once more as flat views, to reach one column of each row.
        table, costs, both, s = costs, costs.reshape(-1), both.reshape(-1), symbols.reshape(-1)
        after, before = np.arange(1, s.size + 1, dtype=np.int32), np.arange(-1, s.size - 1, dtype=np.int32)
        live, merges = np.arange(rows), 0
        while len(live):
            left = live * width + table[live].argmin(1)
            possible = costs[left] < NEVER
            live, left = live[possible], left[possible]
            if self.limit:
                skipped = self._skipped(units[live], np.array([merges]))
                costs[left[skipped]] = NEVER
                left = left[~skipped]
            merges += 1
            right = after[left]
            following, previous = after[right], before[left]
            s[left], s[right], costs[right] = both[left], -1, NEVER
            after[left], before[following] = following, left
            for a, b in ((left, following), (previous, left)):
                both[a] = made = self._both(s[a], s[b])
                costs[a] = self.cost[made]
        return symbols

    def _merge_alone(self, s: list[int], unit: np.ndarray) -> list[int]:
        """The same for one long unit, with its agenda as a heap."""
        end = len(s)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        skipped = self._skipped(unit, np.arange(3 * end)).tolist()  # each merge starts two more at most
        made = self._both(np.array(s[:-1]), np.array(s[1:]))
        agenda = [(c, i, b, s[i], s[i + 1]) for i, (c, b) in enumerate(zip(self.cost[made].tolist(), made.tolist())) if b != self.none]
        heapq.heapify(agenda)
        merges = 0
        while agenda:
            _, left, both, *pair = heapq.heappop(agenda)
            right = after[left]
            if right == end or [s[left], s[right]] != pair:
                continue  # one of the two has been merged otherwise
            merges += 1
            if skipped[merges - 1]:
                continue
            s[left], s[right] = both, -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
            for a, b in ((left, following), (before[left], left)):
                if a >= 0 and b < end:
                    at = int(np.searchsorted(self.pairs, key := s[a] * (self.other + 1) + s[b]))
                    if self.pairs[at] == key:
                        made = int(self.merged[at])
                        heapq.heappush(agenda, (int(self.cost[made]), a, made, s[a], s[b]))
        return s

    def encode_all(self, texts: Sequence[str], keys: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts behind each other, and where each text's ids end, with a 0 before.

        ``keys`` stand for the documents in the draws.
        """
        joined = "".join([" " + t if t else "" for t in texts])
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([0] + [len(t) + 1 if t else 0 for t in texts])
        if not len(chars):
            return np.empty(0, np.int32), ends
        # A unit starts with a text, a line break, what follows one, and the first of some blanks.
        # The blank's sign in a text is a unit of its own, which is spelled in bytes.
        blank, single = chars == ord(" "), chars == ord(BLANK)
        if self.apart:
            single |= chars == ord("\n")
        starts = single.copy()
        starts[1:] |= single[:-1]
        if self.apart:
            starts[1:] |= blank[1:] & ~blank[:-1]
        starts[ends[:-1][np.diff(ends) > 0]] = True
        first = np.flatnonzero(starts)
        lengths = np.diff(first, append=len(chars))
        text = np.searchsorted(ends, first, "right") - 1
        documents = np.array(keys, np.int64).view(np.uint64) ^ self.seed
        units = mixed((first - ends[text]).astype(np.uint64) * PLACE + documents[text])

        symbols = self.symbol_of[chars]
        for shorter, width in pairwise((1, *WIDTHS)):
            chosen, columns = np.flatnonzero((lengths > shorter) & (lengths <= width)), np.arange(width)
            for at in range(0, len(chosen), UNITS_TOGETHER):
                some = chosen[at : at + UNITS_TOGETHER]
                inside = columns < lengths[some, None]
                places = (first[some, None] + columns)[inside]
                table = np.full((len(some), width + 2), self.other, np.int32)
                table[:, 1:-1][inside] = symbols[places]
                symbols[places] = self._merge_together(table, units[some])[:, 1:-1][inside]
        for i in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            place = slice(first[i], first[i] + lengths[i])
            symbols[place] = self._merge_alone(symbols[place].tolist(), units[i : i + 1])

        counts = (symbols >= 0).astype(np.int64)
        spelled = np.flatnonzero((symbols >= 0) & ~self.is_piece[symbols])
        in_bytes = [[self.bytes[b] for b in chr(c).encode("utf-8", "surrogatepass")] for c in chars[spelled].tolist()]
        counts[spelled] = [len(b) for b in in_bytes]
        ids = np.repeat(symbols, counts)
        ids[~self.is_piece[ids]] = [i for b in in_bytes for i in b]
        return ids, np.cumsum(np.append(0, counts))[ends]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Ids of ``text``.  ``key`` stands for the document in the draws."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=2)
def dropout_encoder(model: str, dropout: float, seed: int) -> DropoutEncoder:
    return DropoutEncoder(model, dropout, seed)


def encode_with_dropout(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``lossless`` (whether the ids decode to the text) per row.

    A null text has null ids; an empty one has none.  ``dropout`` 0 gives the model's own
    segmentation.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model, dropout, seed)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
            groups = np.cumsum(sizes, dtype=np.int64) // BYTES_TOGETHER
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]):
                part = batch.slice(first, last - first)
                texts = [t or "" for t in part["text"].to_pylist()]
                ids, ends = encoder.encode_all(texts, part["key"].to_pylist())
                same = [encoder.decode(ids[a:b]) == t for t, (a, b) in zip(texts, pairwise(ends.tolist()))]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids), mask=part["text"].is_null())
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(same, pa.bool_())], ["doc_id", "ids", "lossless"])

    key = F.xxhash64("doc_id", "text").alias("key")
    coded = docs.select(F.col("doc_id").cast("long"), "text", key).mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")
    return coded.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_ids"), "lossless")


def decode_ids(coded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = dropout_encoder(model, 0.0, 0)
        for batch in batches:
            text = [None if i is None else encoder.decode(i) for i in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": text}).astype({"doc_id": "Int64"})

    return coded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")
