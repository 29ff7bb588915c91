"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text at byte offsets.  Where both cut, a group ends: the tokens of one
in a group are linked with all tokens of the other in it.  How many documents hold a pair of
ids linked says how well the two ids match.

Copies are common in a corpus and tokenising is dear, so texts are shuffled whole and each
distinct one is encoded and aligned once.  Its pairs count as often as it has copies, and its
measures are joined back to the documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tessera.llm.shared import stored
from tessera.llm.token_ids import BYTE_CHARACTERS, WORDS_KEPT

BLANK_IN_SPACE = re.compile(r"\s \s")
#: Characters of text aligned at a time; a longer text is aligned alone.
TEXT_TOGETHER = 1_000_000
#: Pairs of tokens written out at a time.
PAIRS_TOGETHER = 4_000_000
#: Pairs of ids whose counts every task holds; those of rarer pairs are joined by a shuffle.
COMMON_PAIRS = 1_000_000


def summed(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of ``times`` for each."""
    order = np.argsort(codes)
    codes, times = codes[order], times[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(times, first) if len(first) else times


class Aligner:
    def __init__(self, byte_level: str, pieces: str):
        # Texts are encoded one by one; more threads would only take other tasks' cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        byte_of = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(byte_of.get(c, ord(c) & 255) for c in token)
        piece = lambda i, p: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
        self.bytes_b = [piece(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([*map(len, s)], np.int64) for s in (self.bytes_a, self.bytes_b))
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        # Every id in decimal digits, followed by each sign that may stand behind it.
        self.digits = pa.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(self.ids)], pa.large_binary())
        # Byte-level tokens go on behind a blank only within white space, these pieces never: so
        # words set apart by single blanks have the ids that they have alone.
        self.by_word = isinstance(self.a.pre_tokenizer, ByteLevel) and not any(re.search(rb"[^ ] ", p) for p in self.bytes_b)
        self.words: dict[str, tuple[list[int], list[int]]] = {}

    def whole(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of a blank and each text by both; none if either spells something else."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = " " + text
            a = self.a.encode(spaced, add_special_tokens=False).ids
            same = b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b]) == spaced.encode()
            out.append((a, b) if same else ([], []))
        return out

    def encoded(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The same; words are remembered from one call to the next."""
        split = [t.split(" ") if self.by_word and not BLANK_IN_SPACE.search(t) else [""] for t in texts]
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = [*set(chain.from_iterable(split)).difference(self.words)]
        self.words.update(zip(new, self.whole(new)))
        out = []
        for text, words in zip(texts, split):
            found = [self.words[w] for w in words]
            if "" in words or ([], []) in found:
                out += self.whole([text])
            else:
                out.append(tuple([*chain.from_iterable([both[side] for both in found])] for side in (0, 1)))
        return out

    def aligned(self, texts: list[str]) -> list[pa.Array]:
        """Per text: tokens of both, groups, links, digest of the groups, linked pairs of ids and links of each."""
        ids = self.encoded(texts)
        a, b = (np.fromiter((i for both in ids for i in both[side]), np.int64) for side in (0, 1))
        n_a, n_b = (np.array([len(both[side]) for both in ids], np.int64) for side in (0, 1))
        # The texts lie behind each other.  Both tokenizers cut where one ends, so no group spans two.
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        last_a, last_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        text = np.repeat(np.arange(len(texts)), n_a)[last_a]
        links = np.bincount(text, np.bincount(group_a) * np.bincount(group_b), len(texts)).astype(np.int64)
        pair_text, pairs, times = self.pairs(a, b, group_a, group_b, text)
        offsets = pa.array(np.searchsorted(pair_text, np.arange(len(texts) + 1)), pa.int32())
        return [
            pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text, minlength=len(texts))), pa.array(links),
            pa.array(self.digests(a, b, last_a, last_b, group_a, group_b, n_a + n_b), pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times)),
        ]

    def pairs(self, a, b, group_a, group_b, text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair and number of links, for each pair of ids that a text holds linked."""
        # Equal tokens of a group have equal links, so a long run of one costs no more than one.
        a, times_a = summed(group_a * self.ids + a, np.ones(len(a), np.int64))
        b, times_b = summed(group_b * self.ids + b, np.ones(len(b), np.int64))
        group, a = np.divmod(a, self.ids)
        first_b = np.searchsorted(b, np.arange(len(text) + 1) * self.ids)
        partners = np.diff(first_b)[group]
        through = np.cumsum(partners)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        start = 0
        while start < len(a):
            done = through[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(through, done + PAIRS_TOGETHER, "right")))
            of_a = np.repeat(np.arange(start, end), partners[start:end])
            of_b = first_b[group[of_a]] + np.arange(len(of_a)) - (through - partners)[of_a] + done
            code = (text[group[of_a]] * self.ids + a[of_a]) * self.ids + b[of_b] % self.ids
            found.append(summed(code, times_a[of_a] * times_b[of_b]))
            start = end
        code, times = found[1] if len(found) == 2 else summed(*map(np.concatenate, zip(*found)))
        return code // self.ids**2, code % self.ids**2, times

    def digests(self, a, b, last_a, last_b, group_a, group_b, tokens) -> list[str]:
        """SHA-256 of each text's groups, spelled as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        out = np.empty(len(a) + len(b), np.int64)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        out[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + last_a * self.ids
        out[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + last_b * 2 * self.ids
        spelled = self.digits.take(pa.array(out))
        # The values lie behind each other in the last buffer.
        _, offsets, values = spelled.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *tokens])].tolist() if len(out) else [0] * (len(tokens) + 1)
        return [sha256(values[x : y - 1]).hexdigest() if x < y else "" for x, y in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def alignments(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align each row's ``text``; ``key`` and ``copies`` are passed on."""
    measures = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        for batch in batches:
            text = batch["text"].to_pylist()
            together = np.cumsum([len(t) for t in text]) // TEXT_TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(together)) + 1).tolist(), len(text)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end:
                    own = [batch[c].slice(start, end - start) for c in ("key", "copies")]
                    yield pa.RecordBatch.from_arrays([*own, *both.aligned(text[start:end])], ["key", "copies", *measures])

    return texts.mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    )


def pair_counts(aligned: DataFrame, ids: int) -> DataFrame:
    """``n``, the documents that hold each ``pair`` linked, and ``best``: whether no other pair of the first id has more."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    # An id has no more partners than the other vocabulary has ids.
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / ids)))
    return counts.select("pair", "n", (F.col("n") == most).cast("int").alias("best"))


def token_links(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document.

    ``byte_level`` is the path of a byte-level ``tokenizers`` file (A), ``pieces`` that of a SentencePiece
    model (B).  Both encode a blank and the whole text; the strings of special tokens are plain text.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair
    of ids is in as many documents as any pair of that A id), ``count_sum`` (documents with the
    link's pair, summed over links) and ``groups_sha256``.  Null and empty texts, and texts that a
    tokenizer does not spell back exactly, have no tokens: zeros and an empty string.  Repeated rows each
    count as a document.
    """
    key = F.unhex(F.sha2("text", 256))
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = stored(alignments(texts.select(key.alias("key"), "copies", "text"), byte_level, pieces), "aligned")
    counts = stored(pair_counts(aligned, aligner(byte_level, pieces).ids), "pairs")

    links = aligned.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("key", F.col("l.pairs").alias("pair"), "l.times")
    total, rare = counts.count(), 0
    if total > COMMON_PAIRS:
        rare = counts.agg(F.percentile_approx("n", 1 - COMMON_PAIRS / total)).first()[0]
    common = F.broadcast(counts.where(F.col("n") > rare))
    known = links.join(common, "pair")
    if rare:
        known = known.unionByName(links.join(common, "pair", "left_anti").join(counts.where(F.col("n") <= rare), "pair"))
    sums = known.groupBy("key").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    measured = aligned.drop("pairs", "times", "copies").join(sums, "key", "left")
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key")).join(measured, "key", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select(
        "doc_id", *map(number, ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
