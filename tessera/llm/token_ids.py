"""Token ids of whole texts, as pieces no longer than a sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words and parts of words whose ids a worker remembers; a full memory is emptied.
WORDS_KEPT, PARTS_KEPT = 400_000, 1_000_000
#: Characters of text that a worker encodes at a time; a longer text is encoded alone.
TEXT_TOGETHER = 4_000_000


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Byte-level models spell bytes without a printable Latin-1 character as 256 and up.
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class Remembered(dict):
    """Results of ``find`` by key, computed when first asked for."""

    def __init__(self, find: Callable[[str], bytes], most: int = WORDS_KEPT):
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key: str) -> bytes:
        value = self.find(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) < 40:
            self[key] = value
        return value


class WordEncoder:
    """Ids of a text by a ``tokenizers`` file that drops white space.

    Such a tokenizer never joins characters across a blank, so the ids of a text are
    those of its words in order, and each distinct word is encoded once.  A word
    passes through the tokenizer's own normaliser, splitter and model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words = Remembered(self._word)
        self.parts = Remembered(self._part, PARTS_KEPT)

    def _part(self, part: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def _word(self, word: str) -> bytes:
        t = self.tokenizer
        if "<|" in word:  # may hold the text of a special token
            return array("I", t.encode(word, add_special_tokens=False).ids).tobytes()
        letters = word.rstrip(".,")
        low = letters.lower()
        # Letters alone, perhaps with a full stop, need no splitter: they are one part.
        if letters.isalpha() and low.isalpha() and "Σ" not in letters and is_normalized("NFC", letters):
            if not low.isascii():
                low = low.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            return self.parts[low] + (self.parts[word[len(letters) :]] if len(letters) < len(word) else b"")
        normal = t.normalizer.normalize_str(word)
        return b"".join([self.parts[p] for p, _ in t.pre_tokenizer.pre_tokenize_str(normal)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Repeated words are looked up once for all texts."""
        spaced = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
        words = pc.split_pattern(spaced, " ")
        distinct = words.values.dictionary_encode()
        ids = [self.words[w] for w in distinct.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        by_word = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<u4"))
        found = by_word.take(distinct.indices)
        ends = found.offsets.to_numpy()[words.offsets.to_numpy()]
        flat = found.values.to_numpy()
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pieces_of(tokenizer: str, capacity: int, end_id: int = 0) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What cuts batches of ``doc_id`` and ``text`` into the rows of ``token_pieces``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            texts = batch["text"].fillna("")
            # As many texts at a time as have about TEXT_TOGETHER characters.
            for _, part in batch.groupby(texts.str.len().cumsum() // TEXT_TOGETHER):
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode(texts[part.index].tolist())):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                    for piece, at in enumerate(range(0, len(ids), capacity)):
                        held = ids[at : at + capacity]
                        rows.append((doc_id, piece, at, len(held), held.tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    A document's ids are those of its whole text followed by ``end_id``; a null or
    empty text has ``end_id`` alone.  Only longer documents are cut, and joining a
    document's pieces gives its ids back.  Returns ``doc_id``, ``piece`` (from 0),
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        pieces_of(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length long, ids binary"
    )
