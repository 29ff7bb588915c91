"""Language identification by a convolutional network over bytes.

Texts are cut into windows of 256 UTF-8 bytes.  Filters of several widths slide over a
window, each filter's highest response is kept, and a softmax layer turns the responses
into language scores; a text's score averages its windows.  The input is one-hot, so a
filter is a table of one weight per offset and byte, and a convolution is a sum of table
rows.  The network is trained with numpy on labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Windows that pass through the network at a time.
TOGETHER = 256
UNKNOWN = "und"


@dataclass
class ByteCnn:
    """``tables[w][offset, byte, filter]``, a bias per filter, and the output layer."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Per width: window x position x filter."""
        out = []
        for table in self.tables:
            width = len(table)
            last = windows.shape[1] - width + 1
            total = table[0].take(windows[:, :last], axis=0)
            for j in range(1, width):
                total += table[j].take(windows[:, j : last + j], axis=0)
            out.append(total)
        return out

    def logits(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(windows), TOGETHER):
            pooled = np.concatenate([r.max(axis=1) for r in self.responses(windows[at : at + TOGETHER])], axis=1)
            out.append(np.maximum(pooled + self.bias, 0) @ self.output + self.output_bias)
        return np.concatenate(out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros, and each one's text."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    number = np.array([-(-len(b) // WINDOW) for b in raw])
    flat = b"".join([b.ljust(n * WINDOW, b"\0") for b, n in zip(raw, number.tolist())])
    return np.frombuffer(flat, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), number)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.02, seed: int = 5) -> ByteCnn:
    """Fit the network with Adam; half of the windows are cut short, as short texts are."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, text = windows_of(texts)
    windows = windows.copy()
    goal = np.searchsorted(languages, np.array(labels))[text]
    for i in np.flatnonzero(rng.random(len(windows)) < 0.5):
        windows[i, rng.integers(12, WINDOW) :] = 0
    model = ByteCnn(
        languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    weights = [*model.tables, model.bias, model.output, model.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 128):
            batch = order[at : at + 128]
            x, n = windows[batch], len(batch)
            found = model.responses(x)
            place = [r.argmax(axis=1) for r in found]
            pooled = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(found, place)], axis=1)
            hidden = np.maximum(pooled + model.bias, 0)
            error = softmax(hidden @ model.output + model.output_bias)
            error[np.arange(n), goal[batch]] -= 1
            error /= n
            back = (error @ model.output.T) * (hidden > 0)
            grads = []
            for k, (table, p) in enumerate(zip(model.tables, place)):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                grad = np.empty_like(table)
                for j in range(len(table)):  # only the pooled position of a filter learns
                    cell = np.take_along_axis(x, p + j, 1).astype(np.int64) * FILTERS + np.arange(FILTERS)
                    grad[j] = np.bincount(cell.ravel(), part.ravel(), 256 * FILTERS).reshape(256, FILTERS)
                grads.append(grad)
            grads += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_language_model(docs: DataFrame, per_language: int = 800) -> ByteCnn | None:
    """Train on one window of up to ``per_language`` documents of each language.

    Documents that are held out, or lack a text, a label or an id, are not used.  The
    sample is chosen by hash, and is the same for the same rows.  None without any.
    """
    labelled = docs.where("lang is not null and doc_id is not null and text rlike '\\\\p{L}'").where(~held_out())
    # Hashes are spread evenly, so the smallest of a language lie below a limit that follows
    # from its number of rows; a frequent language is not gathered whole to rank them.
    order = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 30))
    number = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_number"))
    labelled = labelled.join(F.broadcast(number), F.col("lang") == F.col("_lang"))  # a row per language
    labelled = labelled.where(order * F.col("_number") <= F.lit(2.0 * per_language * (1 << 30)))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    windows = labelled.select("lang", order.alias("_order"), F.col("text").substr(start, F.lit(WINDOW)).alias("_window"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "_window"))
    sample = windows.withColumn("_rank", rank).where(F.col("_rank") <= per_language).orderBy("lang", "_rank").toPandas()
    return train(sample["_window"].tolist(), sample["lang"].tolist()) if len(sample) else None


def predicted_language(text: Column, model: ByteCnn | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` of a whole text.

    Null texts, texts without a letter, and all texts where no language was learned,
    give ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = np.full(len(batch), UNKNOWN, object)
            scores = np.zeros(len(batch))
            some = [i for i, t in enumerate(batch) if model and t and any(map(str.isalpha, t))]
            texts = batch.to_numpy()[some].tolist()
            ends = np.cumsum([len(t) for t in texts]) // 2_000_000
            for part in np.unique(ends):
                chosen = np.flatnonzero(ends == part)
                windows, owner = windows_of([texts[i] for i in chosen])
                logits = model.logits(windows)
                mean = np.stack([np.bincount(owner, logits[:, k]) for k in range(logits.shape[1])], axis=1)
                odds = softmax(mean / np.bincount(owner)[:, None])
                rows = np.array(some)[chosen]
                names[rows] = np.array(model.languages, object)[odds.argmax(axis=1)]
                scores[rows] = np.minimum(odds.max(axis=1), 1.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def identify_languages(docs: DataFrame, per_language: int = 800) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document."""
    model = fit_language_model(docs, per_language)
    return docs.select("doc_id", held_out().alias("held_out"), predicted_language(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )


def in_known_language(docs: DataFrame, per_language: int = 800) -> DataFrame:
    """The documents for which a language can be named: those with a letter in their text."""
    model = fit_language_model(docs, per_language)
    judged = docs.select(F.struct("*").alias("row"), predicted_language(F.col("text"), model).alias("language"))
    return judged.where(F.col("language.lang_pred") != UNKNOWN).select("row.*")
