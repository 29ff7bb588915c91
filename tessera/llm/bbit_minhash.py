"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles.  Steps:

1. Each set gets 128 minima under different hash functions.  Bands of four minima
   are its bucket keys; of every minimum only two low bits stay, packed as a
   signature of 256 bits.
2. Within a bucket, similarity is estimated from the signatures by counting equal bit
   pairs, corrected for those that are equal by chance.  Pairs within reach of the
   threshold join their documents into families.
3. Within a family, links are confirmed on the full shingle sets.  Linked documents
   form a component.

Buckets and families are compared in blocks inside tasks, which return a spanning
forest rather than all pairs.  A pair at the threshold shares no bucket, or is
estimated too low, with a probability below one in a million.  Documents with equal
sets are one entry throughout, so thousands of copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import block_pairs, components, sorted_groups, spanning_edges, stored

MINIMA, ROWS, LOW_BITS = 128, 4, 2
#: Standard errors by which an estimate may fall short of the threshold.
MARGIN = 5.0
#: Bucket members and shingles that one block may hold.
BUCKET_BLOCK, FAMILY_BLOCK = 2_000, 2_000_000
#: Shingles that a family member counts for at least: a block's members are compared in a
#: square matrix, so their number is bounded as well.
LEAST_WEIGHT = 1_000
#: Members that are compared with all others at a time.
STRIP = 256

_rng = np.random.default_rng(20_201)
_FACTORS = _rng.integers(1, 2**63, MINIMA, dtype=np.uint64) | np.uint64(1)
_MIX = [np.uint64(int(x) | 1) for x in _rng.integers(2**61, 2**63, 16, dtype=np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``size``-word shingles.

    Words are runs of characters other than ASCII white space, A-Z in lower case.  A
    text with fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total + h[i : len(h) - width + 1 + i] * _MIX[i % len(_MIX)])
    return np.unique(total)


def minima(shingles: np.ndarray) -> np.ndarray:
    out = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        for i, factor in enumerate(_FACTORS):
            out[i] = min(out[i], (part * factor).min())
    return mixed(out)


def packed_low_bits(least: np.ndarray) -> bytes:
    """One bit plane after the other."""
    planes = [(least >> np.uint64(b)) & np.uint64(1) for b in range(LOW_BITS)]
    return b"".join(np.packbits(p.astype(np.uint8)).tobytes() for p in planes)


def row_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of signatures along the last axis, which holds 64-bit words.

    Unequal minima agree in their low bits with probability 2^-b, which the estimate
    takes out.
    """
    plane = MINIMA // 64
    differ = 0
    for word in range(plane):
        x = a[..., word] ^ b[..., word]
        for bit in range(1, LOW_BITS):
            x |= a[..., bit * plane + word] ^ b[..., bit * plane + word]
        differ = differ + np.bitwise_count(x).astype(np.float32)
    chance = 0.5**LOW_BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def estimate_cutoff(threshold: float) -> float:
    chance = 0.5**LOW_BITS
    agree = chance + (1 - chance) * threshold
    return threshold - MARGIN * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections, from a product of membership matrices."""
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]])
    values, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[column] > 1  # a shingle of one set is in no intersection
    number = np.cumsum(count > 1) - 1
    column, member = number[column[shared]], member[shared]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    # Sums of ones stay exact: a block has far fewer shingles than 2^24.
    out, product = np.zeros((2, len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, 8_000_000 // len(sets)))
    for low in range(0, columns, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[member[a:b], column[a:b] - low] = 1
        out += np.matmul(held, held.T, out=product)
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def in_strips(members: int, compare: Callable[[slice], np.ndarray]) -> np.ndarray:
    """The square matrix of ``compare``'s verdicts, of which only a strip is computed at a time."""
    return np.concatenate([compare(slice(i, i + STRIP)) for i in range(0, members, STRIP)])


def likely_pairs(cutoff: float):
    """Of pairs given with both signatures, those estimated to reach ``cutoff``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch[c]), np.uint64).reshape(len(batch), -1) for c in ("left", "right"))
                yield batch.loc[row_similarity(x, y) >= cutoff, ["a", "b"]]

    return compare


def likely_edges(cutoff: float):
    """A spanning forest of the pairs in each bucket that are estimated to reach ``cutoff``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right, held = [], [], 0
        for g in sorted_groups(batches, ["bucket", "low", "high"]):
            if len(g["rep"]) < 2:
                continue
            signatures = np.frombuffer(b"".join(g["signature"]), np.uint64).reshape(len(g["rep"]), -1)
            near = in_strips(len(signatures), lambda rows: row_similarity(signatures[rows, None], signatures[None]) >= cutoff)
            a, b = spanning_edges(near)
            left.append(g["rep"][a])
            right.append(g["rep"][b])
            held += len(a)
            if held > 10_000:
                yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})
                left, right, held = [], [], 0
        if held:
            yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})

    return compare


def confirmed_edges(shingle_words: int, percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in sorted_groups(batches, ["family", "low", "high"]):
            if len(g["rep"]) < 2:
                continue
            sets = [shingle_set(t, shingle_words) for t in g["text"]]
            size = np.array([len(s) for s in sets])
            both = intersections(sets)
            exact = lambda rows: both[rows].astype(np.int64)
            a, b = spanning_edges(
                in_strips(len(sets), lambda rows: (100 + percent) * exact(rows) >= percent * (size[rows, None] + size[None, :]))
            )
            if len(a):
                yield pd.DataFrame({"a": g["rep"][a], "b": g["rep"][b]})

    return compare


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, a fingerprint of the set, bucket keys and packed signature per row."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                s = shingle_set(text, shingle_words)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                least = minima(s)
                bands = least.reshape(-1, ROWS) * np.array(_MIX[:ROWS])
                keys = mixed(bands.sum(axis=1) + np.arange(len(bands), dtype=np.uint64) * _MIX[ROWS])
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), keys.view(np.int64), packed_low_bits(least)))
            yield pd.concat(
                [batch, pd.DataFrame(rows, columns=["n_shingles", "fingerprint", "buckets", "signature"], index=batch.index)], axis=1
            )

    # Rows are told apart by id and text, as an id may come with two texts.
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInPandas(
        sketch, "doc_id long, text_hash long, n_shingles long, fingerprint binary, buckets array<long>, signature binary"
    )


def family_blocks(families: DataFrame) -> DataFrame:
    """Block pairs of the families, each within reach of one task's memory."""
    return block_pairs(families, "family", "rep", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)), FAMILY_BLOCK)


def judged_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with two columns more: ``text_hash``, and ``component``, which is
    the same for linked rows only, even where an id comes with two texts.
    """
    sketched = stored(signatures(docs, shingle_words), "signatures")
    reps = (
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy("fingerprint")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"),
             F.first("buckets").alias("buckets"), F.first("signature").alias("signature"))
        .select("fingerprint", "first.*", "n_shingles", "buckets", "signature")
    )
    # One id may stand for two sets where it comes with two texts: number the sets.
    reps = stored(reps.withColumn("rep", F.xxhash64("fingerprint")), "sets")

    buckets = reps.select("rep", F.explode("buckets").alias("bucket"))
    shared = stored(
        buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("rep").alias("a"), F.max("rep").alias("b")).where("n > 1"), "buckets"
    )
    cutoff = estimate_cutoff(percent / 100)
    known = reps.select(F.col("rep").alias("_rep"), "signature")
    # Most buckets hold two sets, and near copies meet in many: such a pair is compared once.
    pairs = shared.where("n = 2").select("a", "b").distinct()
    pairs = pairs.join(known, F.col("a") == F.col("_rep")).select("a", "b", F.col("signature").alias("left"))
    pairs = pairs.join(known, F.col("b") == F.col("_rep")).select("a", "b", "left", F.col("signature").alias("right"))
    likely = pairs.mapInPandas(likely_pairs(cutoff), "a long, b long")

    larger = shared.where("n > 2").select(F.col("bucket").alias("_bucket"))
    members = buckets.join(larger, F.col("bucket") == F.col("_bucket")).select("bucket", "rep")
    members = block_pairs(members, "bucket", "rep", F.lit(1), BUCKET_BLOCK)
    members = members.join(known, F.col("rep") == F.col("_rep"))
    members = members.select("bucket", "low", "high", "rep", "signature").repartition("bucket", "low", "high")
    likely = likely.union(
        members.sortWithinPartitions("bucket", "low", "high").mapInPandas(likely_edges(cutoff), "a long, b long")
    )
    families = components(likely).select(F.col("id").alias("rep"), F.col("component").alias("family"))

    families = families.join(reps.select("rep", "doc_id", "text_hash", "n_shingles"), "rep")
    families = stored(family_blocks(families), "families")
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    same = (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # The families grow with the corpus, so the texts are shuffled to them at every size, once.
    texts = texts.join(families.select("doc_id", "text_hash").distinct().hint("merge"), same, "left_semi")
    full = families.join(texts.dropDuplicates(["_id", "_hash"]), same)
    full = full.select("family", "low", "high", "rep", "text").repartition("family", "low", "high")
    links = full.sortWithinPartitions("family", "low", "high").mapInPandas(
        confirmed_edges(shingle_words, percent), "a long, b long"
    )
    found = components(links).select(F.col("id").alias("rep"), "component")

    # The smallest document of each component, then of each set, then of each row.
    named = reps.join(found, "rep", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "rep").alias("component")
    )
    smallest = named.groupBy(F.col("component").alias("_c")).agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, F.col("component") == F.col("_c")).select(
        F.col("fingerprint").alias("_fingerprint"), "component", "component_id"
    )
    known = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    out = sketched.join(named, F.col("fingerprint") == F.col("_fingerprint"), "left")
    return out.select("doc_id", "text_hash", "n_shingles", "component", known.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )

def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable by links, itself included) and ``kept`` (whether it is that
    document).  Null, empty and blank texts have no shingles and no links.  A row
    without an id links with nothing; it has no component and is kept.
    """
    return judged_rows(docs, shingle_words, percent).drop("text_hash", "component")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents of which none with a smaller id is a near copy; repeated rows once.

    Where an id comes with two texts, each is judged by itself; of near copies with the same
    id, one stays.
    """
    judged = stored(judged_rows(docs, shingle_words, percent).select("doc_id", "text_hash", "component", "kept"), "judged")
    known = judged.where("kept and doc_id is not null")
    repeated = known.groupBy(F.col("doc_id").alias("_id"), F.coalesce("component", "text_hash").alias("_component")).agg(
        F.count("*").alias("n"), F.min("text_hash").alias("_first")
    )
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated")
    same = (F.col("doc_id") == F.col("_id")) & (F.coalesce("component", "text_hash") == F.col("_component"))
    others = known.join(repeated, same).where("text_hash != _first").select("doc_id", "text_hash")
    # One verdict for each id and text that does not simply stay: it goes, or one of its rows stays.
    verdict = lambda rows, once: rows.select(rows[0].alias("_id"), rows[1].alias("_hash"), F.lit(once).alias("_once"))
    verdicts = verdict(judged.where("not kept").select("doc_id", "text_hash").union(others), False).distinct()
    verdicts = verdicts.union(verdict(repeated.select("_id", "_first"), True)).hint("merge")
    same = (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # Packed, the caller's columns can have any names.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    if repeated.isEmpty():
        return rows.join(verdicts, same, "left_anti").select("row.*")
    rows = rows.join(verdicts, same, "left")
    once = rows.where("_once").dropDuplicates(["doc_id", "text_hash"])
    return rows.where("_once is null").select("row.*").union(once.select("row.*"))
