"""Shards, manifest and token links against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import histogram_shards, merkle_manifest, token_links
from tessera.llm.histogram_shards import equal_shards, write_shards
from tessera.llm.merkle_manifest import manifest
from tessera.llm.token_ids import BYTE_CHARACTERS, default_tokenizer

DOCS = "doc_id long, text string, lang string, slot string"


def sentence(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(f"{r.choice(['River', 'mill', 'snow', 'Wheel'])}{r.randint(0, 99)}" for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """A third are copies of one text; null, empty and long texts, a repeated row, a column named like a result."""
    rows = [(i, "the same text over and over", "en") for i in range(400)]
    rows += [(i, sentence(i, 5 + i % 40), ["en", "de", None][i % 3]) for i in range(400, 1200)]
    rows += [(1200, None, "fr"), (1201, "", "fr"), (1202, sentence(1, 1500), "en"), (1203, "Twice", "de"), (1203, "Twice", "de"), (None, "No id", "en")]
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS).repartition(7)


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def test_shards_are_equal_and_whole(documents):
    out = equal_shards(documents, 8)
    assert out.columns == ["doc_id", "text", "lang", "shard", "slot"]
    rows = out.collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in rows) == Counter((r.doc_id, r.text, r.lang) for r in documents.collect())
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in held.values())
    sizes = [sum(size(r.text) for r in own) for own in held.values()]
    assert len(sizes) == 8
    # The long text stands at one border at most; elsewhere a short one makes the difference.
    mean, long = sum(sizes) / 8, size(sentence(1, 1500))
    assert sum(abs(s - mean) > 400 for s in sizes) <= 2 and max(abs(s - mean) for s in sizes) < long


def test_texts_share_a_shard_unless_copies_are_too_many(documents):
    shards = defaultdict(set)
    for r in equal_shards(documents, 3, tolerance=0.05).collect():
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 1


def test_shards_of_an_empty_table_and_on_disk(spark, documents, tmp_path):
    assert equal_shards(documents.limit(0)).count() == 0
    write_shards(equal_shards(documents, 4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == documents.count() and back.select("shard").distinct().count() == 4


def test_probes_start_with_cells_that_one_task_can_sort():
    for total in (0, 10**9, 10**13, 10**14, 10**16):
        first, *_, last = histogram_shards.probe_lengths(total)
        assert total / 16**first < histogram_shards.TASK_BYTES and last == histogram_shards.KEY_DIGITS


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def leaf(doc_id, lang, text) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))


def test_manifest_and_proofs(documents):
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = Counter(tuple(r) for r in manifest(documents, ["doc_id", "lang", "text"], "lang", {"text": changed}).collect())
    rows = defaultdict(list)
    for r in documents.collect():
        rows[r.lang].append((r.doc_id, r.lang, r.text))
    names = sorted(rows, key=lambda k: (k is not None, k or ""))
    for own in rows.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
    trees = {k: levels([leaf(*r) for r in rows[k]]) for k in names}
    top = levels([trees[k][-1][0] for k in names])
    wanted = Counter()
    for n, k in enumerate(names):
        for i, (doc_id, lang, text) in enumerate(rows[k]):
            now = text.lower() if text and doc_id is not None and doc_id % 5 == 0 else text
            node, siblings = leaf(doc_id, lang, now), []
            for tree, at in ((trees[k], i), (top, n)):
                for nodes in tree[:-1]:
                    left, right = nodes[at - at % 8 : at], nodes[at + 1 : at - at % 8 + 8]
                    siblings += left + right
                    node, at = digest(*left, node, *right), at // 8
            wanted[doc_id, leaf(doc_id, lang, text), trees[k][-1][0], top[-1][0], digest(*siblings), node, node == top[-1][0]] += 1
    assert found == wanted


def test_trees_of_many_groups(spark):
    """More leaves than two levels of groups hold; every proof leads to the root."""
    docs = spark.range(merkle_manifest.GROUP * 9 + 1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    out = manifest(docs, ["doc_id"], "lang")
    nodes = levels([sha256(f"{len(str(i))}:{i}".encode()).hexdigest() for i in range(docs.count())])
    assert out.select("root", "verified").distinct().collect() == [(nodes[-1][0], True)]


def test_manifest_of_an_empty_table(documents):
    assert manifest(documents.limit(0), ["doc_id"], "lang").count() == 0


def brute_links(rows, byte_level: str, pieces: str):
    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    byte_of = {chr(c): x for x, c in BYTE_CHARACTERS.items()}
    spelled_a = lambda i: bytes(byte_of.get(c, ord(c) & 255) for c in a.id_to_token(i))
    spelled_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        sides = [(i, spelled_a(i)) for i in a.encode(f" {text}").ids], [(i, spelled_b(i)) for i in b.encode(text or "")]
        if not text or any(b"".join(s for _, s in side) != f" {text}".encode() for side in sides):
            return []
        ends = [list(accumulate(len(s) for _, s in side)) for side in sides]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        return [[[i for (i, _), e in zip(side, end) if x < e <= y] for side, end in zip(sides, ends)] for x, y in zip(cuts, cuts[1:])]

    found = [(doc_id, groups(text)) for doc_id, text in rows]
    links = [[(x, y) for left, right in own for x in left for y in right] for _, own in found]
    count = Counter(pair for own in links for pair in set(own))
    best = {x: max(n for (z, _), n in count.items() if z == x) for x, _ in count}
    for (doc_id, own), linked in zip(found, links):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        yield (
            doc_id, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(linked),
            sum(count[p] == best[p[0]] for p in linked), sum(count[p] for p in linked), sha256(spelled.encode()).hexdigest() if own else "",
        )


@pytest.mark.parametrize("common", [token_links.COMMON_PAIRS, 20])
def test_token_links(spark, monkeypatch, common):
    """With few common pairs, the counts of the others are joined by a shuffle."""
    monkeypatch.setattr(token_links, "COMMON_PAIRS", common)
    texts = ["The mill stands still.", "The mill stands still.", "Le moulin, d'été", None, "", " ", "▁", "a▁b", "<s> <0x41> <|endoftext|>",
             "x" * 3000, "=-" * 500, "水車 😀\n\n\tend", "  two  blanks  ", sentence(3, 300), sentence(3, 300).lower()]
    rows = [*enumerate(texts), (None, "The mill"), (1, texts[1])]
    names = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    assert Counter(map(tuple, token_links.token_links(docs, *names).collect())) == Counter(brute_links(rows, *names))
    assert token_links.token_links(docs.limit(0), *names).count() == 0
