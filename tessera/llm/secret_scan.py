"""Find secrets in whole texts with Spark SQL expressions alone.

Three kinds follow from their form: assignments (``password = ...``), access keys and
long hexadecimal runs.  A fourth kind, ``random``, is any other unbroken string of 20
characters or more, with a letter and a digit, that looks random:

* its encoding is inferred (hexadecimal, base 32, base 36, letters and digits, base 64);
* under the hypothesis that its symbols were drawn evenly from that alphabet, three
  tests give p-values: chi-squared for the symbol counts, runs above and below the
  middle of the alphabet, and serial correlation of neighbours;
* strings that fail are structured and no secrets;
* the others must also be unlike ordinary identifiers and paths.  These are words, numbers
  and signs strung together, with the letters following each other as they do in the whole
  corpus.  A string's probability as an ordinary one, divided by that as an evenly drawn
  one, is a p-value: by Markov's inequality, an ordinary string gets p or less with
  probability p at most.

Short strings have weaker tests than long ones, so the Benjamini-Hochberg procedure is
applied within each length class, over the distinct strings of the whole corpus, for both
hypotheses.  Of the strings called structured, at most the given share are random ones, and
of those called secret, at most that share are ordinary ones.
"""

from __future__ import annotations

from math import log10
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.shared import stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
UNBROKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings from the narrowest: pattern of the whole string, and alphabet.
ENCODINGS = [
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[a-z2-7]+$", LOWER + "234567"),
    ("^[A-Z0-9]+$", UPPER + DIGITS),
    ("^[a-z0-9]+$", LOWER + DIGITS),
    ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    (".", UPPER + LOWER + DIGITS + "+/-_"),
]
#: All symbols of unbroken strings.
SYMBOLS = ENCODINGS[-1][1]
#: Share of an ordinary string's letters that follow no habit of the corpus, as in names and abbreviations.
FREE = 0.1
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"
#: p-values are counted by steps of a tenth of a power of ten, down to 10^-30.
STEPS = 300


def matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the non-overlapping matches, from the left, whose ``group`` has ``least``
    characters or more.

    A match starts behind all earlier matches and the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), part["value"].alias("value"))
        kept = F.coalesce(F.length(part["value"]) >= max(least, 1), F.lit(False))
        spans = F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(parts, start, step)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    return F.concat(
        matches(text, ASSIGN, "assign", group=2, least=6), matches(text, ACCESS, "access"), matches(text, HEX, "hex")
    )


def candidates(text: Column, base: Column) -> Column:
    """Unbroken strings with a letter and a digit that no base span touches."""
    def fresh(c: Column) -> Column:
        touched = F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        return c["value"].rlike("[0-9]") & c["value"].rlike("[A-Za-z]") & ~touched

    return F.filter(matches(text, UNBROKEN, "random"), fresh)


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (0 or more), to 1e-7.

    Polynomial 26.2.17 of Abramowitz and Stegun.
    """
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804014327 * series


def alphabet_of(value: Column) -> Column:
    return F.coalesce(*[F.when(value.rlike(p), F.lit(a)) for p, a in ENCODINGS])


def symbols_of(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def randomness(value: Column) -> Column:
    """Smallest p-value of the three tests, times three, at most 1."""
    alphabet = alphabet_of(value)

    def tests(x: Column) -> Column:
        codes, size = x["codes"], x["size"]
        n = F.size(codes).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        squares = total(F.transform(codes, lambda c: F.size(F.filter(codes, lambda d: d == c)).cast("double")))
        even = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        high = F.transform(codes, lambda c: (c >= size / 2).cast("double"))
        above = total(high)
        below = n - above
        pairs = lambda values: F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + total(F.transform(pairs(high), lambda p: (p["a"] != p["b"]).cast("double")))
        expected = 1 + 2 * above * below / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        mean = total(codes) / n
        variation = F.greatest(total(F.transform(codes, lambda c: (c - mean) * (c - mean))), F.lit(1e-9))
        serial = total(F.transform(pairs(codes), lambda p: (p["a"] - mean) * (p["b"] - mean))) / variation
        p = F.least(
            upper_tail(F.greatest(even, F.lit(0.0))),
            2 * upper_tail(F.abs(runs - expected) / spread),
            2 * upper_tail(F.abs(serial + 1 / n) * F.sqrt(n)),
        )
        return F.least(F.lit(1.0), 3 * p)

    codes = F.transform(symbols_of(value), lambda c: F.position(c, alphabet).cast("double") - 1)
    one = F.array(F.struct(codes.alias("codes"), F.length(alphabet).cast("double").alias("size")))
    return F.transform(one, tests)[0]


def letter_pairs(docs: DataFrame) -> dict[str, int]:
    """How often each letter follows another, or a blank at the start of a word, in the corpus.

    Case is ignored.  Long unbroken strings are left out, as the secrets are among them.
    """
    text = F.when(F.col("text").rlike(UNBROKEN), F.regexp_replace("text", UNBROKEN, " ")).otherwise(F.col("text"))
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")).where("word != ''").groupBy("word").count()
    pairs = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring(F.concat(F.lit(" "), "word"), i, F.lit(2)))
    pairs = words.select(F.explode(pairs).alias("pair"), "count").groupBy("pair").agg(F.sum("count").alias("count"))
    return {r["pair"]: r["count"] for r in pairs.collect()}


def ordinary_steps(pairs: dict[str, int]) -> list[float]:
    """Logarithm of the probability that a symbol follows another in an ordinary string.

    Entry ``(1 + i) * len(SYMBOLS) + j`` is for symbol ``j`` after ``i``, entry ``j`` for the
    first of a string.  Three times out of four a word, number or row of signs goes on;
    after a capital, small letters may follow in the same word.
    """
    totals = {a: sum(pairs.get(a + b, 0) + 1 for b in LOWER) for a in " " + LOWER}
    kind = lambda c: "lower" if c in LOWER else "upper" if c in UPPER else "digit" if c in DIGITS else "sign"

    def step(a: str, b: str) -> float:
        before, now = kind(a) if a else "", kind(b)
        if not a:
            change = 1 / 4
        elif before == "upper":
            change = 3 / 8 if now in ("upper", "lower") else 1 / 8
        else:
            change = 3 / 4 if now == before else 1 / 12
        if now in ("digit", "sign"):
            return log10(change / (10 if now == "digit" else 4))
        same_word = before == "upper" or before == now == "lower"
        last = a.lower() if same_word else " "
        return log10(change * (FREE / 26 + (1 - FREE) * (pairs.get(last + b.lower(), 0) + 1) / totals[last]))

    return [step(a, b) for a in ["", *SYMBOLS] for b in SYMBOLS]


def ordinariness(value: Column, steps: list[float]) -> Column:
    """Logarithm of the p-value under the hypothesis that the string is an ordinary one."""
    table = F.split(F.lit(",".join(map(str, steps))), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("row"), F.lit(0.0).alias("sum"))

    def follow(done: Column, c: Column) -> Column:
        at = F.position(c, F.lit(SYMBOLS))
        return F.struct(at.alias("row"), (done["sum"] + F.get(table, done["row"] * len(SYMBOLS) + at - 1)).alias("sum"))

    ordinary = F.aggregate(symbols_of(value), start, follow)["sum"]
    return F.least(F.lit(0.0), ordinary + F.length(value) * F.log10(F.length(alphabet_of(value))))


def length_class(value: Column) -> Column:
    """Classes by powers of the square root of two."""
    return F.floor(2 * F.log2(F.length(value))).cast("int")


def step_of(log_p: Column) -> Column:
    return F.least(F.lit(STEPS), F.floor(-10 * log_p)).cast("int")


def uneven_step(value: Column) -> Column:
    return step_of(F.log10(F.greatest(randomness(value), F.lit(1e-300))))


def rejected_from(counts: DataFrame, step: Column, share: float) -> dict[int, int]:
    """Per length class, the step of p-values from which the hypothesis is rejected.

    Spark reduces ``counts`` to one row per class, so the result has as many entries as
    there are classes of length.
    """
    counts = counts.groupBy("class", step.alias("step")).agg(F.sum("count").alias("count"))
    by_class = Window.partitionBy("class")
    rank = F.sum("count").over(by_class.orderBy(F.desc("step")))
    ranked = counts.select("class", "step", rank.alias("rank"), F.sum("count").over(by_class).alias("all"))
    held = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) * F.col("all") <= share * F.col("rank"))
    return {r["class"]: r["step"] for r in held.groupBy("class").agg(F.min("step").alias("step")).collect()}


def reaches(step: Column, limits: dict[int, int], size: Column) -> Column:
    """Whether ``step`` is at the limit of its length class or beyond."""
    if not limits:
        return F.lit(False)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    return step >= F.coalesce(F.try_element_at(limit, size), F.lit(STEPS + 1))


class Limits(NamedTuple):
    """What tells secrets from other strings in one corpus."""

    steps: list[float]
    structured: dict[int, int]
    unlike_ordinary: dict[int, int]

    def secret(self, value: Column) -> Column:
        size = length_class(value)
        unlike = reaches(step_of(ordinariness(value, self.steps)), self.unlike_ordinary, size)
        return unlike & ~reaches(uneven_step(value), self.structured, size)


def corpus_limits(docs: DataFrame, share: float = 0.01) -> Limits:
    steps = ordinary_steps(letter_pairs(docs))
    text = docs.select(F.coalesce("text", F.lit("")).alias("text")).where(F.col("text").rlike(UNBROKEN))
    found = text.select("text", base_spans(F.col("text")).alias("base"))
    values = found.select(F.explode(F.transform(candidates(F.col("text"), F.col("base")), lambda c: c["value"])).alias("value")).distinct()
    value = F.col("value")
    counts = values.select(length_class(value).alias("class"), uneven_step(value).alias("uneven"), step_of(ordinariness(value, steps)).alias("unlike"))
    counts = stored(counts.groupBy("class", "uneven", "unlike").count(), "strings")
    structured = rejected_from(counts, F.col("uneven"), share)
    # Structured strings are never called secret, so they count as ordinary.
    unlike = F.when(reaches(F.col("uneven"), structured, F.col("class")), 0).otherwise(F.col("unlike"))
    return Limits(steps, structured, rejected_from(counts, unlike, share))


def scan_secrets(docs: DataFrame, limits: Limits | None = None) -> DataFrame:
    """Add ``secret_base`` and ``secret_spans`` to ``docs``: arrays of ``start``, ``rank`` (place in
    KINDS), ``end`` and ``value``, in order of start and kind.

    Offsets count code points from 0 and exclude the end.  Null texts have no spans.
    Columns of these two names are replaced.
    """
    limits = corpus_limits(docs) if limits is None else limits
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("secret_base", F.array_sort(base_spans(text)))
    extra = F.when(text.rlike(UNBROKEN), candidates(text, F.col("secret_base"))).otherwise(F.array().cast(SPAN))
    extra = F.filter(extra, lambda c: limits.secret(c["value"]))
    return found.withColumn("secret_spans", F.array_sort(F.concat("secret_base", extra)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and all spans of every document."""
    found = scan_secrets(docs.select(F.col("doc_id"), "text"))
    number = lambda kind: F.size(F.filter("secret_base", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(F.col("secret_base")), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced; ``n_chars`` follows where a text changes."""
    # Packed, the caller's columns can have any names.
    found = scan_secrets(docs.select(F.struct("*").alias("row"), "text"), corpus_limits(docs))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(gap, F.lit(mask)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def join(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    masked = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", start, step, join)).otherwise(F.col("text"))
    changed = found.select("row", masked.alias("text"), (F.size("secret_spans") > 0).alias("changed"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("changed"), F.length("text").cast(kind)).otherwise(columns["n_chars"])
    return changed.select(*[value.alias(name) for name, value in columns.items()])
