"""Operators checked against brute-force Python on small built inputs."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tessera.functions import lenient_date, lenient_double, lenient_long
from tessera.functions.stats import norm_ppf
from tessera.operators.asof import asof_lookup, fill_daily
from tessera.operators.keyed import first_per_key, insert_if_absent, last_per_key, upsert
from tessera.operators.order_stats import grouped_quantiles, rank_ranges, values_at_ranks
from tessera.operators.rolling import add_row_index, trailing_sums


def test_trailing_sums_match_direct_frames(spark):
    rng = random.Random(7)
    rows = []
    for k in ("a", "b", "c"):
        n = {"a": 37, "b": 5, "c": 64}[k]
        for i in range(n):
            v = None if rng.random() < 0.1 else rng.uniform(-1, 1)
            if k == "c" and i == 20:
                v = 1e5  # a bad tick inside the history
            rows.append((k, i, v))
    df = spark.createDataFrame(rows, "k string, t int, v double")
    size = 7
    out = trailing_sums(add_row_index(df, "k", "t"), "k", size, {"s": F.col("v"), "ss": F.col("v") * F.col("v")})
    got = {(r.k, r.t): (r.s, r.ss) for r in out.collect()}
    for k in ("a", "b", "c"):
        seq = [v for (kk, _, v) in rows if kk == k]
        for i in range(len(seq)):
            frame = [x for x in seq[max(0, i - size + 1): i + 1] if x is not None]
            s, ss = got[(k, i)]
            assert s == pytest.approx(sum(frame), rel=1e-12, abs=1e-12)
            assert ss == pytest.approx(sum(x * x for x in frame), rel=1e-12, abs=1e-9)


def test_trailing_sums_of_any_length(spark):
    rows = [(k, i, float((i * 7919 + len(k)) % 101)) for k, n in (("a", 300), ("bb", 40)) for i in range(n)]
    df = add_row_index(spark.createDataFrame(rows, "k string, t int, v double"), "k", "t")
    sizes = (1, 5, 6, 36, 50, 216, 252)
    for size in sizes:
        df = trailing_sums(df, "k", size, {f"s{size}": F.col("v")}, "t")
    got = {(r.k, r.t): r for r in df.collect()}
    assert len(got) == len(rows)
    for k in ("a", "bb"):
        seq = [v for kk, _, v in rows if kk == k]
        for i in range(len(seq)):
            for size in sizes:
                assert got[k, i][f"s{size}"] == sum(seq[max(0, i - size + 1): i + 1]), (k, i, size)


def test_order_stats_match_sorted_list(spark):
    rng = random.Random(3)
    vals = [rng.choice([0.0, 0.0, 0.0, 1.5]) if rng.random() < 0.3 else rng.gauss(0, 1) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    ranges, buckets = rank_ranges(df, "x", n_buckets=16)
    targets = spark.createDataFrame([(r,) for r in (0, 1, 137, 250, 499)], "rank long")
    got = {r["rank"]: r["value"] for r in values_at_ranks(ranges, buckets, targets, "rank").collect()}
    srt = sorted(vals)
    assert got == {r: srt[r] for r in (0, 1, 137, 250, 499)}


def test_norm_ppf_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.2, 0.5, 0.77, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert g == pytest.approx(statistics.NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)
    edge = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double").select(norm_ppf(F.col("p"))).collect()
    assert [r[0] for r in edge] == [None, None, None]


def test_asof_lookup_latest_on_or_before(spark):
    left = spark.createDataFrame(
        [("a", dt.date(2020, 1, 5)), ("a", dt.date(2020, 1, 1)), ("a", dt.date(2019, 12, 1)), ("b", dt.date(2020, 1, 9))],
        "k string, d date",
    )
    right = spark.createDataFrame(
        [("a", dt.date(2020, 1, 1), 1.0), ("a", dt.date(2020, 1, 4), None), ("b", dt.date(2020, 1, 10), 3.0)],
        "k string, t date, v double",
    )
    got = {(r.k, r.d): r.v for r in asof_lookup(left, right, ["k"], "d", "t", ["v"]).collect()}
    # The 2020-01-04 row is the latest one, even though its value is NULL.
    assert got == {("a", dt.date(2020, 1, 5)): None, ("a", dt.date(2020, 1, 1)): 1.0,
                   ("a", dt.date(2019, 12, 1)): None, ("b", dt.date(2020, 1, 9)): None}


def test_fill_daily_carries_last_value(spark):
    df = spark.createDataFrame([("x", dt.date(2020, 1, 1), 1.0), ("x", dt.date(2020, 1, 3), 2.0)], "c string, d date, r double")
    got = sorted((r.d, r.r) for r in fill_daily(df, ["c"], "d", ["r"], F.lit(dt.date(2020, 1, 5))).collect())
    assert got == [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 2), 1.0), (dt.date(2020, 1, 3), 2.0),
                   (dt.date(2020, 1, 4), 2.0), (dt.date(2020, 1, 5), 2.0)]


def test_keyed_first_last_insert_upsert(spark):
    b = spark.createDataFrame(
        [("k", 2, "late"), ("k", 1, "early"), ("k", 1, "early"), ("j", 5, None)], "key string, t int, v string"
    )
    first = {r.key: r.v for r in first_per_key(b, ["key"], ["t"], ["v"]).collect()}
    last = {r.key: r.v for r in last_per_key(b, ["key"], ["t"], ["v"]).collect()}
    assert first == {"k": "early", "j": None} and last == {"k": "late", "j": None}
    old = spark.createDataFrame([("k", "old"), ("m", "keep")], "key string, v string")
    new = spark.createDataFrame([("k", "new"), ("n", "added")], "key string, v string")
    assert sorted(tuple(r) for r in insert_if_absent(old, new, ["key"]).collect()) == [("n", "added")]
    assert sorted(tuple(r) for r in upsert(old, new, ["key"]).collect()) == [("k", "new"), ("m", "keep"), ("n", "added")]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("",), ("None",), ("abc",), ("12.7",), ("-",), ("-3.9",), (" 5 ",), ("NaN",)], "s string")
    got = df.select(lenient_long("s"), lenient_double("s")).collect()
    assert [r[0] for r in got] == [None, None, None, 12, None, -3, 5, None]
    assert [r[1] for r in got] == [None, None, None, 12.7, None, -3.9, 5.0, None]
    d = spark.createDataFrame([("2020-02-29",), ("0000-00-00",), ("",), ("2020-02-30",), ("2020-1-5",), (None,)], "s string")
    assert [r[0] for r in d.select(lenient_date("s")).collect()] == [dt.date(2020, 2, 29), None, None, None, None, None]


def test_grouped_quantiles_match_interpolated_percentiles(spark):
    rng = random.Random(11)
    rows = [("a", rng.choice([0.0, 1.0, 2.5]) if rng.random() < 0.4 else rng.gauss(0, 3)) for _ in range(301)]
    rows += [("b", 5.0)] + [("c", x) for x in (1.0, 2.0)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.1, 0.5, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in grouped_quantiles(df, ["g"], "x", probs, n_buckets=8).collect()}

    def interp(xs, p):
        xs = sorted(xs)
        pos = p * (len(xs) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])

    for g in ("a", "b", "c"):
        xs = [x for gg, x in rows if gg == g and x is not None]
        for p in probs:
            assert got[(g, p)] == pytest.approx(interp(xs, p), rel=1e-12, abs=1e-12)
