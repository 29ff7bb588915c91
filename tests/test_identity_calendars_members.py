"""Entities without an ISIN, venue calendars, members on given dates, fixings, zipped factor
files and build digests, by hand-worked rows and brute force.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile
from base64 import b64encode

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.asof import covering
from tessera.plans import digests, factors, fixings, gates, identity, studies
from tessera.sources.landed import LANDED_SCHEMAS
from tests.conftest import assert_same_rows

D = dt.date


def test_entities_without_isin(spark):
    """Tickers that were renamed, reused, or lie between two ISINs."""
    acme, bolt = "ACME|US|USD|equity", "BOLT|US|USD|equity"
    rows = [
        ("X:OLD:equity", D(2010, 1, 4), D(2015, 3, 2), None, acme),  # renamed without an ISIN
        ("X:NEW:equity", D(2015, 3, 3), D(2020, 1, 2), None, acme),
        ("X:RE:equity", D(2000, 1, 3), D(2004, 1, 2), None, bolt),  # reused after years by another company
        ("X:RE:equity", D(2012, 1, 3), D(2018, 1, 2), None, "OTHER|US|USD|equity"),
        ("X:A:equity", D(2010, 1, 4), D(2012, 1, 2), "I1", "A|US|USD|equity"),  # between two ISINs: the shorter break decides
        ("X:A:equity", D(2012, 6, 1), D(2013, 1, 2), None, "A|US|USD|equity"),
        ("X:A:equity", D(2014, 1, 1), D(2015, 1, 2), "I2", "A|US|USD|equity"),
        ("X:C:equity", D(2010, 1, 4), D(2012, 1, 2), None, "C|US|USD|equity"),  # two lines of one issuer at the same time
        ("X:D:equity", D(2011, 1, 4), D(2013, 1, 2), None, "C|US|USD|equity"),
        ("Y:OLD:equity", D(2015, 3, 3), D(2016, 1, 2), None, None),  # nothing known of the issuer
    ]
    number = {}
    rows = [(a, number.setdefault(a, 0) + sum(r[0] == a for r in rows[:i]), *rest) for i, (a, *rest) in enumerate(rows)]
    iv = spark.createDataFrame(rows, "asset_id string, interval_no int, first_date date, last_date date, isin string, issuer string")
    out = identity.entity_resolution(iv)
    e = {(r.asset_id.split(":")[0] + r.asset_id.split(":")[1], r.interval_no): r for r in out.collect()}
    same = lambda a, b: e[a].entity_id == e[b].entity_id
    assert same(("XOLD", 0), ("XNEW", 0)) and e["XNEW", 0].method == "name"
    assert not same(("XRE", 0), ("XRE", 1)) and not same(("XC", 0), ("XD", 0)) and not same(("YOLD", 0), ("XOLD", 0))
    assert same(("XA", 0), ("XA", 1)) and not same(("XA", 1), ("XA", 2))
    assert identity.entity_check(out).isEmpty()
    isins = out.groupBy("entity_id").agg(F.count_distinct("isin").alias("n"))
    assert isins.agg(F.max("n")).first()[0] == 1


def test_coverage_with_a_venue_calendar(spark):
    """A holiday is no gap, an open Saturday is one, and days before the calendar are weekdays."""
    calendar = [("X", D(2024, 1, d), D(2024, 1, d).weekday() < 5) for d in range(8, 20)]
    calendar = [(v, d, {D(2024, 1, 10): False, D(2024, 1, 13): True}.get(d, is_open)) for v, d, is_open in calendar]
    calendar = spark.createDataFrame(calendar, "exchange_code string, date date, is_trading_day boolean")
    days = [D(2024, 1, d) for d in (4, 9, 11, 12, 15, 22)]
    clean = spark.createDataFrame([(f"{v}:A:equity", d, "clean") for v in "XY" for d in days], "asset_id string, date date, return_flag string")
    r = {x.asset_id[0]: (x.expected, x.max_gap) for x in gates.coverage_gate(clean, calendar).collect()}
    assert r == {"X": (13, 4), "Y": (13, 4)}
    inferred = spark.createDataFrame([(D(2024, 1, 10), "X", True), (D(2024, 1, 11), "X", False), (D(2024, 1, 12), "X", True)],
                                     "date date, exchange_code string, is_trading_day boolean")
    assert [tuple(x) for x in gates.calendar_disagreement(inferred, calendar).collect()] == [("X", 1, 1)]


def test_covering_equals_brute_force_without_a_nested_loop(spark):
    r, day = random.Random(2), D(1990, 1, 1)
    intervals = []
    for i in range(300):
        start = day + dt.timedelta(r.randrange(9000))
        intervals.append((f"m{i}", start, r.choice([None, start, start + dt.timedelta(r.randrange(1, 3000))])))
    points = [(day + dt.timedelta(i),) for i in range(10_000)]
    left = spark.createDataFrame(points, "date date")
    right = spark.createDataFrame(intervals, "member string, start date, end date")
    joined = covering(left, right, [], "date", "start", "end")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    found = {x.member: (x.n, x.lo, x.hi) for x in joined.groupBy("member").agg(
        F.count("*").alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")).collect()}
    wanted = {}
    for member, start, end in intervals:
        held = [d for (d,) in points if start <= d and (end is None or d < end)]
        if held:
            wanted[member] = (len(held), held[0], held[-1])
    assert found == wanted


def test_redenomination_leaves_no_jump_and_a_wrong_rate_is_flagged(spark):
    landed = dt.datetime(2026, 1, 1)
    value = {"AAA": 1.0, "BBB": 2.0, "CCC": 4.0, "DDD": 5.0, "EEE": 8.0}
    rows = [("redenomination", "BBB", "BBB", D(2020, 1, 3), 1000.0, landed), ("redenomination", "BBB", "BBB", D(2020, 1, 3), 5.0, landed.replace(day=2))]
    for d in (D(2020, 1, 2), D(2020, 1, 3)):
        for a in value:
            for b in value:
                if a < b:
                    units = {"BBB": 1000.0 if d < D(2020, 1, 3) else 1.0}
                    rate = value[a] / units.get(a, 1) / (value[b] / units.get(b, 1))
                    wrong = 1.1 if (a, b, d.day) == ("CCC", "EEE", 3) else 1.0
                    rows.append(("fixing", a, b, d, rate * wrong, landed))
    rows += [("fixing", "AAA", "BBB", D(2020, 1, 4), v, landed) for v in (0.0, None, float("nan"))]
    fixed = fixings.restated_fixings(spark.createDataFrame(rows, LANDED_SCHEMAS["vendor_series"]))
    out = {(r.base_currency, r.quote_currency, r.date.day): r for r in fixings.fx_triangulation(fixed).collect()}
    assert len(out) == 20 and {r.n_triangles for r in out.values()} == {3}
    assert out["AAA", "BBB", 2].rate_today == pytest.approx(0.5) == out["AAA", "BBB", 3].rate_today
    assert [k for k, r in out.items() if r.flagged] == [("CCC", "EEE", 3)]
    assert out["CCC", "EEE", 3].residual == pytest.approx(0.1)


def zipped(files: dict[str, bytes]) -> str:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return b64encode(out.getvalue()).decode()


def test_digests_tell_contents_apart(spark):
    rows = [("X:A:equity", D(2020, 1, i % 28 + 1), float(i), None if i % 3 else "t") for i in range(200)]
    schema = "asset_id string, date date, v double, t string"
    digest = lambda rows, parts: digests.build_digests({"t": (spark.createDataFrame(rows, schema).repartition(parts), "date")})
    one = digest(rows, 3)
    same = digests.compared(one, digest([*rows[::-1]], 7)).collect()
    assert [(r.rows_old, r.rows_new, r.identical) for r in same] == [(200, 200, True)]
    changed = [*rows[:-1], (*rows[-1][:2], 1e-9, rows[-1][3])]
    assert not digests.compared(one, digest(changed, 3)).first().identical
    swapped = [(*rows[0][:2], None, "t"), *rows[1:]]
    assert not digests.compared(digest(swapped, 1), digest([(*rows[0][:2], 0.0, None), *rows[1:]], 1)).first().identical
    moved = digests.compared(one, digest([("Y:A:equity", *r[1:]) for r in rows], 3)).orderBy("exchange_code").collect()
    assert [(r.exchange_code, r.rows_old, r.rows_new, r.identical) for r in moved] == [("X", 200, 0, False), ("Y", 0, 200, False)]


def test_a_build_compared_by_digests(spark, sf_dir):
    """Counts by venue and year as DuckDB gives them, and some years that no later landing changed."""
    rows = jobs.build_compare(spark, sf_dir).collect()
    splits = {(r.exchange_code, r.year): (r.rows_old, r.rows_new) for r in rows if r.table_name == "split_ingest"}
    count = "count(DISTINCT (asset_id, date))"
    sql = f"""SELECT split_part(asset_id, ':', 1), CAST(year(date) AS INT),
      {count} FILTER (WHERE landed_at < TIMESTAMP '2025-12-01'), {count}
      FROM read_parquet('{sf_dir}/splits.parquet') WHERE date BETWEEN DATE '1970-01-01' AND DATE '2025-12-31' GROUP BY 1, 2"""
    assert splits == {(v, y): (a, b) for v, y, a, b in duckdb.sql(sql).fetchall()}
    assert {r.identical for r in rows} == {True, False} and all(r.identical == (r.digest_old == r.digest_new) for r in rows)


def test_index_survivorship(spark, tmp_path):
    """Two members swap places; one of them left and came back."""
    stays = [("F", "A.X", D(2020, 1, 1), D(2020, 1, 3)), ("F", "A.X", D(2020, 1, 5), None), ("F", "B.B.X", D(2020, 1, 1), D(2020, 1, 4)), ("F", "U.X", D(2020, 1, 2), None)]
    r = random.Random(1)
    clean = [(a, D(2019, 12, 30) + dt.timedelta(i), r.gauss(0, 0.1), "clean" if i % 5 else "extreme") for a in ("X:A:equity", "X:B.B:equity") for i in range(10)]
    stays = spark.createDataFrame(stays, "asset_id string, member string, start_date date, end_date date")
    clean = spark.createDataFrame(clean, "asset_id string, date date, daily_return double, return_flag string")
    first = spark.createDataFrame([("F", D(2020, 1, 1))], "asset_id string, first_snapshot date")
    stays.write.parquet(str(tmp_path / "stays"))
    clean.write.parquet(str(tmp_path / "clean"))
    sql = f"""
      WITH s AS (SELECT *, 'X:' || regexp_extract(member, '^(.*)\\.', 1) || ':equity' AS id FROM read_parquet('{tmp_path}/stays/*.parquet')),
      c AS (SELECT * FROM read_parquet('{tmp_path}/clean/*.parquet') WHERE return_flag = 'clean' AND date >= DATE '2020-01-01'),
      own AS (SELECT c.date, c.daily_return AS r, max(CAST(s.start_date <= c.date AND coalesce(c.date < s.end_date, true) AS INT)) AS n_then,
                     max(CAST(s.end_date IS NULL AS INT)) AS n_today FROM c JOIN s ON s.id = c.asset_id GROUP BY c.asset_id, c.date, c.daily_return)
      SELECT 'F', date, (SELECT count(DISTINCT member) FROM s WHERE start_date <= date AND coalesce(date < end_date, true)),
             sum(n_then), avg(r) FILTER (WHERE n_then = 1), sum(n_today), avg(r) FILTER (WHERE n_today = 1)
      FROM own WHERE n_then + n_today > 0 GROUP BY date"""
    wanted = [tuple(int(v) if i in (2, 3, 5) else v for i, v in enumerate(row)) for row in duckdb.sql(sql).fetchall()]
    assert_same_rows([tuple(x) for x in studies.index_survivorship(stays, first, clean).collect()], wanted)
