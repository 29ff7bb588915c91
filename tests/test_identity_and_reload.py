"""Entity links over long chains and gaps, lenient numbers, and loads of new landings."""

from __future__ import annotations

import datetime as dt
import os

from tessera.functions import lenient_double
from tessera.plans import identity

INTERVALS = "asset_id string, interval_no int, first_date date, last_date date, isin string"


def test_numbers_with_letters_are_no_numbers(spark):
    texts = ["5", " -1.5e3 ", ".5", "5d", "0x1p3", "inf", "NaN", "1f", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(lenient_double("t")).collect()] == [5.0, -1500.0, 0.5, *[None] * 7]


def test_long_chain_is_one_entity_and_a_long_gap_is_not(spark):
    day = dt.date(1950, 1, 1)
    step = lambda i: day + dt.timedelta(days=200 * i)
    rows = [("V:LONG:stock", i, step(i), step(i) + dt.timedelta(days=90), None) for i in range(120)]
    rows += [("V:GAP:stock", 0, dt.date(1990, 1, 1), dt.date(1995, 1, 1), None), ("V:GAP:stock", 1, dt.date(2015, 1, 1), dt.date(2020, 1, 1), None)]
    found = identity.entity_resolution(spark.createDataFrame(rows, INTERVALS)).collect()
    assert len({r.entity_id for r in found if r.asset_id == "V:LONG:stock"}) == 1
    assert len({r.entity_id for r in found if r.asset_id == "V:GAP:stock"}) == 2
