"""Return studies and price vintages against brute force.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import vintages
from tessera.plans.ingest import price_revision_upsert
from tessera.sources.commits import new_part_store
from tessera.sources.landed import LANDED_SCHEMAS

D = dt.date


def test_vintages_give_every_past_table_back(spark):
    """Landed in one go or month by month, the versions are the same."""
    r, rows = random.Random(7), []
    for i in range(600):
        close = r.choice([1.0, 2.0, None, float("nan")])
        rows.append((f"{r.choice('XY')}:A:equity", r.choice([D(2024, 1, 1), D(2024, 1, 2), None, D(1970, 1, 1)]), close, close, close, close, 1.0, 5,
                     r.randrange(3), dt.datetime(2025, r.randrange(1, 13), r.randrange(1, 4))))
    # Bars with equal time and batch have equal values.
    bars = spark.createDataFrame(rows, LANDED_SCHEMAS["bars"]).dropDuplicates(["asset_id", "date", "landed_at", "batch_id"]).cache()
    versions = vintages.price_vintages(bars).cache()
    for t in (dt.datetime(2025, 3, 2), dt.datetime(2025, 8, 1), dt.datetime(2026, 1, 1)):
        known = vintages.as_known_at(versions, t)
        wanted = price_revision_upsert(bars.filter(F.col("landed_at") <= F.lit(t).cast("timestamp_ntz"))).select(*known.columns)
        assert known.exceptAll(wanted).isEmpty() and wanted.exceptAll(known).isEmpty() and known.count() > 0
    store = new_part_store(spark, "vintages")
    for first in (1, 5, 9):
        vintages.add_landings(store, bars.filter(F.month("landed_at").between(first, first + 3)))
        ended = {p: f for p, f in store.state()["tables"][vintages.TABLE]["parts"].items() if "ended" in p}
        if first > 1:
            assert before.items() <= ended.items()
        before = ended
    found = store.read(vintages.TABLE)
    assert found.exceptAll(versions).isEmpty() and versions.exceptAll(found).isEmpty()
