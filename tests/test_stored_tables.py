"""Tables stored in parts, the panel's daily refresh, and the sums that betas continue from."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.params import PanelSettings
from tessera.plans import stored_panel, worklists
from tessera.plans.continued import beta_state, continued_betas, last_rows
from tessera.plans.risk import daily_betas
from tessera.sources.commits import new_part_store
from tessera.warehouse import Warehouse


def test_changes_take_effect_together_or_not_at_all(spark):
    store = new_part_store(spark, "parts")
    rows = spark.createDataFrame([("a/b", 1), ("a/b", 2), ("c:d", 3), (None, 4)], "k string, n int")
    with store.change() as change:
        change.replace("one", rows, F.col("k"))
        change.replace("two", rows, F.col("k"))
        change.note(made="now")
    assert sorted(r.n for r in store.read("one").collect()) == [1, 2, 3, 4]
    assert [r.n for r in store.read("one", lambda part: part == "c:d").collect()] == [3]
    before = store.state()
    with pytest.raises(ZeroDivisionError):
        with store.change() as change:
            change.remove("one", ["a/b"])
            change.replace("two", rows.filter("n = 3"), F.col("k"))
            1 / 0
    assert store.state() == before
    with store.change() as change:  # a part is rewritten from its own rows; one without new rows goes
        change.replace("one", store.read("one").filter("n = 2"), F.col("k"), ["a/b", "c:d"])
        change.remove("two", ["a/b"])
    assert sorted(r.n for r in store.read("one").collect()) == [2, 4]
    assert sorted(r.n for r in store.read("two").collect()) == [3, 4]
    kept = [s["tables"]["one"]["parts"]["__HIVE_DEFAULT_PARTITION__"] for s in (before, store.state())]
    assert kept[0] == kept[1]  # the other part's files stayed as they were
    with store.change():
        pass
    assert store.commits() == [1, 2]


def close(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_continued_betas_equal_a_full_run(spark):
    """Made-up returns with gaps and nulls; instruments with a long, a short and no past."""
    r, day = random.Random(5), dt.date(2020, 1, 1)
    s = PanelSettings(vol_window=20, vol_min=8, corr_window=60, corr_min=25)
    market = [("Global", day + dt.timedelta(i), 0.0001, r.gauss(0, 0.02), 0.01 + i / 1e5) for i in range(200) if i % 7 < 5]
    rows = []
    for name, first, share in (("LONG", 0, 1.0), ("GAPS", 0, 0.6), ("MID", 120, 1.0), ("NEW", 165, 1.0), ("ENDED", 0, 1.0)):
        days = [i for i in range(first, 150 if name == "ENDED" else 200) if r.random() < share]
        rows += [(f"V:{name}:equity", day + dt.timedelta(i), 10.0, None if r.random() < 0.05 else r.gauss(0, 0.03)) for i in days]
    clean = spark.createDataFrame(rows, "asset_id string, date date, adjusted_close double, daily_return double")
    market = spark.createDataFrame(market, "region string, date date, rf double, r3_mkt double, sigma_m double")
    venues = spark.createDataFrame([("V", None)], "exchange_code string, beta_region string")
    cut = F.lit(day + dt.timedelta(180))
    past = clean.filter(F.col("date") < cut)
    state = beta_state(past, venues, market, s, rows=19)
    found = continued_betas(clean.filter(F.col("date") >= cut), last_rows(past, market), state, venues, market, s).collect()
    wanted = {(x.asset_id, x.date): x for x in daily_betas(clean, venues, market, s).filter(F.col("date") >= cut).collect()}
    assert {(x.asset_id, x.date) for x in found} == set(wanted) and sum(x.beta_local is not None for x in found) > 30
    assert all(close(a, b) for x in found for a, b in zip(x, wanted[x.asset_id, x.date]))


@pytest.fixture(scope="module")
def built(spark, sf_dir):
    w, store = Warehouse(spark, sf_dir), new_part_store(spark, "panel")
    stored_panel.build(w, store)
    return w, store


def quotes_for(w, asset: str, days: list[dt.date]):
    venue, code, _ = asset.split(":")
    rows = [(venue, code, d, 10.0, 11.0, 9.0, 10.0 + i, 10.0 + i, 100, dt.datetime(2026, 1, 9)) for i, d in enumerate(days)]
    return w.spark.createDataFrame(rows, w.landed.bulk_quotes.schema)


@pytest.mark.parametrize("days", [[dt.date(2026, 1, 5), dt.date(2026, 1, 6)], [dt.date(1999, 1, 2)]])
def test_refresh_writes_only_what_new_bars_touch(built, days):
    """Bars for one instrument, in an open and in a closed month: the result equals a full build."""
    w, store = built
    usual = w.dim_asset.filter("asset_class = 'equity' and is_active and exchange_code = 'USX'").select("asset_id")
    asset = w.raw_prices.join(usual, "asset_id").groupBy("asset_id").count().orderBy(F.desc("count"), "asset_id").first().asset_id
    venue = asset.split(":")[0]
    before, old = store.state()["tables"], store.read("raw_prices")
    assert stored_panel.refresh(w, store, quotes_for(w, asset, days)) == [venue]
    after = store.state()["tables"]
    changed = {p for name in ("raw_prices", "clean_prices", "panel_build") for p, f in after[name]["parts"].items() if before[name]["parts"].get(p) != f}
    late = days[0].year < 2020
    assert changed == ({f"{venue}-open", f"{venue}-closed"} if late else {f"{venue}-open"})
    assert store.read("raw_prices").count() == old.count() + len(days)
    full = {(r.asset_id, r.month): r for r in w.with_raw_prices(store.read("raw_prices")).panel.collect()}
    found = store.read("panel_build").collect()
    assert len(found) == len(full) and all(close(a, b) for r in found for a, b in zip(r, full[r.asset_id, r.month]))
    commits = store.commits()
    assert stored_panel.refresh(w, store, quotes_for(w, asset, days)) == [] and store.commits() == commits


def test_purged_venues_leave_both_tables(spark):
    store = new_part_store(spark, "purge")
    raw = spark.createDataFrame([("X:A:equity", 1.0), ("Y:B:equity", 2.0), ("Z:C:equity", 3.0)], "asset_id string, close double")
    dim = spark.createDataFrame([("X:A:equity", "X"), ("Y:B:equity", "Y")], "asset_id string, exchange_code string")
    log = spark.createDataFrame([("X", "ok"), ("Y", "ok"), ("W", "failed"), (None, "ok")], "exchange_code string, status string")
    venues = spark.createDataFrame([("X", True), ("Y", False), ("W", True)], "exchange_code string, blacklisted boolean")
    worklists.store_by_venue(store, raw, dim, log)
    purged = worklists.purge_exchanges(store.read("raw_prices"), dim, venues, store.read("download_log"))
    assert [tuple(r) for r in purged.collect()] == [("X", 1, 1)]
    worklists.remove_venues(store, purged)
    assert sorted(r.asset_id for r in store.read("raw_prices").collect()) == ["Y:B:equity", "Z:C:equity"]
    assert sorted(str(r.exchange_code) for r in store.read("download_log").collect()) == ["None", "W", "Y"]
