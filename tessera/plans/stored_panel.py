"""The panel as stored tables, and its daily refresh.

Raw prices, clean prices and the panel are stored by venue, and each venue in two parts: the
closed months, and the open ones that new bars still change.  A refresh reads and writes the
open part of the venues with new bars.  What it needs of the closed months is stored beside
them: each instrument's last rows, and the sums from which its betas continue.

Bars for a closed month are rare.  They build their venue anew.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans import clean as clean_plan
from tessera.plans import ingest, panel, returns, risk
from tessera.plans.continued import STATE_ROWS, beta_state, continued_betas, last_rows
from tessera.plans.risk import venue_of
from tessera.sources.commits import Change, PartStore

OPEN, CLOSED = "open", "closed"


def _venue(part: str) -> str:
    return part.removesuffix(f"-{OPEN}").removesuffix(f"-{CLOSED}")


def _by_period(day: str, open_from: _dt.date) -> Column:
    return F.concat_ws("-", venue_of(), F.when(F.col(day) >= open_from, OPEN).otherwise(CLOSED))


def _panel_rows(w, clean: DataFrame, daily_betas: DataFrame) -> DataFrame:
    monthly = returns.monthly_returns(clean, w.dim_asset, w.clean_fx)
    return panel.panel_build(monthly, risk.monthly_beta(daily_betas), w.rf_monthly, w.landed.venues, w.settings)


def _build(w, change: Change, raw: DataFrame, open_from: _dt.date, venues: Iterable[str] | None = None) -> None:
    """Store all tables of ``raw``'s instruments in place of the given venues (by default all)."""
    both = None if venues is None else [f"{v}-{period}" for v in venues for period in (OPEN, CLOSED)]
    by_day, by_month = _by_period("date", open_from), _by_period("month", open_from)
    raw = change.replace("raw_prices", raw, by_day, both)
    clean = change.replace("clean_prices", clean_plan.clean_prices(raw, w.dim_asset, w.settings), by_day, both)
    betas = risk.daily_betas(clean, w.landed.venues, w.market, w.settings)
    change.replace("panel_build", _panel_rows(w, clean, betas), by_month, both)
    closed = clean.filter(F.col("date") < open_from)
    change.replace("beta_state", beta_state(closed, w.landed.venues, w.market, w.settings), venue_of(), venues)
    change.replace("last_rows", last_rows(closed, w.market), venue_of(), venues)


def build(w, store: PartStore) -> None:
    """Store the whole panel.  The months before the last full one are closed.

    A new build, once a quarter or so, closes the months since.
    """
    month = F.add_months(F.trunc(F.max("date"), "month"), -1)
    open_from = w.raw_prices.agg(month).first()[0] or w.settings.sample_start
    with store.change() as change:
        _build(w, change, w.raw_prices, open_from)
        change.note(open_from=open_from.isoformat())


def refresh(w, store: PartStore, quotes: DataFrame) -> list[str]:
    """Add the bars that ``quotes`` has and the store lacks, and bring clean prices and panel up to date.

    Instruments without new bars keep their rows.  All tables change in one commit; without
    new bars there is none.  Returns the venues that changed.
    """
    open_from = _dt.date.fromisoformat(store.state()["notes"]["open_from"])
    first = quotes.agg(F.min("date")).first()[0]
    late = first is not None and first < open_from
    stored = store.read("raw_prices", lambda part: late or part.endswith(OPEN))
    added = w._stored(ingest.price_bulk_update(quotes, w.dim_asset, w.landed.venues, stored))
    # One row per venue and what it takes to refresh it.
    rows = store.read("raw_prices", lambda part: part.endswith(OPEN)).select("asset_id").join(added, "asset_id", "left_semi")
    counts = rows.unionByName(added.select("asset_id")).groupBy("asset_id").agg(F.count(F.lit(1)).alias("n_open"))
    known = added.groupBy("asset_id").agg(F.min("date").alias("first")).join(counts, "asset_id")
    anew = F.max((F.col("first") < open_from) | (F.col("n_open") > STATE_ROWS))
    touched = {r.venue: r.anew for r in known.groupBy(venue_of().alias("venue")).agg(anew.alias("anew")).collect()}
    with store.change() as change:
        for whole in (True, False):
            venues = [v for v, anew in touched.items() if anew == whole]
            if not venues:
                continue
            own = lambda part: _venue(part) in venues and (whole or part.endswith(OPEN))
            bars = store.read("raw_prices", own).unionByName(added.filter(venue_of().isin(venues)))
            if whole:
                _build(w, change, bars, open_from, venues)
            else:
                _refresh_open(w, store, change, bars, added.select("asset_id").distinct(), open_from, venues)
    return sorted(touched)


def _refresh_open(w, store: PartStore, change: Change, bars: DataFrame, affected: DataFrame, open_from: _dt.date,
                  venues: list[str]) -> None:
    parts = [f"{v}-{OPEN}" for v in venues]
    of_venue = lambda part: part in venues
    by_day, by_month = _by_period("date", open_from), _by_period("month", open_from)
    mine = lambda df: df.join(affected, "asset_id", "left_semi")
    others = lambda name: store.read(name, lambda part: part in parts).join(affected, "asset_id", "left_anti")

    bars = mine(change.replace("raw_prices", bars, by_day, parts))
    before = mine(store.read("last_rows", of_venue))
    # The first new return is taken from the last row of the closed months.
    clean = clean_plan.clean_prices(bars.unionByName(before.select(*bars.columns)), w.dim_asset, w.settings)
    clean = others("clean_prices").unionByName(clean.filter(F.col("date") >= open_from))
    clean = mine(change.replace("clean_prices", clean, by_day, parts))
    betas = continued_betas(clean, before, store.read("beta_state", of_venue), w.landed.venues, w.market, w.settings)
    change.replace("panel_build", others("panel_build").unionByName(_panel_rows(w, clean, betas)), by_month, parts)
