"""Every version of each daily bar, with the time during which it stood.

A version begins when a landing brings other values than the one before and ends when the next
one begins.  Versions that have ended never change.  Later landings only touch the versions
that still stand, so the stored history grows by new parts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keyed import last_per_key
from tessera.params import DEFAULT_SETTINGS, PanelSettings
from tessera.plans.ingest import PRICE_COLUMNS, landed_bars
from tessera.plans.risk import venue_of
from tessera.sources.commits import PartStore

VALUES = [*PRICE_COLUMNS, "volume"]
TABLE, STANDING = "price_vintages", "standing"


def _runs(landings: DataFrame) -> DataFrame:
    """Versions from rows of ``landed_at`` and values, each standing for ``n`` landings."""
    w = Window.partitionBy("asset_id", "date").orderBy("landed_at")
    values = F.struct(*VALUES)
    rows = landings.select(
        "*", F.coalesce(values.eqNullSafe(F.lag(values).over(w)) & (F.row_number().over(w) > 1), F.lit(False)).alias("_same"),
        (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("_before"),
        F.sum("n").over(Window.partitionBy("asset_id", "date")).alias("_all"),
    )
    starts = rows.filter(~F.col("_same"))
    until = F.coalesce(F.lead("_before").over(w), F.col("_all"))
    return starts.select(
        "asset_id", "date", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(w).alias("known_to"), *VALUES,
        (until - F.col("_before")).cast("bigint").alias("n_landings"),
    )


def _landings(bars: DataFrame, s: PanelSettings) -> DataFrame:
    # Of bars that landed together, the largest batch counts.
    one = last_per_key(landed_bars(bars, s), ["asset_id", "date", "landed_at"], ["batch_id"], VALUES)
    return one.withColumn("n", F.lit(1).cast("bigint"))


def price_vintages(bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per version: its values, ``known_from``, ``known_to`` (NULL while it stands) and ``n_landings``."""
    return _runs(_landings(bars, s))


def as_known_at(versions: DataFrame, time: _dt.datetime) -> DataFrame:
    """The price table as it stood at ``time``."""
    t = F.lit(time).cast("timestamp_ntz")
    stood = (F.col("known_from") <= t) & (F.col("known_to").isNull() | (F.col("known_to") > t))
    return versions.filter(stood).select("asset_id", "date", *VALUES)


def _part(number: int) -> Column:
    return F.concat_ws("-", venue_of(), F.when(F.col("known_to").isNull(), STANDING).otherwise(f"ended{number}"))


def add_landings(store: PartStore, bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> None:
    """Add landings later than all stored ones.

    Reads and rewrites the standing versions of the venues that ``bars`` has; ended versions stay
    in their files.
    """
    landings = _landings(bars, s)
    number = len(store.commits()) + 1
    venues = [r.venue for r in landings.select(venue_of().alias("venue")).distinct().collect()]
    standing = {f"{v}-{STANDING}" for v in venues}
    if store.exists(TABLE):
        old = store.read(TABLE, standing.__contains__).withColumnsRenamed({"known_from": "landed_at", "n_landings": "n"}).drop("known_to")
        landings = landings.unionByName(old)
    with store.change() as change:
        change.replace(TABLE, _runs(landings), _part(number), [*standing, *[f"{v}-ended{number}" for v in venues]])
