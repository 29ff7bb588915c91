"""Macro-indicator payloads -> long rows per country, indicator and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import lenient_date, lenient_double
from tessera.operators.keyed import first_per_key


def _field(m, upper: str, lower: str):
    """Member ``upper`` when present and non-NULL, else ``lower`` (as text)."""
    up = F.try_variant_get(F.try_element_at(m, F.lit(upper)), "$", "string")
    lo = F.try_variant_get(F.try_element_at(m, F.lit(lower)), "$", "string")
    return F.coalesce(up, lo)


def macro_countries(venues: DataFrame) -> DataFrame:
    return venues.filter(F.col("country_iso2").isNotNull() & (F.col("country_iso2") != "XX")).select(
        "country_iso2"
    ).distinct()


def macro_ingest(macro_series: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per (country_iso2, indicator, date); first element in array order wins."""
    p = macro_series.join(F.broadcast(macro_countries(venues)), "country_iso2", "left_semi")
    arr = F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>")
    e = p.select("country_iso2", "indicator", "landed_at", F.posexplode(arr).alias("pos", "el"))
    e = e.withColumn("m", F.try_variant_get("el", "$", "map<string,variant>")).filter(F.col("m").isNotNull())
    rows = e.select(
        "country_iso2", "indicator", "landed_at", "pos",
        lenient_date(_field(F.col("m"), "Date", "date")).alias("date"),
        _field(F.col("m"), "Period", "period").alias("period"),
        lenient_double(_field(F.col("m"), "Value", "value")).alias("value"),
    ).filter(F.col("date").isNotNull() & F.col("value").isNotNull())
    return first_per_key(
        rows, ["country_iso2", "indicator", "date"], ["landed_at", "pos"], ["period", "value"]
    ).select("country_iso2", "indicator", "date", "period", "value")


def macro_unparseable(macro_series: DataFrame, venues: DataFrame) -> DataFrame:
    """One row: payloads of covered countries that are not JSON arrays."""
    p = macro_series.join(F.broadcast(macro_countries(venues)), "country_iso2", "left_semi")
    arr = F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>")
    return p.agg(F.count_if(arr.isNull()).alias("n_unparseable"))
