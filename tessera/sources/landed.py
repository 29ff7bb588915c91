"""Landed raw inputs, read with explicit schemas.

Each landed table is one Parquet dataset ``<root>/<name>.parquet``.  Schemas are
fixed here rather than inferred so that a drifting file fails loudly instead of
silently changing types, and so the reader can prune columns and push filters
into the scan.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, D, DT, I, L, B, TS = (
    StringType(),
    DoubleType(),
    DateType(),
    IntegerType(),
    LongType(),
    BooleanType(),
    TimestampNTZType(),
)

_BAR_PRICES = [("open", D), ("high", D), ("low", D), ("close", D), ("adjusted_close", D), ("volume", L)]

LANDED_SCHEMAS: dict[str, StructType] = {
    "venues": _schema(
        ("exchange_code", S), ("exchange_name", S), ("country_iso2", S), ("country_name", S),
        ("region", S), ("default_currency", S), ("timezone", S), ("tier", I),
        ("beta_region", S), ("rf_region", S), ("blacklisted", B), ("mic_code", S),
    ),
    "listings": _schema(
        ("exchange_code", S), ("list_kind", S), ("landed_on", DT), ("code", S), ("name", S),
        ("country", S), ("currency", S), ("vendor_type", S), ("isin", S),
    ),
    "bars": _schema(("asset_id", S), ("date", DT), *_BAR_PRICES, ("batch_id", L), ("landed_at", TS)),
    "bulk_quotes": _schema(
        ("exchange_code", S), ("code", S), ("date", DT), *_BAR_PRICES, ("landed_at", TS)
    ),
    "splits": _schema(("asset_id", S), ("date", DT), ("split", S), ("landed_at", TS)),
    "dividends": _schema(
        ("asset_id", S), ("date", DT), ("value", D), ("unadjusted_value", D), ("currency", S),
        ("declaration_date", S), ("record_date", S), ("payment_date", S), ("period", S),
        ("landed_at", TS),
    ),
    "fx_quotes": _schema(
        ("base_currency", S), ("quote_currency", S), ("date", DT), *_BAR_PRICES, ("landed_at", TS)
    ),
    "factor_files": _schema(
        ("file_name", S), ("frequency", S), ("region", S), ("model", S), ("line_no", I), ("line", S)
    ),
    "fundamentals": _schema(("asset_id", S), ("landed_at", TS), ("payload", S)),
    "macro_series": _schema(
        ("country_iso2", S), ("country_iso3", S), ("indicator", S), ("landed_at", TS), ("payload", S)
    ),
    "download_log": _schema(
        ("asset_id", S), ("exchange_code", S), ("data_type", S), ("status", S),
        ("record_count", I), ("error_message", S), ("started_at", TS), ("completed_at", TS),
        ("batch_id", L),
    ),
    "delistings": _schema(
        ("asset_id", S), ("delist_date", DT), ("reason", S), ("venue_group", S),
        ("delisting_return", D),
    ),
    "legacy_files": _schema(("file_name", S), ("export_id", L), ("line_no", L), ("line", S)),
    "venue_calendar": _schema(("exchange_code", S), ("date", DT), ("is_trading_day", B)),
    "factor_archives": _schema(
        ("file_name", S), ("frequency", S), ("region", S), ("model", S), ("landed_at", TS), ("content", S)
    ),
    "vendor_series": _schema(
        ("series", S), ("code", S), ("currency", S), ("date", DT), ("value", D), ("landed_at", TS)
    ),
}


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its fixed schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(root, name))


def stream_landed(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one landed table as an unbounded stream of its Parquet files."""
    reader = spark.readStream.schema(LANDED_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob (matching exactly the landed file or folder) makes the file
    # source list it as data rather than treat it as a partition base folder.
    path = landed_path(root, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


class Landed:
    """The landed inputs under one root folder, each read once per instance.

    With ``before``, prices, corporate actions and fundamentals are as they stood then.
    """

    def __init__(self, spark: SparkSession, root: str, before: _dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.before = before

    def table(self, name: str) -> DataFrame:
        rows = read_landed(self.spark, self.root, name)
        if self.before and name in ("bars", "splits", "dividends", "fundamentals"):
            rows = rows.filter(rows.landed_at < F.lit(self.before).cast("timestamp_ntz"))
        return rows

    @cached_property
    def venues(self) -> DataFrame:
        return self.table("venues")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def bars(self) -> DataFrame:
        return self.table("bars")

    @cached_property
    def bulk_quotes(self) -> DataFrame:
        return self.table("bulk_quotes")

    @cached_property
    def splits(self) -> DataFrame:
        return self.table("splits")

    @cached_property
    def dividends(self) -> DataFrame:
        return self.table("dividends")

    @cached_property
    def fx_quotes(self) -> DataFrame:
        return self.table("fx_quotes")

    @cached_property
    def factor_files(self) -> DataFrame:
        return self.table("factor_files")

    @cached_property
    def fundamentals(self) -> DataFrame:
        return self.table("fundamentals")

    @cached_property
    def macro_series(self) -> DataFrame:
        return self.table("macro_series")

    @cached_property
    def download_log(self) -> DataFrame:
        return self.table("download_log")

    @cached_property
    def delistings(self) -> DataFrame:
        return self.table("delistings")

    @cached_property
    def legacy_files(self) -> DataFrame:
        return self.table("legacy_files")

    @cached_property
    def venue_calendar(self) -> DataFrame:
        return self.table("venue_calendar")

    @cached_property
    def factor_archives(self) -> DataFrame:
        return self.table("factor_archives")

    @cached_property
    def vendor_series(self) -> DataFrame:
        return self.table("vendor_series")
