"""Import of legacy CSV exports of one venue into the raw tables.

An export has four files: a universe list and price, split and dividend histories keyed
by ticker.  The histories do not tell a share from its warrant, so every fact maps to
``<venue>:<ticker>:equity``; columns a file lacks are NULL.  Rows without a ticker, and
facts without a valid date, are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import asset_class_of, lenient_date, lenient_double, lenient_long
from tessera.operators.keyed import first_per_key, insert_if_absent
from tessera.sources.store import TableStore

#: Columns of each file.
UNIVERSE_CSV = ["Code", "Type", "Isin", "Name", "Currency", "home_category", "is_delisted", "ticker_api"]
PRICES_CSV = ["ticker", "date", "close", "adjusted_close", "volume"]
SPLITS_CSV = ["ticker", "date", "split_ratio"]
DIVIDENDS_CSV = ["ticker", "date", "value", "currency", "declaration_date", "record_date", "payment_date"]
EXPORT_FILES = {
    "universe_combined.csv": UNIVERSE_CSV, "daily_prices.csv": PRICES_CSV,
    "metadata_splits.csv": SPLITS_CSV, "metadata_dividends.csv": DIVIDENDS_CSV,
}
#: What identifies a row of each table.
TABLE_KEYS = {
    "universe": ["asset_id"], "prices": ["asset_id", "date"],
    "splits": ["asset_id", "date"], "dividends": ["asset_id", "date", "value"],
}

#: Name of each raw table in a store.
RAW_TABLES = {"universe": "universe", "prices": "price_history_ingest", "splits": "split_ingest", "dividends": "dividend_ingest"}

LEGACY_VENUE = "US"


def _csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)


def exported_rows(lines: DataFrame, file_name: str) -> DataFrame:
    """One export file's rows from its text lines, with each export's own column order.

    ``lines`` has ``file_name``, ``export_id``, ``line_no`` (1 is the header) and ``line``.
    """
    own = lines.filter(F.col("file_name") == file_name)
    # Commas in the headers bound the number of columns.
    commas = own.filter("line_no = 1").agg(F.max(F.size(F.split("line", ","))))
    slots = [f"f{i}" for i in range(commas.first()[0] or 1)]
    parsed = F.from_csv("line", ", ".join(f"{s} string" for s in slots), {"escape": '"', "maxColumns": str(max(len(slots), 20480))})
    own = own.select("export_id", "line_no", parsed.alias("p"))
    own = own.select("export_id", "line_no", F.array(*[f"p.{s}" for s in slots]).alias("fields"))
    # One short row per export, however long the exports are.
    header = own.filter("line_no = 1").groupBy(F.col("export_id").alias("_export")).agg(F.first("fields").alias("names"))
    rows = own.filter("line_no > 1").join(F.broadcast(header), F.col("export_id") == F.col("_export"))
    field = lambda name: F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int"))
    return rows.select("export_id", "line_no", *[field(c).alias(c) for c in EXPORT_FILES[file_name]])


def raw_tables(universe: DataFrame, prices: DataFrame, splits: DataFrame, dividends: DataFrame,
               venue: str = LEGACY_VENUE) -> dict[str, DataFrame]:
    """The four files' text columns as universe, raw prices, raw splits and raw dividends.

    Further columns, such as the order of arrival, are passed on.
    """

    def kept(df: DataFrame, columns: list[str], key: str) -> tuple[DataFrame, list[str]]:
        return df.filter(F.trim(key) != ""), [c for c in df.columns if c not in columns]

    def fact_id(ticker: str) -> Column:
        return F.concat_ws(":", F.lit(venue), F.trim(ticker), F.lit("equity")).alias("asset_id")

    null = lambda kind: F.lit(None).cast(kind)
    u, more = kept(universe, UNIVERSE_CSV, "Code")
    cls = asset_class_of(F.col("Type"))
    delisted = F.lower(F.trim("is_delisted")).isin("1", "true", "yes", "y")
    u = u.select(
        *more, F.concat_ws(":", F.lit(venue), F.trim("Code"), cls).alias("asset_id"),
        F.trim("Code").alias("ticker"), F.lit(venue).alias("exchange_code"),
        F.when(F.trim("Isin") != "", F.trim("Isin")).alias("isin"), F.col("Name").alias("name"),
        cls.alias("asset_class"), F.col("Type").alias("vendor_type"), F.col("Currency").alias("currency"),
        null("string").alias("country_domicile"), (~F.coalesce(delisted, F.lit(False))).alias("is_active"),
        F.coalesce(F.col("ticker_api"), F.concat_ws(".", F.trim("Code"), F.lit(venue))).alias("ticker_api"),
    )
    p, more = kept(prices, PRICES_CSV, "ticker")
    p = p.select(
        *more, fact_id("ticker"), lenient_date("date").alias("date"),
        *[null("double").alias(c) for c in ("open", "high", "low")], lenient_double("close").alias("close"),
        lenient_double("adjusted_close").alias("adjusted_close"), lenient_long("volume").alias("volume"),
    )
    s, more = kept(splits, SPLITS_CSV, "ticker")
    s = s.select(*more, fact_id("ticker"), lenient_date("date").alias("date"), "split_ratio")
    d, more = kept(dividends, DIVIDENDS_CSV, "ticker")
    d = d.select(
        *more, fact_id("ticker"), lenient_date("date").alias("date"), lenient_double("value").alias("value"),
        null("double").alias("unadjusted_value"), "currency",
        *[lenient_date(c).alias(c) for c in ("declaration_date", "record_date", "payment_date")],
        null("string").alias("period"),
    )
    dated = F.col("date").isNotNull()
    return {"universe": u, "prices": p.filter(dated), "splits": s.filter(dated),
            "dividends": d.filter(dated & F.col("value").isNotNull())}


def legacy_csv_import(spark: SparkSession, universe_csv: str, prices_csv: str, splits_csv: str,
                      dividends_csv: str) -> dict[str, DataFrame]:
    """The four legacy files as universe, raw prices, raw splits and raw dividends."""
    return raw_tables(_csv(spark, universe_csv, UNIVERSE_CSV), _csv(spark, prices_csv, PRICES_CSV),
                      _csv(spark, splits_csv, SPLITS_CSV), _csv(spark, dividends_csv, DIVIDENDS_CSV))


def import_exports(lines: DataFrame, store: TableStore, venue: str) -> DataFrame:
    """Add the exports' rows to the raw tables in ``store``, and report it per table.

    Rows that exist stay as they are.  Among the exports, a key's oldest row wins.
    Reports ``table_name``, ``n_rows`` (valid rows read), ``n_keys`` (different keys) and ``n_added``.
    """
    report = None
    tables = raw_tables(*[exported_rows(lines, f) for f in EXPORT_FILES], venue=venue)
    size = lambda table: store.read(table).count()
    for name, rows in tables.items():
        keys, table = TABLE_KEYS[name], RAW_TABLES[name]
        values = [c for c in rows.columns if c not in (*keys, "export_id", "line_no")]
        counted = rows.groupBy("export_id", "line_no", *keys).count()
        oldest = first_per_key(rows, keys, ["export_id", "line_no"], values)
        schema = store.read(table).schema
        held = {f.name: F.col(f.name) if f.name in oldest.columns else F.lit(None) for f in schema}
        before = size(table)
        store.insert_if_absent(table, oldest.select(*[held[f.name].cast(f.dataType).alias(f.name) for f in schema]), keys)
        counts = counted.groupBy(*keys).agg(F.count("*").alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count("*").alias("n_keys"))
        part = counts.select(F.lit(name).alias("table_name"), "n_rows", "n_keys", F.lit(size(table) - before).alias("n_added"))
        report = part if report is None else report.unionByName(part)
    return report
