"""Factor files -> long factor returns, and the daily market series.

Landed factor files arrive one row per text line.  The parse is a set of
column expressions plus per-file windows that find where the data block starts
and stops, so every file is parsed in parallel without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import lenient_date
from tessera.operators.keyed import first_per_key
from tessera.operators.rolling import add_row_index, sample_std, trailing_sums
from tessera.params import FF_COLUMNS_BY_COUNT, Q_FACTOR_COLUMNS

FACTOR_COLUMNS = ["date", "frequency", "region", "model", "factor_name", "value"]
PERCENT_MODELS = ("FF3", "FF5", "MOM")


def _fields(line):
    return F.transform(F.split(line, ","), lambda x: F.trim(x))


def _number(c):
    v = F.trim(c).try_cast("double")
    return F.when(~F.isnan(v), v)


def _percent_tables(files: DataFrame) -> DataFrame:
    """Fama-French style files: the first run of digit-led lines is the data."""
    ff = files.filter(F.col("model").isin(*PERCENT_MODELS))
    digit_led = F.trim("line").rlike("^[0-9]")
    per_file = Window.partitionBy("file_name")
    start = F.min(F.when(digit_led, F.col("line_no"))).over(per_file)
    marked = ff.withColumn("_digit", digit_led).withColumn("_start", start)
    stop = F.min(
        F.when((F.col("line_no") > F.col("_start")) & ~F.col("_digit"), F.col("line_no"))
    ).over(per_file)
    data = marked.withColumn("_stop", stop).filter(
        (F.col("line_no") >= F.col("_start"))
        & (F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop")))
    )
    f = data.withColumn("_f", _fields(F.col("line")))
    names_by_count = F.create_map(
        *[x for k, names in FF_COLUMNS_BY_COUNT.items() for x in (F.lit(k), F.array(*[F.lit(n) for n in names]))]
    )
    d = F.element_at("_f", 1)
    date = (
        F.when(F.length(d) == 8, F.try_to_date(d, "yyyyMMdd"))
        .when(F.length(d) == 6, F.try_to_date(d, "yyyyMM"))
    )
    f = f.withColumn("_date", F.when(d.rlike("^[0-9]+$"), date)).withColumn(
        "_names", F.try_element_at(names_by_count, F.size("_f") - 1)
    )
    exploded = f.filter(F.col("_names").isNotNull()).select(
        "file_name", "line_no", "frequency", "region", "model", "_date", "_names",
        F.posexplode(F.slice("_f", F.lit(2), F.size("_f"))).alias("_pos", "_raw"),
    )
    return exploded.select(
        "file_name", "line_no",
        F.col("_date").alias("date"), "frequency", "region", "model",
        F.element_at("_names", F.col("_pos") + 1).alias("factor_name"),
        (_number(F.col("_raw")) / F.lit(100.0)).alias("value"),
    )


def _csv_with_header(files: DataFrame, model: str) -> DataFrame:
    """Rows of a headed CSV file as (file, line, header->field map)."""
    f = files.filter(F.col("model") == model)
    first = Window.partitionBy("file_name")
    f = f.withColumn("_hdr_no", F.min("line_no").over(first))
    header = f.filter(F.col("line_no") == F.col("_hdr_no")).select(
        "file_name", F.transform(_fields(F.col("line")), lambda x: F.lower(x)).alias("_hdr")
    )
    rows = f.filter((F.col("line_no") > F.col("_hdr_no")) & (F.trim("line") != ""))
    return rows.join(header, "file_name").withColumn("_f", _fields(F.col("line")))


def _q_factors(files: DataFrame) -> DataFrame:
    rows = _csv_with_header(files, "Q")
    def cell(name_col):
        pos = F.array_position(F.col("_hdr"), name_col).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_f"), pos))

    mkt_name = F.try_element_at(F.filter("_hdr", lambda x: x.contains("mkt")), F.lit(1))
    year = F.trim(cell(F.lit("year"))).try_cast("int")
    month = F.trim(cell(F.lit("month"))).try_cast("int")
    date = F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    entries = [F.struct(F.lit("q_mkt").alias("n"), cell(mkt_name).alias("v"))] + [
        F.struct(F.lit(q).alias("n"), cell(F.lit(raw)).alias("v")) for raw, q in Q_FACTOR_COLUMNS.items()
    ]
    ex = rows.select(
        "file_name", "line_no", date.alias("date"), "frequency", "region", "model",
        F.explode(F.array(*entries)).alias("_e"),
    )
    return ex.select(
        "file_name", "line_no", "date", "frequency", "region", "model",
        F.col("_e.n").alias("factor_name"),
        (_number(F.col("_e.v")) / F.lit(100.0)).alias("value"),
    )


def _spread(files: DataFrame) -> DataFrame:
    rows = _csv_with_header(files, "Spread")
    return rows.select(
        "file_name", "line_no",
        lenient_date(F.element_at("_f", 1)).alias("date"),
        "frequency", "region", "model",
        F.lit("ted").alias("factor_name"),
        _number(F.try_element_at("_f", F.lit(2))).alias("value"),
    )


FACTOR_KEYS = FACTOR_COLUMNS[:-1]


def archived_factors(lines: DataFrame) -> DataFrame:
    """Factor returns from the lines of successive releases; a value that was released once stays.

    A release is told apart by the time it landed, which also puts the earliest first.
    """
    release = F.concat_ws("/", F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "file_name")
    return factor_ingest(lines.withColumn("file_name", release))


def factor_ingest(factor_files: DataFrame) -> DataFrame:
    """Long factor returns keyed (date, frequency, region, model, factor_name)."""
    files = factor_files
    parsed = _percent_tables(files).unionByName(_q_factors(files)).unionByName(_spread(files))
    good = parsed.filter(F.col("date").isNotNull() & F.col("value").isNotNull() & F.col("factor_name").isNotNull())
    return first_per_key(
        good, ["date", "frequency", "region", "model", "factor_name"], ["file_name", "line_no"], ["value"]
    ).select(*FACTOR_COLUMNS)


def daily_factor(factors: DataFrame, name: str) -> DataFrame:
    """One daily value per (region, date) of a factor: FF3's value, else FF5's."""
    d = factors.filter(
        (F.col("frequency") == "daily") & F.col("model").isin("FF3", "FF5") & (F.col("factor_name") == name)
    )
    rank = F.when(F.col("model") == "FF3", F.lit(0)).otherwise(F.lit(1))
    pick = d.groupBy("region", "date").agg(F.min(F.struct(rank.alias("r"), "value")).alias("p"))
    return pick.select("region", "date", F.col("p.value").alias(name))


def factor_regions(venues: DataFrame, column: str) -> DataFrame:
    """'Global' plus every region named in a venue column (NULL reads as Global)."""
    named = venues.select(F.coalesce(F.col(column), F.lit("Global")).alias("region"))
    glob = venues.sparkSession.createDataFrame([("Global",)], "region string")
    return named.unionByName(glob).distinct()


def market_series(
    factors: DataFrame, venues: DataFrame, vol_window: int = 252, vol_min: int = 120
) -> DataFrame:
    """Daily market series per beta region.

    A region without its own market factor takes Global's dates and excess
    market return but keeps its own risk-free rate (0 when missing).
    """
    regions = factor_regions(venues, "beta_region")
    mkt = daily_factor(factors, "mkt_rf")
    rf = daily_factor(factors, "rf")
    has = mkt.select("region").distinct().withColumn("_own", F.lit(True))
    src = regions.join(has, "region", "left").select(
        "region", F.when(F.col("_own"), F.col("region")).otherwise(F.lit("Global")).alias("src")
    )
    series = src.join(mkt.withColumnRenamed("region", "src"), "src").select("region", "date", "mkt_rf")
    series = series.join(rf, ["region", "date"], "left").withColumn("rf", F.coalesce("rf", F.lit(0.0)))
    # Frames count rows.  The volatility frame uses linear trailing sums rather
    # than a sliding frame that is re-aggregated for every row.
    series = add_row_index(series, "region", "date")
    w = Window.partitionBy("region").orderBy("date")
    series = series.select("*", F.log1p(F.col("mkt_rf") + F.col("rf")).alias("_lr"))
    series = series.select(
        "*", F.when(F.col("_rn") >= 2, F.col("_lr") + F.lag("_lr", 1).over(w) + F.lag("_lr", 2).over(w)).alias("r3_mkt")
    )
    ok = F.col("mkt_rf").isNotNull()
    series = trailing_sums(
        series, "region", vol_window,
        {"_n": F.when(ok, F.lit(1.0)), "_s": F.col("mkt_rf"), "_ss": F.col("mkt_rf") * F.col("mkt_rf")},
        "date",
    )
    n = F.col("_n")
    return series.select(
        "region", "date", "mkt_rf", "rf", "r3_mkt",
        F.when(n >= vol_min, sample_std(n, F.col("_s"), F.col("_ss"))).alias("sigma_m"),
    )


def monthly_rf(factors: DataFrame) -> DataFrame:
    """Per (region, month): the sum (not the compound) of daily risk-free rates."""
    rf = daily_factor(factors, "rf")
    return rf.groupBy("region", F.trunc("date", "month").alias("month")).agg(F.sum("rf").alias("rf_month"))
