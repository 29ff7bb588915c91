"""Streaming loads: bar histories, end-of-day bulk quotes and the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import nan_to_null
from tessera.params import DEFAULT_SETTINGS, PanelSettings
from tessera.plans.ingest import PRICE_COLUMNS, RAW_PRICE_COLUMNS, bulk_candidates
from tessera.sources.landed import stream_landed
from tessera.streaming.changelog import changelog_sink, new_stream_folder, read_current

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(stream: DataFrame, checkpoint: str, sink) -> None:
    q = (stream.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def bars_min_state(bars: DataFrame, s: PanelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Streaming plan: earliest (landed_at, batch_id) bar per key, kept as state."""
    ok = bars.filter(F.col("date").isNotNull() & F.col("date").between(F.lit(s.sample_start), F.lit(s.sample_end)))
    packed = F.struct("landed_at", "batch_id", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")
    return ok.groupBy("asset_id", "date").agg(F.min(packed).alias("b")).select(
        "asset_id", "date", *[F.col(f"b.{c}").alias(c) for c in [*PRICE_COLUMNS, "volume"]]
    )


def bars_stream_ingest(spark: SparkSession, root: str, folder: str | None = None,
                       max_files: int | None = None, s: PanelSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, str]:
    """Stream the landed bars into the raw price table; returns (table, folder).

    Rows dropped by the sample filters are counted per micro-batch in
    ``<folder>/metrics``.
    """
    folder = folder or new_stream_folder(spark, None, "bars-stream")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    bars = stream_landed(spark, root, "bars", max_files)
    drops = bars.filter(
        F.col("date").isNull() | ~F.col("date").between(F.lit(s.sample_start), F.lit(s.sample_end))
    ).select("asset_id")
    _run(bars_min_state(bars, s), f"{folder}/checkpoint", changelog_sink(f"{folder}/changes", keys=["asset_id", "date"]))
    count = lambda batch: batch.agg(F.count(F.lit(1)).alias("n_dropped"))
    _run(drops, f"{folder}/metrics-checkpoint", changelog_sink(f"{folder}/metrics", count))
    table = read_current(spark, f"{folder}/changes", ["asset_id", "date"], [*PRICE_COLUMNS, "volume"])
    return table.select(*RAW_PRICE_COLUMNS), folder


def bulk_quotes_stream(spark: SparkSession, root: str, dim_asset: DataFrame, venues: DataFrame,
                       raw_prices: DataFrame, folder: str | None = None,
                       max_files: int | None = None) -> tuple[DataFrame, str]:
    """Stream end-of-day bulk quotes, mapped to instruments, into the raw table.

    The dimension, venues and raw table are held fixed (stream-static joins);
    unmatched quotes are counted per micro-batch and venue in ``<folder>/metrics``.
    """
    folder = folder or new_stream_folder(spark, None, "bulk-stream")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    quotes = stream_landed(spark, root, "bulk_quotes", max_files)
    mapped, unmatched = bulk_candidates(quotes, dim_asset, venues)
    fresh = mapped.join(raw_prices.select("asset_id", "date"), ["asset_id", "date"], "left_anti")
    packed = F.struct("landed_at", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")
    best = fresh.groupBy("asset_id", "date").agg(F.min(packed).alias("b")).select(
        "asset_id", "date", *[F.col(f"b.{c}").alias(c) for c in [*PRICE_COLUMNS, "volume"]]
    )
    _run(best, f"{folder}/checkpoint", changelog_sink(f"{folder}/changes", keys=["asset_id", "date"]))
    count = lambda batch: batch.groupBy("exchange_code").agg(F.count(F.lit(1)).alias("n_unmatched"))
    _run(unmatched, f"{folder}/metrics-checkpoint", changelog_sink(f"{folder}/metrics", count))
    table = read_current(spark, f"{folder}/changes", ["asset_id", "date"], [*PRICE_COLUMNS, "volume"])
    return table.select(*RAW_PRICE_COLUMNS), folder


def load_status_state(log: DataFrame) -> DataFrame:
    """Streaming plan: running download status per (asset_id, data_type)."""
    ok = F.col("status") == "ok"
    return log.groupBy("asset_id", "data_type").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.struct("started_at", "status")).alias("_last"),
        F.max(ok).alias("ever_ok"),
        F.min(F.when(ok, F.struct("started_at", "record_count"))).alias("_first_ok"),
    ).select(
        "asset_id", "data_type", "n_attempts", F.col("_last.status").alias("last_status"),
        F.coalesce("ever_ok", F.lit(False)).alias("ever_ok"),
        F.col("_first_ok.started_at").alias("first_ok_at"),
        F.col("_first_ok.record_count").alias("ok_records"),
    )


def load_status_stream(spark: SparkSession, root: str, folder: str | None = None,
                       max_files: int | None = None) -> tuple[DataFrame, str]:
    """Stream the download log into the running status table."""
    folder = folder or new_stream_folder(spark, None, "load-status")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    log = stream_landed(spark, root, "download_log", max_files)
    _run(load_status_state(log), f"{folder}/checkpoint", changelog_sink(f"{folder}/changes", keys=["asset_id", "data_type"]))
    cols = ["n_attempts", "last_status", "ever_ok", "first_ok_at", "ok_records"]
    return read_current(spark, f"{folder}/changes", ["asset_id", "data_type"], cols), folder
