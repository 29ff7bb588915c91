"""Exactly-once keyed tables fed by a streaming aggregation.

The stream keeps one state row per key (the best row seen so far) in Spark's
state store, without expiry because late rows may target any past key.  In
update mode each micro-batch emits only the keys whose state changed; the sink
writes them to an append-only changelog partitioned by batch id, overwriting
that one partition on replay.  The current table is the latest change per key.
Restarting from the checkpoint neither loses nor repeats a change, and each
batch writes only its own changes rather than rewriting the table.

Every so many batches the table as it stands is written as a snapshot.  Readers take
the latest complete one and the changes since, so reading costs the same however
long the stream has run.  Those who read an older snapshot meanwhile keep it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keyed import last_per_key
from tessera.sources.commits import folder_names


def new_stream_folder(spark: SparkSession, base: str | None, name: str) -> str:
    """A fresh folder for one stream's checkpoint, changelog and metrics."""
    if base is None:
        from tessera.session import checkpoint_dir

        base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Micro-batches from one snapshot to the next.
SNAPSHOT_EVERY = 50


def changelog_sink(path: str, summarise: Callable[[DataFrame], DataFrame] | None = None, keys: Sequence[str] = (),
                   every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function appending each batch's changes idempotently.

    With ``summarise`` the batch's own summary is written instead of its rows.  With ``keys``
    a snapshot of the table is made after every ``every`` batches.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = (summarise(batch) if summarise else batch).withColumn("_epoch", F.lit(epoch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_epoch").parquet(path))
        if keys and (epoch_id + 1) % every == 0:
            columns = [c for c in batch.columns if c not in keys]
            read_current(batch.sparkSession, path, keys, columns).write.mode("overwrite").parquet(f"{path}-snapshots/{epoch_id}")

    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The table as of the latest committed change of every key."""
    made = sorted((int(n) for n in folder_names(spark, f"{path}-snapshots")), reverse=True)
    last = next((n for n in made if "_SUCCESS" in folder_names(spark, f"{path}-snapshots/{n}")), -1)
    changes = [n for n in folder_names(spark, path) if n.startswith("_epoch=") and int(n[7:]) > last]
    log = None
    if changes or last < 0:
        folders = [f"{path}/{n}" for n in sorted(changes)] or [path]
        log = spark.read.option("basePath", path).parquet(*folders).select(*keys, *columns, F.col("_epoch").cast("bigint").alias("_epoch"))
    if last >= 0:
        snapshot = spark.read.parquet(f"{path}-snapshots/{last}").select(*keys, *columns, F.lit(last).cast("bigint").alias("_epoch"))
        log = snapshot if log is None else snapshot.unionByName(log)
    return last_per_key(log, list(keys), ["_epoch"], list(columns)).select(*keys, *columns)
