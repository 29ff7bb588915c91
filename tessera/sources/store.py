"""Stored tables on plain Parquet folders.

Plain Parquet has no MERGE and a folder cannot be overwritten while it is
being read, so:

* insert-if-absent appends only rows whose key is new (first write wins);
* upserts and whole-table rewrites write a new numbered version folder and
  readers take the highest complete version;
* a step of a multi-step load leaves a done marker, so a restarted load skips
  finished steps.

Paths may be local, HDFS or object-store URIs; folder operations go through
Hadoop's FileSystem API.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.keyed import insert_if_absent, upsert
from tessera.session import checkpoint_dir


def new_store(spark: SparkSession, label: str) -> "TableStore":
    """An empty store in a new folder under the session's checkpoint folder."""
    return TableStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")


class TableStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _versions(self, name: str) -> list[int]:
        fs, p = self._fs(f"{self.base}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if leaf.startswith("v=") and self._exists(f"{self.base}/{name}/{leaf}/_SUCCESS"):
                out.append(int(leaf[2:]))
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table's latest version; ``schema`` fixes the types of partition columns."""
        v = self._versions(name)
        if not v:
            raise FileNotFoundError(f"table {name} has no version under {self.base}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.base}/{name}/v={v[-1]}")

    def _write_version(self, name: str, df: DataFrame, mode: str = "overwrite", version: int | None = None) -> None:
        vs = self._versions(name)
        v = version if version is not None else (vs[-1] + 1 if vs else 0)
        df.write.mode(mode).parquet(f"{self.base}/{name}/v={v}")

    def insert_if_absent(self, name: str, batch: DataFrame, keys: Sequence[str]) -> None:
        """Append rows of ``batch`` whose key is not stored yet."""
        vs = self._versions(name)
        if not vs:
            self._write_version(name, batch, version=0)
            return
        new = insert_if_absent(self.read(name), batch, keys)
        self._write_version(name, new, mode="append", version=vs[-1])

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str]) -> None:
        """Replace keys present in ``batch``; keep the others (as a new version)."""
        if not self.exists(name):
            self._write_version(name, batch)
            return
        self._write_version(name, upsert(self.read(name), batch, keys))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table (as a new version)."""
        self._write_version(name, df)

    def overwrite_scope(self, name: str, df: DataFrame, scope_col: str, scopes: DataFrame) -> None:
        """Replace every row whose ``scope_col`` is in ``scopes`` with ``df``'s rows.

        Written as a new version rather than a dynamic partition overwrite, so a
        scope whose new content is empty loses its old rows instead of keeping them.
        """
        keys = scopes.select(scope_col).distinct()
        if not self.exists(name):
            self._write_version(name, df)
            return
        kept = self.read(name).join(keys, scope_col, "left_anti")
        self._write_version(name, kept.unionByName(df.select(*kept.columns)))

    def overwrite_partitions(self, name: str, df: DataFrame, column: str, scopes: Sequence[str] | None = None) -> None:
        """Replace the table, or its rows whose ``column`` is in ``scopes``, split into
        one folder per value so that a value can be read alone."""
        if scopes is not None and self.exists(name):
            kept = self.read(name, df.schema)
            df = kept.filter(~F.col(column).isin(*scopes)).unionByName(df)
        vs = self._versions(name)
        # Rebalancing gathers a value's rows in few files and still splits large values.
        df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(
            f"{self.base}/{name}/v={vs[-1] + 1 if vs else 0}"
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to the table; stored rows never change."""
        vs = self._versions(name)
        self._write_version(name, df, mode="append", version=vs[-1] if vs else 0)

    def is_done(self, step: str) -> bool:
        return self._exists(f"{self.base}/_done/{step}")

    def mark_done(self, step: str) -> None:
        fs, p = self._fs(f"{self.base}/_done/{step}")
        fs.create(p, True).close()
