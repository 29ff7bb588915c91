"""Tables stored in parts, changed together by one commit.

A part holds the rows with one value of a column, such as a venue, in a folder of its own.  A
change writes new folders for the parts that it replaces, then one small commit file that
names the valid folder of every part of every table.  So

* a change of several tables takes effect as a whole or, if it stops halfway, not at all;
* only the parts that change are written, and a part is removed without writing any;
* readers open the parts they need and keep what they have open while others write.

One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.session import checkpoint_dir


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def new_part_store(spark: SparkSession, label: str) -> "PartStore":
    """An empty store in a new folder under the session's checkpoint folder."""
    return PartStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")


class PartStore:
    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        path = self._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}")
        return path.getFileSystem(self._conf), path

    def commits(self) -> list[int]:
        return sorted(int(n.removesuffix(".json")) for n in folder_names(self.spark, f"{self.base}/commits") if n.endswith(".json"))

    def state(self) -> dict:
        """``tables`` (schema and folder of each part) and ``notes`` of the latest commit."""
        made = self.commits()
        if not made:
            return {"tables": {}, "notes": {}}
        text = self.spark.read.text(f"{self.base}/commits/{made[-1]}.json", wholetext=True)
        return json.loads(text.first()[0])

    def exists(self, name: str) -> bool:
        return name in self.state()["tables"]

    def parts(self, name: str) -> list[str]:
        return sorted(self.state()["tables"][name]["parts"])

    def read(self, name: str, wanted: Callable[[str], bool] = lambda part: True) -> DataFrame:
        """Rows of the parts that are ``wanted``; other parts' files are not opened."""
        table = self.state()["tables"].get(name)
        if table is None:
            raise FileNotFoundError(f"table {name} is not stored under {self.base}")
        return self.open(StructType.fromJson(table["schema"]), [f for part, f in table["parts"].items() if wanted(part)])

    def open(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.base}/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Collect changes of any tables; they take effect together when the block ends."""
        change = Change(self)
        yield change
        if change.made:
            self._commit(change.state)

    def _commit(self, state: dict) -> None:
        number = (self.commits() or [0])[-1] + 1
        fs, draft = self._path(f"drafts/{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        _, final = self._path(f"commits/{number}.json")
        fs.mkdirs(final.getParent())
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"commit {number} exists already: another writer was faster")


class Change:
    def __init__(self, store: PartStore):
        self.store, self.state, self.made = store, store.state(), False

    def replace(self, name: str, rows: DataFrame, by: Column, parts: Iterable[str] | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
        """Store ``rows``, or some ``columns`` of them, split by ``by``, in place of the given parts (by default all).

        A given part without new rows is removed.  ``rows`` may be read from the same table.
        Returns the new rows as stored.
        """
        folder = f"{name}/{uuid.uuid4().hex}"
        copy = rows.select(*(columns or rows.columns), by.cast("string").alias("_part")).hint("rebalance", "_part")
        rows = copy.drop("_part")
        copy.write.partitionBy("_part").parquet(f"{self.store.base}/{folder}")
        written = {unquote(n.split("=", 1)[1]): f"{folder}/{n}" for n in folder_names(rows.sparkSession, f"{self.store.base}/{folder}") if "=" in n}
        old = self.state["tables"].get(name, {"parts": {}})["parts"]
        gone = set(old if parts is None else parts)
        if not gone.issuperset(written) and parts is not None:
            raise ValueError(f"rows of {name} belong to parts that are not replaced: {sorted(set(written) - gone)}")
        kept = {p: f for p, f in old.items() if p not in gone}
        self.state["tables"][name] = {"schema": rows.schema.jsonValue(), "parts": kept | written}
        self.made = True
        return self.store.open(rows.schema, written.values())

    def remove(self, name: str, parts: Iterable[str]) -> None:
        """Remove whole parts; nothing is rewritten."""
        held = self.state["tables"][name]["parts"]
        for part in set(parts) & set(held):
            del held[part]
            self.made = True

    def note(self, **notes: str) -> None:
        """Keep small facts about the tables beside them."""
        self.state["notes"].update(notes)
        self.made = True
