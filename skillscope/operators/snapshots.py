"""A folder of versioned table snapshots.

Each write of a table goes to a new folder ``<root>/<table>/v=<n>``; a
version counts only once Spark has committed it (its ``_SUCCESS`` marker is
present), so a stopped write is ignored and the next write takes a fresh
number.  Readers always get the newest committed version, and a table that
is being read is never overwritten.  Reading the written folder back also
cuts the lineage of everything that produced it.

A table that grows by small batches is kept in hash buckets of its key.  Its
version is then a list that names, for every bucket, the write that holds it.
A batch rewrites only the buckets of its own keys, and the next list points to
the old files of all others.

A release is a list of table versions that belong together.  Readers of a
release see the same rows whatever is written later.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 16
LIST = "_buckets.json"


class Snapshots:
    """Versioned Parquet tables under one shared root folder.

    With ``pinned`` versions only those are read, and nothing can be written.
    New bucketed tables get ``buckets`` buckets; a bucket should hold no more
    than a task can rewrite, some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS, pinned: dict[str, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.pinned = pinned
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def is_folder(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def versions(self, table: str) -> list[int]:
        """Committed version numbers of a table, ascending."""
        if self.pinned is not None:
            return [self.pinned[table]] if table in self.pinned else []
        fs, p = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def _next_version(self, table: str) -> int:
        if self.pinned is not None:
            raise ValueError("a release cannot be written to")
        fs, p = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return 1
        numbers = [int(s.getPath().getName()[2:]) for s in fs.listStatus(p)
                   if s.getPath().getName().startswith(("v=", "w="))]
        return max(numbers, default=0) + 1

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def path(self, table: str, version: int | None = None) -> str:
        if version is None:
            version = self.versions(table)[-1]
        return f"{self.root}/{table}/v={version}"

    def read(self, table: str) -> DataFrame:
        """The newest committed snapshot of a table."""
        held = self._list(table)
        return self.spark.read.parquet(self.path(table)) if held is None else self._read_buckets(table, held)

    def read_or(self, table: str, empty: DataFrame) -> DataFrame:
        """The newest snapshot, or ``empty`` when the table was never written."""
        return self.read(table) if self.exists(table) else empty

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return it read back."""
        target = f"{self.root}/{table}/v={self._next_version(table)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append rows to an append-only log table (one folder, new files per call)."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/log")

    def read_log(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}/log")

    def has_log(self, table: str) -> bool:
        fs, p = self._fs(f"{self.root}/{table}/log")
        return fs.exists(p)

    # ------------------------------------------------------------ buckets

    def _write_text(self, path: str, text: str) -> None:
        """Create a file in one step: readers see all of it or nothing."""
        fs, p = self._fs(path)
        draft = self._Path(f"{path}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(draft, p):
            raise OSError(f"cannot create {path}")

    def _read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _list(self, table: str) -> dict | None:
        """The bucket list of the newest version: schema, number of buckets, keys and the write of each bucket."""
        text = self._read_text(f"{self.path(table)}/{LIST}") if self.exists(table) else None
        return json.loads(text) if text else None

    def _read_buckets(self, table: str, held: dict, only: list[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(held["schema"])
        chosen = [b for b in held["writes"] if only is None or int(b) in only]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{table}/w={held['writes'][b]}/bucket={b}" for b in chosen))

    def bucket_writes(self, table: str) -> dict[int, int]:
        """For each bucket of a table the number of the write that holds it."""
        held = self._list(table)
        return {int(b): n for b, n in held["writes"].items()} if held else {}

    def _bucket(self, keys: list[str], buckets: int) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def touched(self, table: str, batch: DataFrame, keys: list[str]) -> list[int]:
        """The buckets of ``table`` that the keys of ``batch`` fall into."""
        held = self._list(table)
        found = batch.select(self._bucket(keys, held["buckets"] if held else self.buckets).alias("b")).distinct()
        return sorted(r["b"] for r in found.collect())

    def read_some(self, table: str, buckets: list[int]) -> DataFrame | None:
        """The rows in the named buckets; None for a table never written."""
        held = self._list(table)
        return self._read_buckets(table, held, buckets) if held else None

    def write_some(self, table: str, rows: DataFrame, keys: list[str], buckets: list[int] | None = None) -> DataFrame:
        """Replace the named buckets (default: all) by ``rows``, whose keys must fall into them.

        Returns what was written, read back.  Other buckets keep their files.
        """
        held = self._list(table) or {"buckets": self.buckets, "writes": {}}
        number = self._next_version(table)
        target = f"{self.root}/{table}/w={number}"
        width = held["buckets"] if buckets is None else max(len(buckets), 1)
        (rows.withColumn("bucket", self._bucket(keys, held["buckets"])).repartition(width, "bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(target))
        fs, p = self._fs(target)
        written = [int(s.getPath().getName()[7:]) for s in fs.listStatus(p) if s.getPath().getName().startswith("bucket=")]
        replaced = range(held["buckets"]) if buckets is None else buckets
        writes = {b: n for b, n in held["writes"].items() if int(b) not in replaced} | {str(b): number for b in written}
        new = {"buckets": held["buckets"], "schema": rows.schema.jsonValue(), "writes": writes}
        version = f"{self.root}/{table}/v={number}"
        self._write_text(f"{version}/{LIST}", json.dumps(new))
        self._write_text(f"{version}/_SUCCESS", "")
        return self._read_buckets(table, new, written)

    def merge(self, table: str, batch: DataFrame, keys: list[str],
              merged: Callable[[DataFrame | None, DataFrame], DataFrame]) -> tuple[list[int], DataFrame]:
        """Merge a batch into a bucketed table, rewriting only the buckets of its keys.

        ``merged(stored, batch)`` gives the next rows from those stored in
        these buckets (None for a new table).  Returns the buckets and their rows.
        """
        buckets = self.touched(table, batch, keys)
        return buckets, self.write_some(table, merged(self.read_some(table, buckets), batch), keys, buckets)

    # ------------------------------------------------------------ releases

    def release(self, tables: list[str]) -> dict[str, int]:
        """Publish the newest versions of these tables as the set that belongs together."""
        pins = {t: self.versions(t)[-1] for t in tables if self.exists(t)}
        number = self._next_version("releases")
        self._write_text(f"{self.root}/releases/v={number}/pins.json", json.dumps(pins))
        self._write_text(f"{self.root}/releases/v={number}/_SUCCESS", "")
        return pins

    def released(self) -> Snapshots:
        """The tables as of the newest release, for reading."""
        if not self.exists("releases"):
            raise ValueError("nothing was released yet")
        pins = json.loads(self._read_text(f"{self.path('releases')}/pins.json"))
        return Snapshots(self.spark, self.root, self.buckets, pins)
