"""Keyed Parquet tables that change together, batch by batch, or not at all.

The tables of a store are spread over hash buckets of their keys. A batch writes the buckets it
changes to new folders; nothing that readers see is touched. A small version file, which names the folders
of every bucket of every table and how far the input has been read, then switches all tables in one
step: it is written aside and renamed. A job that stops at any point leaves the last version as it was, so
running the batch again neither loses nor doubles anything.

A bucket is a list of parts: ``append`` adds one without reading the others, ``replace`` starts anew.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
# Versions whose files stay, so that whoever still reads the one before can finish.
KEPT_VERSIONS = 2


def bucket_of(cols: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of a key (NULL parts hash too)."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def null_safe_keys(left: DataFrame, right: DataFrame, key_cols: Sequence[str]) -> Column:
    cond = None
    for c in key_cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


@dataclass(frozen=True)
class Version:
    """Where every bucket of every table lies, and the input that went into them."""

    number: int
    buckets: int
    watermark: str | None = None
    stream: str | None = None
    batch: int = -1
    # table -> bucket -> parts, each a folder below the store that holds a folder per bucket
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)

    @property
    def loaded_until(self) -> dt.datetime | None:
        return dt.datetime.fromisoformat(self.watermark) if self.watermark else None

    def parts(self) -> set[str]:
        return {part for table in self.tables.values() for parts in table.values() for part in parts}


class KeyedStore:
    """The tables below one folder. One writer at a time; a second one fails when it commits.

    ``buckets`` counts for a new store; an existing one keeps the number it was made with. Files that no
    kept version needs are removed if this object wrote them; what a stopped run left behind
    stays for the platform's retention rules.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._written: set[str] = set()
        self._versions: list[Version] = []

    # -- files -------------------------------------------------------------------------------
    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        files, path = self._files(), self._path(folder)
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def _write_rows(self, rows: DataFrame, part: str) -> None:
        rows.write.partitionBy(BUCKET).parquet(f"{self.root}/{part}")

    def _write_text(self, name: str, text: str) -> None:
        out = self._files().create(self._path(name), False)
        out.write(bytearray(text.encode()))
        out.close()

    def _rename(self, name: str, final_name: str) -> None:
        """Move a file in one step; fails if the new name is taken."""
        jvm = self.spark._jvm
        no_options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files().getUri(), self.spark._jsc.hadoopConfiguration()).rename(
            self._path(name), self._path(final_name), no_options)

    # -- versions ----------------------------------------------------------------------------
    def current(self) -> Version:
        """The last committed version; an empty one for a new store."""
        names = [n for n in self._names("_versions") if n.endswith(".json")]
        if not names:
            return Version(0, self.buckets)
        stream = self._files().open(self._path(f"_versions/{max(names)}"))
        try:
            return Version(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of a table as of the last commit; none if it doesn't exist yet."""
        return Change(self, self.current()).read(table, schema)

    def change(self, spark: SparkSession | None = None) -> Change:
        """Start a batch on top of the last committed version; ``spark`` is the session of the batch's own rows."""
        return Change(self, self.current(), spark)

    def _publish(self, version: Version) -> None:
        aside = f"_versions/.{uuid.uuid4().hex}"
        self._write_text(aside, json.dumps(asdict(version)))
        self._rename(aside, f"_versions/{version.number:012d}.json")
        self._versions = [*self._versions, version][-KEPT_VERSIONS:]
        if len(self._versions) == KEPT_VERSIONS:
            needed = set().union(*(v.parts() for v in self._versions))
            for part in self._written - needed:
                self._files().delete(self._path(part), True)
            self._written &= needed


class Change:
    """The tables as one batch leaves them, which nobody else sees until ``commit``."""

    def __init__(self, store: KeyedStore, version: Version, spark: SparkSession | None = None):
        self.store, self.before, self.spark = store, version, spark or store.spark
        self.tables = {name: dict(buckets) for name, buckets in version.tables.items()}

    def committed(self) -> Change:
        """The tables as they were before this batch; their files stay readable meanwhile."""
        return Change(self.store, self.before, self.spark)

    def has_batch(self, stream: str, batch: int) -> bool:
        """Whether a stream's batch is committed already, so that replaying it must not change anything."""
        return self.before.stream == stream and batch <= self.before.batch

    def touched(self, rows: DataFrame, cols: Sequence[str]) -> list[int]:
        """Buckets that the keys of ``rows`` fall into: at most as many small integers as there are buckets."""
        return sorted(r.b for r in rows.select(bucket_of(cols, self.before.buckets).alias("b")).distinct().collect())

    def _rows(self, schema: T.StructType, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.store.root}/{p}" for p in parts])

    def read(self, table: str, schema: T.StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        """Rows of the given buckets, or of all; only their files are listed and read."""
        stored = self.tables.get(table, {})
        wanted = stored if buckets is None else [str(b) for b in buckets if str(b) in stored]
        return self._rows(schema, [f"{part}/{BUCKET}={b}" for b in wanted for part in stored[b]])

    def _write(self, table: str, rows: DataFrame, key_cols: Sequence[str]) -> dict[str, str]:
        part = f"{table}/{uuid.uuid4().hex}"
        self.store._written.add(part)
        self.store._write_rows(rows.withColumn(BUCKET, bucket_of(key_cols, self.before.buckets))
                               .hint("rebalance", BUCKET), part)
        return {n.split("=")[1]: part for n in self.store._names(part) if n.startswith(f"{BUCKET}=")}

    def replace(self, table: str, rows: DataFrame, key_cols: Sequence[str], buckets: Sequence[int]) -> None:
        """Let the given buckets hold ``rows`` and nothing else."""
        written = self._write(table, rows, key_cols)
        kept = {b: parts for b, parts in self.tables.get(table, {}).items() if int(b) not in set(buckets)}
        self.tables[table] = kept | {b: [part] for b, part in written.items()}

    def append(self, table: str, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add rows without reading the table; returns them as stored."""
        written = self._write(table, rows, key_cols)
        stored = self.tables.setdefault(table, {})
        for b, part in written.items():
            stored[b] = [*stored.get(b, []), part]
        return self._rows(rows.schema, [f"{part}/{BUCKET}={b}" for b, part in written.items()])

    def upsert(self, table: str, updates: DataFrame, schema: T.StructType, key_cols: Sequence[str],
               bucket_cols: Sequence[str]) -> None:
        """Replace the rows whose key occurs in ``updates`` by the update rows.

        ``bucket_cols`` must be among ``key_cols``, so that a key lives in one bucket. NULL keys are equal.
        """
        updates = updates.select(*schema.fieldNames())
        touched = self.touched(updates, bucket_cols)
        if not touched:
            return
        old = self.read(table, schema, touched)
        keys = updates.select(*key_cols)
        kept = old.join(keys, null_safe_keys(old, keys, key_cols), "left_anti")
        self.replace(table, kept.unionByName(updates), bucket_cols, touched)

    def commit(self, watermark: dt.datetime | None = None, stream: str | None = None, batch: int = -1) -> Version:
        """Make all changes visible at once, with how far the input was read."""
        version = replace(self.before, number=self.before.number + 1, tables=self.tables, stream=stream, batch=batch,
                          watermark=watermark.isoformat() if watermark else self.before.watermark)
        self.store._publish(version)
        return version
