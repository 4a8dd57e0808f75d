"""Versioned table folders: atomic replacement of a stored table.

A stored table lives in ``<root>/v=<n>`` folders.  Writing version n goes
to its own folder, and Spark's commit marker (``_SUCCESS``) appears only
once every task has committed, so readers that pick the greatest
committed version never see a half-written or mixed table.  Committing
a version that already exists is a no-op, which makes replays of a
batch (after a failure, or on purpose) idempotent.

A version holds the whole table, or what one merge changed in it (``commit_each``, ``read_all``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_PREFIX = "v="
_MARKER = "_SUCCESS"
_NOTE = "_note"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def is_committed(self, version: int) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/{_MARKER}")))

    def _numbers(self) -> list[int]:
        """Versions that have a folder, committed or not, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        return sorted(int(name[len(_PREFIX):]) for name in names if name.startswith(_PREFIX))

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        return [version for version in self._numbers() if self.is_committed(version)]

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def latest_before(self, version: int) -> int | None:
        """The greatest committed version below ``version``."""
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path(version))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: next) unless that version is already committed."""
        if version is None:
            version = (self.latest() or 0) + 1
        if not self.is_committed(version):
            writer = df.write.mode("overwrite")
            if self.partition_by:
                writer = writer.partitionBy(*self.partition_by)
            writer.parquet(self.path(version))
        return version

    def commit_each(self, df: DataFrame, by: str, notes: Mapping[Any, str]) -> None:
        """Write the rows of every value of ``by`` as a version of its own, all in one job, and leave its note with it.

        The versions follow each other in the order of ``notes``; values without rows get an empty version.  They are
        committed one by one after the job.  If it stops before, its folders are never read, and their numbers not used again.
        """
        first = max(self._numbers(), default=0) + 1
        numbered = {value: first + i for i, value in enumerate(notes)}
        numbers = self.spark.createDataFrame([*numbered.items()], StructType([df.schema[by], StructField("_number", IntegerType())]))
        (df.join(F.broadcast(numbers), by).withColumn("v", F.format_string("%08d", "_number")).drop(by, "_number")
         .hint("rebalance", "v").write.mode("append").partitionBy("v").parquet(self.root))
        fs, jvm = self._fs()
        for value, version in numbered.items():
            self.note(version, notes[value])
            fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/{_MARKER}"), True).close()

    def schema_of_all(self) -> StructType:
        return StructType([*self.schema.fields, StructField("v", IntegerType())])

    def read_all(self) -> DataFrame | None:
        """The rows of all committed versions, each with its version ``v``."""
        found = self.versions()
        return self.spark.read.schema(self.schema_of_all()).parquet(self.root).filter(F.col("v").isin(found)) if found else None

    def note(self, version: int, text: str) -> None:
        """Leave a short text with a committed version; readers of the table don't see it."""
        fs, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/{_NOTE}"), True)
        out.write(bytearray(text.encode()))
        out.close()

    def notes(self) -> list[str]:
        """The notes of all committed versions that have one, in the order of the versions."""
        fs, jvm = self._fs()
        found = []
        for version in self.versions():
            path = jvm.org.apache.hadoop.fs.Path(f"{self.path(version)}/{_NOTE}")
            if fs.exists(path):
                stream = fs.open(path)
                found.append(bytes(stream.readAllBytes()).decode())
                stream.close()
        return found


class AppendLog:
    """An append-only table: one folder per batch, readers see committed batches only.

    Appending batch n writes ``<root>/batch=<n>``; re-running batch n finds
    it committed and does nothing, so replays never duplicate rows.  Each
    append writes only the new rows, however large the table has grown.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._folders = VersionedTable(spark, root)

    def path(self, batch: int) -> str:
        return f"{self.root}/batch={batch:08d}"

    def batches(self, below: int | None = None) -> list[int]:
        fs, jvm = self._folders._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("batch="):
                batch = int(name[len("batch="):])
                marker = jvm.org.apache.hadoop.fs.Path(f"{self.path(batch)}/{_MARKER}")
                if (below is None or batch < below) and fs.exists(marker):
                    found.append(batch)
        return sorted(found)

    def is_committed(self, batch: int) -> bool:
        fs, jvm = self._folders._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(batch)}/{_MARKER}")))

    def read(self, below: int | None = None) -> DataFrame:
        paths = [self.path(b) for b in self.batches(below)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame, batch: int) -> None:
        if not self.is_committed(batch):
            df.write.mode("overwrite").parquet(self.path(batch))
