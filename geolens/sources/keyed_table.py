"""A Parquet table that streams update in place: one stored row per key, also after restarts.

Rows lie in buckets by one column. An update reads the buckets that it touches, merges the
changes into their rows and writes these buckets anew under the number of the update. The
newest folder of a bucket is its content, so reading never adds anything up. An update that
is repeated after a failure starts from the same older folders and replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str, buckets: int = 32):
        self.spark, self.path, self.schema, self.by, self.buckets = spark, path.rstrip("/"), schema, by, buckets
        self._fs = spark._jvm.org.apache.hadoop.fs
        self._own: dict[int, list[str]] = {}

    def _hadoop(self, path: str):
        path = self._fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, path: str) -> list[str]:
        fs, path = self._hadoop(path)
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.by), F.lit(self.buckets)).cast("int")

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """The newest complete folder of each bucket, of updates below `before` if given."""
        found: dict[int, str] = {}
        for update in sorted(int(n.split("=")[1]) for n in self._names(self.path) if n.startswith("update=")):
            folder = f"{self.path}/update={update}"
            names = self._names(folder) if before is None or update < before else []
            if "_SUCCESS" in names:
                found |= {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith(BUCKET)}
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # A row without a key only marks that its bucket was written.
        return self.spark.read.schema(self.schema).parquet(*folders).where(F.col(self.by).isNotNull())

    def rows(self) -> DataFrame:
        """The table as it is now."""
        return self._read(list(self._folders().values()))

    def update(self, number: int, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of all touched buckets by merge(their rows before this update, changes)."""
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        old = self._folders(before=number)
        merged = merge(self._read([old[b] for b in touched if b in old]), changes)
        marks = self.spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int")
        rows = merged.select(*self.schema.fieldNames(), self._bucket().alias(BUCKET)).unionByName(marks, allowMissingColumns=True)
        rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/update={number}")
        for b in touched:
            own = self._own.setdefault(b, [])
            own.append(f"{self.path}/update={number}/{BUCKET}={b}")
            # The folder before the newest stays, as a repeated update starts from it.
            while len(own) > 2:
                fs, path = self._hadoop(own.pop(0))
                fs.delete(path, True)
