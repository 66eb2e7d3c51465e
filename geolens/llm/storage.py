"""Intermediate tables on shared storage.

A written table is computed once, has a known size for later joins, and survives the
loss of executors. Each gets a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geolens.sources.workspace import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet to a new shared folder and return them read back.

    The folder can be cleared once the results that build on it are written.
    """
    return _stored(df, f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Written tables that are needed only until the block ends, when their folder is deleted."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/corpus/scratch-{uuid.uuid4().hex}"
        self.tables = 0

    def __enter__(self) -> Scratch:
        return self

    def written(self, df: DataFrame, name: str) -> DataFrame:
        self.tables += 1
        return _stored(df, f"{self.folder}/{self.tables}-{name}")

    def __exit__(self, *error: object) -> None:
        if self.tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
