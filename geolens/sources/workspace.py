"""Where jobs keep the tables and folders they write: a shared folder on the cluster.

The root is the session's checkpoint folder (`spark.checkpoint.dir`), which a
cluster points at shared storage, so written tables double as lineage cuts and
survive the loss of executors. Only a local-mode session without that setting
gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="geolens-checkpoints-")
    sc.setCheckpointDir(root)
    return root


class Workspace:
    """Tables as Parquet folders under one root, registered in a session database."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "geolens"):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = (root or checkpoint_root(spark) + "/geolens").rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/catalog'")

    def new_path(self, name: str) -> str:
        """A folder for one write of the table; readers of earlier writes keep theirs."""
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.root}/tables/{name}/{uuid.uuid4().hex}"

    def folder(self, *names: str) -> str:
        for n in names:
            if not _NAME.match(n):
                raise ValueError(f"bad folder name {n!r}")
        return "/".join([self.root, *names])

    def exists(self, path: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        path = self.new_path(name)
        df.write.parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{path}'")
        return self.spark.table(self.qualified(name))

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Drop and re-create `name` from the rows of `df`, whatever its earlier schema."""
        return self._write(df, name)

    def create_table(self, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty typed table unless it exists."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return self._write(self.spark.createDataFrame([], schema), name)
        return self.table(name)

    def append_table(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows matched to the table's columns by name and cast to their types."""
        target = self.table(name).schema
        missing = [f.name for f in target if f.name not in df.columns]
        if missing:
            raise ValueError(f"source lacks target columns {missing}")
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
        rows.write.insertInto(self.qualified(name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))
