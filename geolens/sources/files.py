"""Headered CSV sources and sinks: sensor lists in, per-layer result folders out.

Every read applies an explicit schema and never infers types. Result folders are
written by Spark's committer, so a folder is complete only when its job
succeeded; rerunning with save mode 'overwrite' replaces a partial folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geolens import schemas

#: How written results spell a null, so that empty text stays empty text. Text that starts
#: with a backslash gets another one, so that no text is taken for a null.
NULL = "\\N"

SAVE_MODES = ("error", "errorifexists", "overwrite", "ignore")


def read_sensor_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One scan over all given CSV paths: sensor_id bigint, lon double, lat double."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("at least one sensor CSV path is required")
    return spark.read.schema(schemas.SENSOR_CSV).option("header", True).option("mode", "FAILFAST").csv(paths)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "error", null: str = "") -> str:
    """Headered, quoted CSV that keeps blanks around text; one data file only when asked."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", null)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def _each_text(df: DataFrame, change) -> DataFrame:
    """The frame with text that starts with a backslash changed."""
    text = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), change(F.col(c))).otherwise(F.col(c)) for c in text}) if text else df


def write_result(df: DataFrame, path: str, single_file: bool = False, mode: str = "error") -> str:
    """CSV that `read_csv` reads back unchanged, nulls and text alike."""
    return write_csv(_each_text(df, lambda c: F.concat(F.lit("\\"), c)), path, single_file, mode, NULL)


def read_csv(spark: SparkSession, paths: Sequence[str] | str, schema: T.StructType) -> DataFrame:
    """Results as `write_result` wrote them."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(paths)
    )
    return _each_text(rows, lambda c: F.substring(c, 2, 1 << 30))


def result_folder(base: str, layer_table: str, run_id: str) -> str:
    return f"{base.rstrip('/')}/{layer_table}_{run_id}"


def write_features(df: DataFrame, base: str, layer_table: str, run_id: str, single_file: bool = False, mode: str = "overwrite") -> str:
    """Write one layer's result as BASE/LAYER_RUNID."""
    return write_result(df, result_folder(base, layer_table, run_id), single_file, mode)


def layer_folders(spark: SparkSession, base: str, run_id: str, layer_tables: Sequence[str]) -> list[str]:
    """The result folder of each layer for exactly this run, or an error."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = [result_folder(base, table, run_id) for table in layer_tables]
    for folder in folders:
        path = hadoop.Path(folder)
        if not path.getFileSystem(conf).exists(path):
            raise FileNotFoundError(f"no result folder {folder}")
    return folders


def merge_results(spark: SparkSession, base: str, run_id: str, layer_tables: Sequence[str], single_file: bool = False) -> DataFrame:
    """Bag union of the run's per-layer folders, written as BASE/geographic_features.csv."""
    merged = read_csv(spark, layer_folders(spark, base, run_id, layer_tables), schemas.RESULT)
    out = f"{base.rstrip('/')}/geographic_features.csv"
    write_result(merged, out, single_file, mode="overwrite")
    return read_csv(spark, out, schemas.RESULT)
