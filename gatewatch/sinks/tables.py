"""Result tables that tolerate replays.

Report rows have a natural key (the minute, plus the address or location where present). A
replayed batch must not duplicate rows, and a failed write must fail the batch rather than let
the stream move on, so no error is caught here.

Parquet tables are partitioned by local day: the existing keys consulted for a batch, and the
partitions rewritten by a restatement, are only those of the days the batch touches.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatewatch import settings
from gatewatch.functions.timeutil import local_day


def _matches(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders that ``path``, maybe a pattern, stands for on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return [x.getPath().getName() for x in found or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (local, HDFS, object store); a pattern exists if anything matches it."""
    return bool(_matches(spark, path))


def stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """The days that a table partitioned by day has rows for, in order."""
    return sorted(dt.date.fromisoformat(x.removeprefix("day=")) for x in _matches(spark, os.path.join(path, "day=*")))


def read_days(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame | None:
    """The rows of ``days``, whose folders alone are opened; None if there are none."""
    folders = [os.path.join(path, f"day={d}") for d in sorted(set(days) & set(stored_days(spark, path)))]
    return spark.read.option("basePath", path).parquet(*folders) if folders else None


def _with_day(df: DataFrame, time_col: str, offset_seconds: int) -> DataFrame:
    return df.withColumn("day", local_day(F.col(time_col), offset_seconds))


def append_new_rows(df: DataFrame, path: str, keys: list[str], time_col: str = "time",
                    offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> int:
    """Append the rows whose key is not stored yet; return how many were appended.

    Only the stored partitions of the batch's days are read (a semi-join on the partition
    column lets dynamic partition pruning skip the rest).
    """
    spark = df.sparkSession
    batch = _with_day(df, time_col, offset_seconds).persist()
    try:
        if exists(spark, path):
            stored = spark.read.schema(batch.schema).parquet(path)
            days = batch.select("day").distinct()
            stored_keys = stored.join(days, "day", "left_semi").select(*keys, "day")
            new = batch.join(stored_keys, [*keys, "day"], "left_anti")
        else:
            new = batch
        n = new.count()
        if n:
            new.write.mode("append").partitionBy("day").parquet(path)
        return n
    finally:
        batch.unpersist()


def replace_windows(df: DataFrame, path: str, time_col: str = "time",
                    offset_seconds: int = settings.ZONE_OFFSET_SECONDS, staging: str | None = None) -> None:
    """Replace the stored rows of the windows present in ``df`` with ``df``'s rows.

    The affected days are rebuilt (stored rows of other windows kept), staged, then written with
    dynamic partition overwrite, so only those days' partitions change.
    """
    spark = df.sparkSession
    batch = _with_day(df, time_col, offset_seconds)
    if exists(spark, path):
        stored = spark.read.schema(batch.schema).parquet(path)  # a table without rows has no schema
        days = batch.select("day").distinct()
        kept = stored.join(days, "day", "left_semi").join(batch.select(time_col), time_col, "left_anti")
        rebuilt = kept.unionByName(batch.select(*kept.columns))
    else:
        rebuilt = batch
    staging = staging or settings.run_dir(spark, "staging")
    rebuilt.write.mode("overwrite").partitionBy("day").parquet(staging)
    (spark.read.schema(rebuilt.schema).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored result table without its partition column; one without rows needs its ``schema``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).drop("day")


def table_dir(spark: SparkSession, name: str) -> str:
    return os.path.join(settings.shared_dir(spark), "tables", name)
