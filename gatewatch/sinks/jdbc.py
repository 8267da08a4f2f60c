"""JDBC result tables: append rows whose natural key is not stored yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_new_rows_jdbc(df: DataFrame, url: str, table: str, keys: list[str], time_col: str = "time",
                         properties: dict[str, str] | None = None, batch_size: int = 1000,
                         num_partitions: int = 8) -> int:
    """Append rows of ``df`` whose key is absent from ``table``; return how many were written.

    Existing keys are read only for the batch's time span (the bounds are pushed into the JDBC
    query). Rows are written in batched inserts, one transaction per partition; a failure fails
    the call, so a stream does not commit its offsets past lost rows. A database unique key on
    the natural key additionally guards against task retries.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    bounds = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return 0
    try:
        stored = spark.read.jdbc(url, table, properties=props).filter(
            F.col(time_col).between(bounds["lo"], bounds["hi"])).select(*keys)
        new = df.join(stored, keys, "left_anti")
    except Exception as err:
        if "does not exist" not in str(err).lower() and "not found" not in str(err).lower():
            raise
        new = df
    new = new.persist()
    try:
        n = new.count()
        if n:
            (new.repartition(num_partitions).write.mode("append")
             .option("batchsize", str(batch_size)).jdbc(url, table, properties=props))
        return n
    finally:
        new.unpersist()
