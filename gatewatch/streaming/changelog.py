"""An append-only changelog of streaming aggregate updates, and its latest-value view.

Streaming aggregates run in update mode: every micro-batch emits the current value of each key
it touched. ``write_batch`` stores those rows under ``batch_id=<n>``, overwriting that folder if
the batch is replayed after a failure, so the sink is idempotent and the stream exactly-once.
``latest`` keeps, per key, the row of the highest batch, which is the key's current value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


class Changelog:
    def __init__(self, root: str):
        self.root = root

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"batch_id={batch_id}"))

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.root)

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Current value per key: the row from the latest batch that touched it."""
        df = self.rows(spark)
        values = [c for c in df.columns if c not in keys and c != "batch_id"]
        best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
