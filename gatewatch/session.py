"""Spark settings for running the jobs over large inputs.

Everything here is a standard Spark setting; ``scale_settings`` only picks values from the input
size and the cluster's cores, and ``configure`` applies them to a session builder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MB = 1 << 20


def scale_settings(input_bytes: int, cores: int, target_partition_mb: int = 256,
                   max_shuffle_partitions: int = 100_000) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of raw input on ``cores`` executor cores.

    * Scan splits of ``target_partition_mb`` keep a task's input in executor memory.
    * Shuffles start with one partition per split (at least three per core, at most
      ``max_shuffle_partitions``, since blocks grow with their square; beyond it, partitions grow)
      and AQE coalesces them to the advisory size after partial aggregation shrinks the data.
    * AQE splits skewed partitions of joins and rebalances skewed aggregation inputs, so a key
      holding a large share of rows is spread over several tasks.
    * Visits merge within a task before they are shuffled.
    * Streaming state lives in RocksDB with changelog checkpoints, so state larger than memory
      spills to local disk and restarts replay only recent changes.
    """
    splits = max(1, input_bytes // (target_partition_mb * _MB))
    shuffle = int(min(max_shuffle_partitions, max(3 * cores, splits)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def configure(builder: SparkSession.Builder, input_bytes: int, cores: int, **kw) -> SparkSession.Builder:
    """Apply ``scale_settings`` to a session builder; ``.config`` calls made afterwards win."""
    for key, value in scale_settings(input_bytes, cores, **kw).items():
        builder = builder.config(key, value)
    return builder
