"""Kafka records: the record schema, batch and streaming readers, and redelivery handling."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of Spark's Kafka source that the jobs use.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID = ["topic", "partition", "offset"]


def kafka_options(
    servers: str,
    topic: str,
    from_start: bool = True,
    max_per_trigger: int | None = None,
    starting_offsets: str | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    Without a checkpoint the stream starts at the earliest offsets when ``from_start`` is set,
    else at the latest, or at ``starting_offsets`` (Kafka source JSON, see ``starting_offsets_json``)
    when given. Offsets that are no longer on the broker fail the job, unless ``fail_on_data_loss``
    is off: then they are skipped. ``min_partitions`` splits
    large offset ranges into more tasks than there are Kafka partitions, so a hot partition is
    read by several tasks.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets or ("earliest" if from_start else "latest"),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def starting_offsets_json(offsets: DataFrame) -> str:
    """``starting_offsets`` for ``kafka_options`` from rows (topic, partition, start_offset), one for each partition.

    ``operators.ingest.resume_offsets`` computes such rows.
    """
    start: dict[str, dict[str, int]] = {}
    for r in offsets.select("topic", "partition", "start_offset").collect():
        start.setdefault(r["topic"], {})[str(r["partition"])] = r["start_offset"]
    return json.dumps(start)


def read_from(records: DataFrame, starting_offsets: str) -> DataFrame:
    """The records of a stored topic from ``starting_offsets`` on, as the Kafka source would read them.

    Takes the same text as the Kafka source (see ``starting_offsets_json``), with offsets of 0 or more.
    Partitions that it doesn't name are not read. The least offset reaches the scan as a filter.
    """
    rows = [(topic, int(partition), offset) for topic, own in json.loads(starting_offsets).items() for partition, offset in own.items()]
    starts = records.sparkSession.createDataFrame(rows, "topic string, partition int, start_offset long")
    wanted = records.where(F.col("offset") >= min((x[2] for x in rows), default=0)).join(F.broadcast(starts), ["topic", "partition"])
    return wanted.where("offset >= start_offset").select(*records.columns)


def read_kafka(spark: SparkSession, servers: str, topic: str, **kw) -> DataFrame:
    """Batch read of a Kafka topic (needs the spark-sql-kafka connector on the classpath)."""
    return spark.read.format("kafka").options(**kafka_options(servers, topic, **kw)).load()


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **kw) -> DataFrame:
    """Streaming read of a Kafka topic, capped at ``max_per_trigger`` records per micro-batch."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **kw)).load()


def normalize_records(raw: DataFrame) -> DataFrame:
    """Kafka-shaped rows from either the Kafka source or a stored copy of a topic.

    A stored copy may name the timestamp type ``timestamp_type``; both forms are accepted.
    """
    cols = set(raw.columns)
    ts_type = "timestampType" if "timestampType" in cols else "timestamp_type"
    return raw.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col(ts_type).cast("int").alias("timestamp_type"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record id (topic, partition, offset): redelivered copies count once.

    Copies are exact, so ``distinct`` over the record's columns keeps one of each: a hash
    aggregation whose shuffle is keyed by whole records (so never skewed), with copies dropped
    map-side first.
    """
    return records.distinct()


def read_log_records(records: DataFrame) -> DataFrame:
    """Records with a payload, once each, with their metadata unchanged."""
    kept = records.filter(F.col("value").isNotNull()).select("topic", "partition", "offset", "timestamp", "value")
    return distinct_records(kept)
