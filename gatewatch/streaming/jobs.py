"""Streaming report jobs.

``start_lines`` parses a topic into a table of requests; each report streams that table with a
watermark on the logged time. Use these for one report at a time. ``streaming.app`` keeps all result
tables, and has no watermark.

State is kept at the finest grain each report needs, e.g. (minute, ip) for abnormal addresses:
update mode then emits exact running values for every touched key, and the per-minute
roll-up is a cheap batch step over the changelog. Nothing in the state
grows with the number of requests of one minute, only with its distinct keys, and the watermark
evicts closed minutes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gatewatch import settings
from gatewatch.operators import geo, latency, traffic
from gatewatch.functions.text import strip_controls, strip_line_ends
from gatewatch.operators.parse import decode_payload
from gatewatch.sources.kafka import RECORD_ID, normalize_records
from gatewatch.streaming import app, lines
from gatewatch.streaming.changelog import Changelog, ensure_dir

# Event-time watermark. State is kept for every open window up to this delay, so it bounds state
# size; a request later than this stays in the table of requests, but out of the report.
# Pass a delay above the input's worst lateness to make a stream equal a full batch recomputation.
DEFAULT_DELAY = "10 minutes"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of Parquet files.

    ``path`` is a folder or a glob; a single file is turned into a one-file glob, since the file
    source lists folders and patterns.
    """
    schema = spark.read.parquet(path).schema
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stored_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Kafka-shaped records from Parquet files of a stored topic.

    Use ``sources.kafka.read_kafka_stream`` for a live topic.
    """
    return normalize_records(parquet_stream(spark, path, max_files_per_trigger))


def _window(seconds: int = 60):
    """Tumbling event-time window of ``seconds`` on ``ts``."""
    return F.window("ts", f"{seconds} seconds")


def errors_state(req: DataFrame) -> DataFrame:
    errors = req.filter(F.col("status") >= settings.ERROR_FLOOR)
    out = errors.groupBy(_window().alias("w"), "status").agg(F.count(F.lit(1)).alias("n"))
    return out.select(F.col("w.start").alias("time"), "status", "n")


def ip_state(req: DataFrame) -> DataFrame:
    """Running counts per (minute, ip)."""
    out = req.groupBy(_window().alias("w"), "ip").agg(F.count(F.lit(1)).alias("frequency"))
    return out.select(F.col("w.start").alias("time"), "ip", "frequency")


def latency_state(req: DataFrame) -> DataFrame:
    """Latency histogram per minute: rows per (minute, latency)."""
    with_lat = req.filter(F.col("latency").isNotNull())
    out = with_lat.groupBy(_window().alias("w"), "latency").agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(F.col("w.start").alias("time"), "latency", "cnt")


@dataclass
class StateStream:
    """A running aggregate written to a changelog, with the keys of its latest-value view."""

    name: str
    frame: DataFrame
    keys: list[str]


def start(stream: StateStream, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` in update mode into ``<root>/<name>`` with its own checkpoint."""
    log = Changelog(os.path.join(root, stream.name, "changelog"))
    writer = (stream.frame.writeStream.outputMode("update").queryName(f"{stream.name}_{os.path.basename(root)}")
              .option("checkpointLocation", os.path.join(root, stream.name, "checkpoint"))
              .foreachBatch(log.write_batch))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def latest(spark: SparkSession, root: str, stream_name: str, keys: list[str]) -> DataFrame:
    return Changelog(os.path.join(root, stream_name, "changelog")).latest(spark, keys)


def final_abnormal(spark: SparkSession, root: str, threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    return traffic.abnormal_ips(latest(spark, root, "by_ip", ["time", "ip"]), threshold)


def final_latency(spark: SparkSession, root: str) -> DataFrame:
    return latency.percentiles_from_histogram(latest(spark, root, "latency", ["time", "latency"]), ["time"])


def final_locations(spark: SparkSession, root: str, ranges: DataFrame) -> DataFrame:
    located = geo.locate_rows(latest(spark, root, "by_ip", ["time", "ip"]), ranges)
    return located.groupBy("time", F.col("location").alias("province")).agg(
        F.sum("frequency").alias("uv"), F.count(F.lit(1)).alias("distinct_ips"))


def line_stream_union(records: DataFrame, file_lines: DataFrame) -> DataFrame:
    """One stream of (source, origin, line) from a Kafka record stream and an archive line
    stream (``sources.files.stream_log_folder``). A line present in both sources appears twice."""
    kafka_lines = decode_payload(records.filter(F.col("value").isNotNull())).select(
        F.lit("kafka").alias("source"),
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("origin"),
        "line")
    files = file_lines.filter(strip_controls(F.col("value")) != "").select(
        F.lit("file").alias("source"), F.concat_ws(":", "file", F.col("line_no").cast("string")).alias("origin"),
        strip_line_ends(F.col("value")).alias("line"))
    return kafka_lines.unionByName(files)


LINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("ip", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("device_id", T.StringType()), T.StructField("latency", T.DoubleType()),
    T.StructField("arrival", T.TimestampType()), T.StructField("reason", T.StringType()),
])


def start_lines(records: DataFrame, root: str, copies: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Parse a topic once into the table ``<root>/lines`` of requests and rejects, each record once."""
    def process(batch: DataFrame, batch_id: int) -> None:
        lines.store(lines.of_records(batch), root, batch_id, RECORD_ID, copies)

    return app.start(records, root, process, trigger)


def request_stream(spark: SparkSession, root: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Stream the requests of ``<root>/lines``, with the event-time watermark of the reports."""
    path = os.path.join(root, "lines")
    ensure_dir(spark, path)
    return spark.readStream.schema(LINE_SCHEMA).parquet(path).filter("reason IS NULL").drop("reason").withWatermark("ts", delay)
