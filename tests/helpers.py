"""Builders of small Kafka-shaped inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gatewatch.sources.kafka import RECORD_SCHEMA

SEP = " ^^A "
BASE_TIME = dt.datetime(2025, 3, 14, 0, 0, tzinfo=dt.timezone.utc)


def log_line(ip="10.0.0.1", time="14/Mar/2025:08:00:05 +0800", request="GET /a HTTP/1.1", status="200",
             device="D1", latency="0.100", fields=None):
    """A 14-field access-log line (the values are made up for the test)."""
    parts = [ip, time, request, "-", status, "166", "-", device, "phone", "-", "os/iOS", "-", latency, latency]
    if fields is not None:
        parts = parts[:fields]
    return SEP.join(parts)


def records(spark, lines, start_offset=0, partition=0, arrival=BASE_TIME):
    """Kafka records holding ``lines`` (str or bytes; None for a null payload)."""
    rows = []
    for i, line in enumerate(lines):
        value = line.encode("utf-8") if isinstance(line, str) else line
        rows.append((None, value, "weblog", partition, start_offset + i,
                     arrival + dt.timedelta(seconds=i), 0))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    return df.withColumnRenamed("timestampType", "timestamp_type").withColumn("timestamp", F.col("timestamp"))
