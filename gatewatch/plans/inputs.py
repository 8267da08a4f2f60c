"""Typed inputs shared by the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators.parse import classify, decode_payload, dedupe_records, filter_methods, typed_requests
from gatewatch.sources import kafka, tables
from gatewatch.sources.files import log_file_lines
from gatewatch.sources.ranges import ip_range_table


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the stored Kafka topic, copies and null payloads included."""
    return kafka.normalize_records(tables.load(spark, tables_dir, "log_messages"))


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines of records with a payload, copies included, with their arrival time."""
    recs = records(spark, tables_dir).filter("value IS NOT NULL").select(
        "topic", "partition", "offset", "timestamp", "value")
    return decode_payload(recs, keep=("topic", "partition", "offset", "timestamp"))


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded lines, once per record id."""
    return dedupe_records(raw_lines(spark, tables_dir))


def classified(spark: SparkSession, tables_dir: str, mode: str = "substring") -> DataFrame:
    """Method-filtered lines with typed fields and reject reason, once per record id.

    Records are parsed before copies are dropped: parsing is narrow, so the de-duplicating
    shuffle moves parsed columns rather than raw payloads.
    """
    return dedupe_records(classify(filter_methods(raw_lines(spark, tables_dir), mode)))


REQUEST_FIELDS = ("ts", "ip", "method", "path", "status", "device_id", "latency", "arrival")


def requests(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = REQUEST_FIELDS,
             keep_id: bool = False, fields: dict[str, int] | None = None) -> DataFrame:
    """Typed requests of the Kafka topic (the rows every report counts), with ``columns``.

    ``fields`` adds further log fields as text: column name to position in the line.

    Copies of a record are exact, so de-duplicating the record id together with the requested
    columns is a hash ``distinct``: partial aggregation map-side, a shuffle of only those columns,
    and no sort.
    """
    ids, fields = ["topic", "partition", "offset"], fields or {}
    parsed = typed_requests(classify(filter_methods(raw_lines(spark, tables_dir)), more=fields))
    out = parsed.select(*ids, *columns, *fields).distinct()
    return out if keep_id else out.drop(*ids)


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_file_lines(tables.load(spark, tables_dir, "access_lines"))


def file_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(filter_methods(file_lines(spark, tables_dir)), keep=("file", "line_no"), arrival=None)


def ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ip_range_table(tables.load(spark, tables_dir, "ip_range_lines"))
