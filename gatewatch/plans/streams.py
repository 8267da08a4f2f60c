"""Streaming jobs over a stored topic, run until the available input is consumed.

Each job streams the stored topic's files (the same plan reads a live topic through
``sources.kafka.read_kafka_stream``), checkpoints state and offsets below the shared folder, and
returns the final report read from its changelog or quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch import settings
from gatewatch.operators import geo, metrics
from gatewatch.plans import inputs
from gatewatch.sinks import tables as results
from gatewatch.sources import tables
from gatewatch.sources.files import LINE_ID
from gatewatch.sources.kafka import RECORD_ID
from gatewatch.streaming import app, jobs, lines


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.stored_topic_stream(spark, tables.table_path(tables_dir, "log_messages"))


def _lines(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stream the stored topic into a table of lines; return its folder."""
    root = settings.run_dir(spark, name)
    jobs.start_lines(_records(spark, tables_dir), root, copies=True).awaitTermination()
    return root


def _run(stream: jobs.StateStream, root: str) -> None:
    jobs.start(stream, root).awaitTermination()


def stream_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute request summary; every batch replaces the minutes that its requests belong to."""
    root = settings.run_dir(spark, "stream_request_summary")
    app.start_summary(_records(spark, tables_dir), root, lines.of_records, RECORD_ID, copies=True).awaitTermination()
    return results.read_table(spark, f"{root}/requests_minute")


def stream_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per local day, from one stored sketch for each day."""
    root = settings.run_dir(spark, "stream_daily_visitors")
    app.start_daily_visitors(_records(spark, tables_dir), root).awaitTermination()
    return app.daily_visitors(spark, root)


def stream_abnormal_ips(spark: SparkSession, tables_dir: str, delay: str = "30 hours") -> DataFrame:
    """Addresses above the per-minute threshold, from (minute, ip) counts kept in state."""
    root = _lines(spark, tables_dir, "stream_abnormal_ips")
    _run(jobs.StateStream("by_ip", jobs.ip_state(jobs.request_stream(spark, root, delay)), ["time", "ip"]), root)
    return jobs.final_abnormal(spark, root)


def stream_latency_percentiles(spark: SparkSession, tables_dir: str, delay: str = "30 hours") -> DataFrame:
    """Exact per-minute percentiles from a per-minute latency histogram kept in state."""
    root = _lines(spark, tables_dir, "stream_latency_percentiles")
    _run(jobs.StateStream("latency", jobs.latency_state(jobs.request_stream(spark, root, delay)), ["time", "latency"]), root)
    return jobs.final_latency(spark, root)


def stream_traffic_by_location(spark: SparkSession, tables_dir: str, delay: str = "30 hours") -> DataFrame:
    """Requests per minute and location: (minute, ip) counts, located when the report is read."""
    root = _lines(spark, tables_dir, "stream_traffic_by_location")
    _run(jobs.StateStream("by_ip", jobs.ip_state(jobs.request_stream(spark, root, delay)), ["time", "ip"]), root)
    return jobs.final_locations(spark, root, inputs.ranges(spark, tables_dir))


def stream_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines, stored as they arrive, once per record."""
    return lines.rejects(spark, _lines(spark, tables_dir, "stream_rejected_lines"), RECORD_ID)


def _application(spark: SparkSession, tables_dir: str, name: str, located: bool = True) -> str:
    """Run the whole application over the stored topic; return the folder of its tables."""
    root = settings.run_dir(spark, name)
    lookup, small = geo.prepare_lookup(inputs.ranges(spark, tables_dir)) if located else (None, True)
    app.start_pipeline(_records(spark, tables_dir), root, lookup, small, copies=True).awaitTermination()
    return root


def streaming_log_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON body that the application published last for each minute."""
    return metrics.metric_bodies(app.published(spark, _application(spark, tables_dir, "streaming_log_metrics")))


def stream_metric_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric points that the application published last, with zeros for minutes without requests."""
    return app.published(spark, _application(spark, tables_dir, "stream_metric_push", located=False))


def stream_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All numbers in the five result tables that the application keeps."""
    return app.stored_values(spark, _application(spark, tables_dir, "stream_result_tables"))


def stream_file_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """requests_minute as rebuilt from archived lines that arrive as a stream, in any order and more than once."""
    root = settings.run_dir(spark, "stream_file_backfill")
    archive = jobs.parquet_stream(spark, tables.table_path(tables_dir, "access_lines"))
    app.start_summary(archive, root, lines.of_files, LINE_ID, copies=True).awaitTermination()
    return results.read_table(spark, f"{root}/requests_minute")


def backfill_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All numbers in the five result tables after archived lines were merged into those of the topic."""
    root = settings.run_dir(spark, "backfill_all_reports")
    lookup, small = geo.prepare_lookup(inputs.ranges(spark, tables_dir))
    app.start_pipeline(_records(spark, tables_dir), root, lookup, small, copies=True).awaitTermination()
    archive = jobs.parquet_stream(spark, tables.table_path(tables_dir, "access_lines"))
    app.start_archive_merge(archive, root, lookup, small).awaitTermination()
    return app.stored_values(spark, root)
