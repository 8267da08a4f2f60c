"""Ingest-tracking jobs over the stored topic, broker end offsets and commit ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatewatch.operators import ingest
from gatewatch.plans import inputs
from gatewatch.sources import kafka, tables


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets read and records per Kafka partition."""
    return ingest.ingest_progress(inputs.records(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each partition's log end is ahead of what has been read."""
    return ingest.consumer_lag(ingest.ingest_progress(inputs.records(spark, tables_dir)),
                               tables.load(spark, tables_dir, "partition_end_offsets"))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's lag at every commit."""
    return ingest.consumer_lag_history(tables.load(spark, tables_dir, "offset_commits"),
                                       tables.load(spark, tables_dir, "partition_end_offsets"))


def resume_offsets(spark: SparkSession, tables_dir: str, group_id: str = "weblog_metrics",
                   from_start: bool = True) -> DataFrame:
    """Where each partition resumes for a consumer group after a stop."""
    return ingest.resume_offsets(inputs.records(spark, tables_dir),
                                 tables.load(spark, tables_dir, "offset_commits"),
                                 tables.load(spark, tables_dir, "partition_end_offsets"),
                                 group_id, from_start)


def resume_topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that are still to be processed after a stop, read from the computed offsets on."""
    start = kafka.starting_offsets_json(resume_offsets(spark, tables_dir))
    return kafka.read_log_records(kafka.read_from(inputs.records(spark, tables_dir), start))
