"""Parsed log lines, stored by local day and batch.

The live application and backfills recompute minutes from this table. Days come first in its folders,
so a batch opens only the days that it touches, however many batches there were before.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import local_day, minute_start
from gatewatch.operators.parse import classify, decode_payload, filter_methods
from gatewatch.sinks import tables
from gatewatch.sources.files import LINE_ID, log_file_lines
from gatewatch.sources.kafka import RECORD_ID

# Rejected lines that state no time and have no time of arrival are kept under this day.
NO_DAY = dt.date(1970, 1, 1)

# The table of lines that a stream adds to, and the one for archived lines that are merged into its reports.
LINES, ARCHIVE = "lines", "archive_lines"


def _stored_form(lines: DataFrame) -> DataFrame:
    lines = lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    day = local_day(F.coalesce("ts", "arrival"), settings.ZONE_OFFSET_SECONDS)
    return lines.withColumn("day", F.coalesce(day, F.lit(NO_DAY)))


def of_records(records: DataFrame) -> DataFrame:
    """Requests and rejects of Kafka records, a batch or a stream of them."""
    decoded = decode_payload(records.filter("value IS NOT NULL"), keep=(*RECORD_ID, "timestamp"))
    return _stored_form(classify(filter_methods(decoded)))


def of_files(lines: DataFrame) -> DataFrame:
    """Requests and rejects of archived lines (file, line_no, value)."""
    parsed = classify(filter_methods(log_file_lines(lines)), keep=tuple(LINE_ID), arrival=None)
    return _stored_form(parsed.withColumn("arrival", F.lit(None).cast("timestamp")))


def days_of(rows: DataFrame) -> list[dt.date]:
    """The distinct values of column day."""
    return sorted(r["day"] for r in rows.select("day").distinct().collect())


def store(lines: DataFrame, root: str, batch_id: int, ids: list[str], copies: bool,
          table: str = LINES) -> tuple[DataFrame, bool]:
    """Add a batch of lines; return what was added, and whether the batch had been added before.

    ``ids`` identify a line. With ``copies``, lines can come more than once, and stored ones are left
    out. A copy states the same time, so only the batch's own days are searched for it.
    """
    spark, folder = lines.sparkSession, os.path.join(root, table)
    own = f"day=*/batch_id={batch_id}"
    again = tables.exists(spark, os.path.join(folder, own))
    if copies:
        lines = settings.stored(lines.distinct(), "incoming")
        known = tables.read_days(spark, folder, days_of(lines))
        if known is not None:
            lines = lines.join(known.where(F.col("batch_id") != batch_id).select(*ids), ids, "left_anti")
    lines = lines.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(folder))
    if not tables.exists(spark, os.path.join(folder, own)):
        return spark.createDataFrame([], lines.schema), again
    return spark.read.option("basePath", folder).schema(lines.schema).parquet(os.path.join(folder, own)), again


def touched_minutes(added: DataFrame, root: str, again: bool, table: str = LINES) -> DataFrame:
    """The minutes (time) of the requests in ``added``.

    If the batch runs ``again``, it may have died while it replaced whole days in the result tables.
    Then all minutes of these days are due.
    """
    if again:
        added = tables.read_days(added.sparkSession, os.path.join(root, table), days_of(added)) or added
    minutes = added.where("reason IS NULL").select(minute_start(F.col("ts")).alias("time")).distinct()
    return settings.stored(minutes, "minutes")


def of_minutes(spark: SparkSession, root: str, minutes: DataFrame) -> DataFrame:
    """All stored requests of ``minutes`` (time), which mustn't be empty, archived ones included."""
    first, last = minutes.agg(F.min("time"), F.max("time")).first()
    days = days_of(minutes.select(local_day(F.col("time"), settings.ZONE_OFFSET_SECONDS).alias("day")))
    sources = [tables.read_days(spark, os.path.join(root, table), days) for table in (LINES, ARCHIVE)]
    found = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), [x for x in sources if x is not None])
    found = found.where((F.col("ts") >= F.lit(first)) & F.col("reason").isNull())
    found = found.where(F.col("ts") < F.lit(last) + F.expr("INTERVAL 1 MINUTE")).withColumn("time", minute_start(F.col("ts")))
    return found.join(minutes, "time", "left_semi").drop("time", "day", "batch_id", "reason", "line")


def requests(spark: SparkSession, root: str) -> DataFrame:
    """All stored requests, with their local day."""
    return spark.read.parquet(os.path.join(root, LINES)).where("reason IS NULL").drop("reason", "line", "batch_id")


def rejects(spark: SparkSession, root: str, ids: list[str], table: str = LINES) -> DataFrame:
    """All quarantined lines with their reasons."""
    return spark.read.parquet(os.path.join(root, table)).where("reason IS NOT NULL").select(*ids, "line", "reason")
