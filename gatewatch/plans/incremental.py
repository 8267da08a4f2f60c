"""Batch jobs that correct stored result tables: from archived log files, and after late requests.

``streaming.app`` with the trigger ``availableNow`` is the job that appends new minutes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import local_day
from gatewatch.operators import visitors
from gatewatch.operators.restate import late_minutes
from gatewatch.plans import reports
from gatewatch.sinks import tables
from gatewatch.sources.files import new_log_files
from gatewatch.streaming import app


# Midnight of 2025-03-15 in the reports' zone.
CUTOFF = dt.datetime(2025, 3, 14, 16, 0, tzinfo=dt.timezone.utc)


def result_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored requests_minute table after a job that had written the minutes before ``CUTOFF``
    appends the whole report, twice: each minute is there once."""
    report = settings.stored(reports.minute_request_report(spark, tables_dir), "report")
    path = settings.run_dir(spark, "requests_minute")
    for rows in (report.filter(F.col("time") < F.lit(CUTOFF)), report, report):
        tables.append_new_rows(rows, path, ["time"])
    return tables.read_table(spark, path).select(*reports.SUMMARY_COLUMNS)


def backfill_from_folder(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Add the archived log files that are new in ``folder`` to ``<store>/requests_minute``, and return it.

    Minutes are rebuilt from all lines stored so far, so they may be spread over files and runs. Rejected
    lines are kept too: ``streaming.lines.rejects`` gives them with file, line number and reason.
    """
    app.start_file_backfill(new_log_files(spark, folder), store).awaitTermination()
    return tables.read_table(spark, os.path.join(store, "requests_minute"))


def restate_late(requests: DataFrame, store: str, delay_seconds: int = 600) -> DataFrame:
    """Overwrite the minutes changed by late requests in ``<store>/requests_minute`` and the
    affected local days in ``<store>/uv_day``; return the restated minutes with late counts."""
    affected = settings.materialize(late_minutes(requests, delay_seconds))
    tables.replace_windows(affected.drop("late"), os.path.join(store, "requests_minute"))
    days = affected.select(local_day(F.col("time"), settings.ZONE_OFFSET_SECONDS).alias("day")).distinct()
    of_days = requests.withColumn("day", local_day(F.col("ts"), settings.ZONE_OFFSET_SECONDS)).join(days, "day", "left_semi")
    tables.replace_windows(visitors.daily_visitors(of_days.drop("day")), os.path.join(store, "uv_day"))
    return affected
