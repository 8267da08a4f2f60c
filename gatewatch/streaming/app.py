"""The live application: one stream that keeps every result table and metric up to date.

Each micro-batch of records is parsed once and stored (see ``lines``). Then every report recomputes the
minutes that the batch touched, from the stored requests, and replaces them in its result table; the
points of those minutes are published. So a late request corrects its own minute however late it
is, no watermark drops anything, and a batch that runs again after a failure leaves the same tables.
With the trigger ``availableNow`` the same stream is a batch job that resumes where it stopped.

Tables below ``root``, partitioned by local day: lines (requests and rejects), requests_minute,
latency, abnormal_ip, uv_province, minute_sketches, uv_day, and points as they were published.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatewatch import settings
from gatewatch.functions.ip import ip_to_number
from gatewatch.functions.timeutil import local_day
from gatewatch.operators import geo, latency, metrics, traffic, visitors
from gatewatch.sinks import tables
from gatewatch.sinks.http import push_metrics
from gatewatch.sources.files import LINE_ID, read_log_folder
from gatewatch.sources.kafka import RECORD_ID
from gatewatch.streaming import lines

RESULT_TABLES = ("requests_minute", "latency", "uv_day", "abnormal_ip", "uv_province")


def update_tables(spark: SparkSession, root: str, minutes: DataFrame, lookup: DataFrame | None = None,
                  broadcast: bool = True) -> DataFrame:
    """Recompute ``minutes`` (time) in every result table; return the metric points that changed."""
    touched = settings.stored(lines.of_minutes(spark, root, minutes), "touched")
    by_ip = settings.stored(traffic.requests_by_ip(touched), "by_ip")
    reports = {
        "requests_minute": traffic.request_summary(touched),
        "latency": latency.exact_percentiles(traffic.with_window(touched, 60), ["time"]),
        "abnormal_ip": traffic.abnormal_ips(by_ip),
        "minute_sketches": visitors.window_sketches(touched, 60),
    }
    if lookup is not None:
        located = geo.locate(by_ip.withColumn("ip_num", ip_to_number(F.col("ip"))), lookup, broadcast=broadcast)
        reports["uv_province"] = located.groupBy("time", F.col("location").alias("province")).agg(
            F.sum("frequency").alias("uv"), F.count(F.lit(1)).alias("distinct_ips"))
    for name, rows in reports.items():
        tables.replace_windows(rows, os.path.join(root, name))

    # A day's running estimate changes from its first touched minute on, but often not at all.
    days = lines.days_of(minutes.select(local_day(F.col("time"), settings.ZONE_OFFSET_SECONDS).alias("day")))
    sketches, path = tables.read_days(spark, os.path.join(root, "minute_sketches"), days), os.path.join(root, "uv_day")
    daily, known = visitors.running_daily_estimate(sketches).drop("day"), tables.read_days(spark, path, days)
    if known is not None:
        daily = daily.join(known, daily.columns, "left_anti")
    daily = settings.stored(daily, "uv_day")
    tables.replace_windows(daily, path)
    return metrics.minute_points(touched).unionByName(metrics.to_points(daily, {"uv": "uvTotal"}))


def _latest(points: DataFrame) -> DataFrame:
    values = [c for c in metrics.POINT_COLUMNS if c not in ("metric", "timestamp")]
    newest = points.groupBy("metric", "timestamp").agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return newest.select("metric", "timestamp", "v.*").select(*metrics.POINT_COLUMNS)


def published(spark: SparkSession, root: str) -> DataFrame:
    """The latest published value of every metric and minute."""
    return _latest(spark.read.parquet(os.path.join(root, "points")))


def silent_points(spark: SparkSession, root: str, touched: list[dt.date], batch_id: int) -> DataFrame:
    """Points of minutes without requests, as far as a batch that touched these days changed them.

    Between the first and the last request, a silent minute has zeros and the day's visitors so far.
    A batch can lengthen that span, or change the visitors before a silent minute. Either way this
    concerns the touched days, and the silence up to the next days with requests on both sides.
    """
    folder = os.path.join(root, "requests_minute")
    active = tables.stored_days(spark, folder)
    first, last = tables.read_days(spark, folder, [active[0], active[-1]]).agg(F.min("time"), F.max("time")).first()
    ranges = [(max((x for x in active if x < d), default=d), min((x for x in active if x > d), default=d)) for d in touched]
    days = sorted({a + dt.timedelta(i) for a, b in ranges for i in range((b - a).days + 1)})

    midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 - settings.ZONE_OFFSET_SECONDS)
    minutes = F.sequence(midnight, midnight + F.expr("INTERVAL 1439 MINUTES"), F.expr("INTERVAL 1 MINUTE"))
    grid = spark.createDataFrame([(d,) for d in days], "day date").select("day", F.explode(minutes).alias("time"))
    seen = tables.read_days(spark, os.path.join(root, "uv_day"), days).select("time", "uv")
    so_far = Window.partitionBy("day").orderBy("time")
    dense = grid.where(F.col("time").between(F.lit(first), F.lit(last))).join(seen, "time", "left").select(
        "time", "uv", F.coalesce(F.last("uv", ignorenulls=True).over(so_far), F.lit(0)).alias("uvTotal"))
    zeros = ("pv_min", "errcounts", "uv_Min", "abnormalIPCounts")
    silent = dense.where("uv IS NULL").select("time", "uvTotal", *[F.lit(0).alias(x) for x in zeros])
    points = metrics.to_points(silent, {x: x for x in (*zeros, "uvTotal")})
    known = tables.read_days(spark, os.path.join(root, "points"), days)
    if known is None:
        return points
    known = _latest(known.where(F.col("batch_id") != batch_id)).select("metric", "timestamp", "value")
    return points.join(known, ["metric", "timestamp", "value"], "left_anti")


def _publish(points: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store the points of a batch by day, and return them."""
    folder = os.path.join(root, "points")
    day = local_day(F.timestamp_seconds("timestamp"), settings.ZONE_OFFSET_SECONDS)
    points = points.withColumns({"day": day, "batch_id": F.lit(batch_id).cast("long")})
    (points.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(folder))
    own = os.path.join(folder, f"day=*/batch_id={batch_id}")
    return points.sparkSession.read.option("basePath", folder).schema(points.schema).parquet(own)


def start_pipeline(records: DataFrame, root: str, lookup: DataFrame | None = None, broadcast: bool = True,
                   url: str | None = None, transport: Callable[[str, str], int] | None = None,
                   copies: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Start the application on a stream of Kafka ``records``.

    ``lookup`` and ``broadcast`` come from ``geo.prepare_lookup``; without them there is no
    uv_province. Changed points go to ``url`` (or ``transport``), at least once. ``copies`` says that
    records can come more than once, as in a stored copy of a topic.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added, again = lines.store(lines.of_records(batch), root, batch_id, RECORD_ID, copies)
        minutes = lines.touched_minutes(added, root, again)
        if minutes.isEmpty():
            return
        points = settings.stored(update_tables(spark, root, minutes, lookup, broadcast), "points")
        days = lines.days_of(minutes.select(local_day(F.col("time"), settings.ZONE_OFFSET_SECONDS).alias("day")))
        points = _publish(points.unionByName(silent_points(spark, root, days, batch_id)), root, batch_id)
        if url is not None or transport is not None:
            push_metrics(metrics.metric_bodies(points), url or "", transport)

    return start(records, root, process, trigger)


def start_archive_merge(archive: DataFrame, root: str, lookup: DataFrame | None = None, broadcast: bool = True,
                        trigger: dict | None = None) -> StreamingQuery:
    """Merge a stream of archived lines (file, line_no, value) into all result tables of the application.

    The minutes of archived requests are recomputed from these and the application's own. Lines that were
    merged before, from whatever batch, aren't counted again; ``lines.rejects`` gives the rejected ones. Run
    it while the application is stopped, since both replace days of the same tables. Published points stay
    as they are.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        added, again = lines.store(lines.of_files(batch), root, batch_id, LINE_ID, True, lines.ARCHIVE)
        minutes = lines.touched_minutes(added, root, again, lines.ARCHIVE)
        if not minutes.isEmpty():
            update_tables(batch.sparkSession, root, minutes, lookup, broadcast)

    return start(archive, root, process, trigger, "archive_checkpoint")


def start(stream: DataFrame, root: str, process: Callable[[DataFrame, int], None], trigger: dict | None = None,
          checkpoint: str = "checkpoint") -> StreamingQuery:
    """Run ``process`` on each micro-batch, resuming from the checkpoint below ``root``."""
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", os.path.join(root, checkpoint))
            .trigger(**(trigger or {"availableNow": True})).start())


def start_summary(stream: DataFrame, root: str, parse: Callable[[DataFrame], DataFrame], ids: list[str],
                  copies: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Keep table requests_minute alone, and the lines behind it.

    ``parse`` turns each micro-batch into lines (see ``lines``) that ``ids`` identify.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        added, again = lines.store(parse(batch), root, batch_id, ids, copies)
        minutes = lines.touched_minutes(added, root, again)
        if not minutes.isEmpty():
            rows = traffic.request_summary(lines.of_minutes(batch.sparkSession, root, minutes))
            tables.replace_windows(rows, os.path.join(root, "requests_minute"))

    return start(stream, root, process, trigger)


def start_file_backfill(files: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep requests_minute of archived log files, from a stream of their paths (``sources.files.new_log_files``)."""
    def read(batch: DataFrame) -> DataFrame:
        return lines.of_files(read_log_folder(batch.sparkSession, [r["path"] for r in batch.select("path").collect()]))

    return start_summary(files, root, read, LINE_ID, copies=True, trigger=trigger)


def start_daily_visitors(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep one sketch of distinct devices per local day in table day_sketches.

    Merging a sketch twice changes nothing, so neither copies nor repeated batches matter.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        midnight = F.timestamp_seconds(F.unix_date("day").cast("long") * 86400 - settings.ZONE_OFFSET_SECONDS)
        days = lines.of_records(batch).where("reason IS NULL").groupBy(midnight.alias("time")).agg(
            F.hll_sketch_agg("device_id", settings.SKETCH_LG_K).alias("sketch"))
        visitors.merge_sketches(settings.stored(days, "day_sketches"), os.path.join(root, "day_sketches"))

    return start(records, root, process, trigger)


def daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per local day, from the stored sketches."""
    stored = spark.read.parquet(os.path.join(root, "day_sketches"))
    return stored.select("day", F.hll_sketch_estimate("sketch").alias("uv"))


def stored_values(spark: SparkSession, root: str) -> DataFrame:
    """Every number in the result tables as a row: table_name, time, item, measure, value.

    ``item`` is the row's address or province, and empty in the other tables.
    """
    items, parts = {"abnormal_ip": "ip", "uv_province": "province"}, []
    for name in RESULT_TABLES:
        path = os.path.join(root, name)
        if tables.stored_days(spark, path):
            rows = tables.read_table(spark, path)
            rows = rows.withColumnRenamed(items[name], "item") if name in items else rows.withColumn("item", F.lit(""))
            measures = [c for c in rows.columns if c not in ("time", "item")]
            rows = rows.select("time", "item", *[F.col(c).cast("double") for c in measures]).unpivot(["time", "item"], measures, "measure", "value")
            parts.append(rows.where("value IS NOT NULL").select(F.lit(name).alias("table_name"), "time", "item", "measure", "value"))
    none = spark.createDataFrame([], "table_name string, time timestamp, item string, measure string, value double")
    for rows in parts:
        none = none.unionByName(rows)
    return none
