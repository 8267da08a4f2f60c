"""Streaming reports equal the batch reports, also across a restart from the checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import minute_start
from gatewatch.operators import geo, latency, metrics, traffic, visitors
from gatewatch.operators.parse import rejected_lines, typed_requests
from gatewatch.plans import inputs, reports, streams
from gatewatch.sinks import tables
from gatewatch.sources import kafka
from gatewatch.sources.files import LINE_ID
from gatewatch.sources.kafka import RECORD_ID
from gatewatch.streaming import app, jobs, lines
from tests.compare import normalized


def _rows(df, cols):
    return normalized([tuple(r) for r in df.select(*cols).collect()], cols, cols)


def test_stream_summary_equals_batch(spark, odd):
    batch = reports.minute_request_report(spark, odd)
    stream = streams.stream_request_summary(spark, odd)
    assert _rows(stream, batch.columns) == _rows(batch, batch.columns)


def test_stream_latency_and_locations_equal_batch(spark, odd):
    for s, b in [(streams.stream_latency_percentiles, reports.minute_latency_report),
                 (streams.stream_traffic_by_location, reports.province_traffic_report)]:
        want = b(spark, odd)
        assert _rows(s(spark, odd), want.columns) == _rows(want, want.columns)


def _with_silence(spark, tables_dir):
    """The batch report's points, with those of minutes without requests."""
    dense = reports.dense_request_summary(spark, tables_dir).where("pv_minute = 0")
    zeros = {"pv_minute": "pv_min", "errs_minute": "errcounts", "uv_minute": "uv_Min", "none": "abnormalIPCounts", "uv_day": "uvTotal"}
    return reports.metric_push_report(spark, tables_dir).unionByName(metrics.to_points(dense.withColumn("none", F.lit(0)), zeros))


def test_application_publishes_the_batch_metric_points(spark, odd):
    import json

    bodies = streams.streaming_log_metrics(spark, odd).collect()
    streamed = sorted((p["timestamp"], p["metric"], round(p["value"], 6))
                      for b in bodies for p in json.loads(b.body))
    batch = sorted((r.timestamp, r.metric, round(r.value, 6))
                   for r in _with_silence(spark, odd).collect())
    assert streamed == batch
    assert all(b.n_points == len(json.loads(b.body)) for b in bodies)


def test_stream_union_of_topic_and_archive(spark, odd, tmp_path):
    folder = tmp_path / "archive"
    folder.mkdir()
    # A made-up archive file of two log lines.
    (folder / "a.log").write_text("10.0.0.1 ^^A x\n10.0.0.2 ^^A y\n")
    from gatewatch.sources.files import stream_log_folder

    records = jobs.stored_topic_stream(spark, os.path.join(odd, "log_messages.parquet"))
    root = settings.run_dir(spark, "union")
    (jobs.line_stream_union(records, stream_log_folder(spark, str(folder))).writeStream.format("parquet")
     .option("path", os.path.join(root, "out")).option("checkpointLocation", os.path.join(root, "ck"))
     .trigger(availableNow=True).start().awaitTermination())
    out = spark.read.parquet(os.path.join(root, "out"))
    stored = spark.read.parquet(os.path.join(odd, "log_messages.parquet"))
    assert out.filter("source = 'kafka'").count() == stored.filter("value IS NOT NULL").count()
    assert out.filter("source = 'file'").count() == 2


def _arriving(table, tmp_path, order, parts=4):
    """Write ``table`` in the given order as files that arrive one by one; yields the folder after each."""
    src, live = str(tmp_path / "all"), str(tmp_path / "live")
    table.repartitionByRange(parts, order).write.parquet(src)
    os.makedirs(live)
    for i, f in enumerate(sorted(f for f in os.listdir(src) if f.endswith(".parquet"))):
        os.utime(os.path.join(src, f), (1_700_000_000 + i, 1_700_000_000 + i))
        os.link(os.path.join(src, f), os.path.join(live, f))
        yield i, live


def test_late_requests_count_however_they_arrive(spark, odd, tmp_path):
    summary, visitors = settings.run_dir(spark, "summary"), settings.run_dir(spark, "visitors")
    for _, live in _arriving(spark.read.parquet(os.path.join(odd, "log_messages.parquet")), tmp_path, "partition"):
        records = jobs.stored_topic_stream(spark, live)
        app.start_summary(records, summary, lines.of_records, RECORD_ID, copies=True).awaitTermination()
        app.start_daily_visitors(records, visitors).awaitTermination()
    want = reports.minute_request_report(spark, odd)
    assert _rows(tables.read_table(spark, os.path.join(summary, "requests_minute")), want.columns) == _rows(want, want.columns)
    exact = {r.day: r.uv for r in reports.exact_daily_visitors(spark, odd).collect()}
    approx = {r.day: r.uv for r in app.daily_visitors(spark, visitors).collect()}
    assert exact.keys() == approx.keys() and all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_archived_files_count_however_they_arrive(spark, odd, tmp_path):
    root = settings.run_dir(spark, "archive")
    table = spark.read.parquet(os.path.join(odd, "access_lines.parquet"))
    # Every line comes twice, and minutes are spread over batches.
    for _, live in _arriving(table.union(table), tmp_path, "line_no", 3):
        app.start_summary(jobs.parquet_stream(spark, live), root, lines.of_files, LINE_ID, copies=True).awaitTermination()
    want = reports.log_file_backfill(spark, odd)
    assert _rows(tables.read_table(spark, os.path.join(root, "requests_minute")), want.columns) == _rows(want, want.columns)


def test_archived_lines_merge_into_all_tables(spark, odd, tmp_path):
    """Each table holds its report over the topic and the archive together, also when files come again."""
    root = settings.run_dir(spark, "merged")
    lookup, small = geo.prepare_lookup(inputs.ranges(spark, odd))
    records = jobs.stored_topic_stream(spark, os.path.join(odd, "log_messages.parquet"))
    app.start_pipeline(records, root, lookup, small, copies=True).awaitTermination()
    table = spark.read.parquet(os.path.join(odd, "access_lines.parquet"))
    for _, live in _arriving(table.union(table), tmp_path, "line_no", 2):
        app.start_archive_merge(jobs.parquet_stream(spark, live), root, lookup, small).awaitTermination()

    columns = ["ts", "ip", "status", "device_id", "latency"]
    both = settings.stored(inputs.requests(spark, odd, tuple(columns)).unionByName(
        typed_requests(inputs.file_classified(spark, odd)).select(*columns)), "both")
    by_ip = traffic.requests_by_ip(both)
    located = geo.locate_rows(by_ip, inputs.ranges(spark, odd)).groupBy("time", F.col("location").alias("province")).agg(
        F.sum("frequency").alias("uv"), F.count("*").alias("distinct_ips"))
    for name, want in [("requests_minute", traffic.request_summary(both)), ("abnormal_ip", traffic.abnormal_ips(by_ip)),
                       ("latency", latency.exact_percentiles(traffic.with_window(both, 60), ["time"])),
                       ("uv_province", located), ("uv_day", visitors.daily_visitors(both))]:
        assert _rows(tables.read_table(spark, os.path.join(root, name)), want.columns) == _rows(want, want.columns), name
    rejected = rejected_lines(inputs.file_classified(spark, odd), keep=tuple(LINE_ID))
    assert _rows(lines.rejects(spark, root, LINE_ID, lines.ARCHIVE), rejected.columns) == _rows(rejected, rejected.columns)


def test_a_batch_that_died_rebuilds_its_days(spark, odd):
    """Table requests_minute has lost a day while the batch replaced it."""
    root, parsed = settings.run_dir(spark, "died"), lines.of_records(kafka.normalize_records(spark.read.parquet(os.path.join(odd, "log_messages.parquet"))))
    lines.store(parsed.where("partition = 0"), root, 0, RECORD_ID, True)
    some = parsed.where("partition = 1").limit(5)
    for again in (False, True):
        added, repeated = lines.store(some, root, 1, RECORD_ID, True)
        assert repeated == again
        minutes = lines.touched_minutes(added, root, repeated)
    days = lines.days_of(added)
    want = lines.requests(spark, root).where(F.col("day").isin(days)).select(minute_start(F.col("ts")).alias("time")).distinct()
    assert _rows(minutes, ["time"]) == _rows(want, ["time"]) and want.count() > 5
