"""Report jobs over the stored Kafka topic and log archive: the per-minute tables, their
hourly and daily roll-ups, and the metric points of the monitoring endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.text import endpoint, path_without_query
from gatewatch.functions.timeutil import bucket_start, epoch_seconds, local_day, local_label, minute_start
from gatewatch.operators import failures, geo, latency, limits, metrics, releases, traffic, visitors, visits
from gatewatch.operators.parse import typed_requests
from gatewatch.plans import inputs
from gatewatch.sinks import tables

SUMMARY_COLUMNS = ["time", "pv_minute", "errs_minute", "errs_400", "errs_404", "errs_405", "errs_408",
                   "errs_499", "errs_502", "errs_503", "uv_minute"]


def minute_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """requests_minute rows: requests, errors, seven per-code counts and exact devices per minute."""
    return traffic.request_summary(inputs.requests(spark, tables_dir, ("ts", "status", "device_id")))


def minute_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """latency rows: exact interpolated p99/p95/p75/p50 per minute with a latency."""
    req = traffic.with_window(inputs.requests(spark, tables_dir, ("ts", "latency")), 60)
    return latency.exact_percentiles(req, ["time"])


def daily_visitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uv_day rows: approximate distinct devices since local midnight, per minute."""
    return visitors.daily_visitors(inputs.requests(spark, tables_dir, ("ts", "device_id")))


def requests_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute and client address text."""
    return traffic.requests_by_ip(inputs.requests(spark, tables_dir, ("ts", "ip")))


def abnormal_ip_report(spark: SparkSession, tables_dir: str,
                       threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """abnormal_ip rows: addresses with more than ``threshold`` requests in a minute."""
    return traffic.abnormal_ips(requests_by_ip(spark, tables_dir), threshold)


def abnormal_ip_count(spark: SparkSession, tables_dir: str,
                      threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """Abnormal addresses per minute over the whole covered span, silent minutes as 0."""
    req = inputs.requests(spark, tables_dir, ("ts", "ip"))
    counts = settings.materialize(traffic.abnormal_ip_counts(traffic.requests_by_ip(req), threshold))
    return traffic.fill_windows(traffic.minute_grid(counts, ts="time"), counts, ["n"])


def errors_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error requests per minute and status, for every code seen."""
    return traffic.errors_by_status(inputs.requests(spark, tables_dir, ("ts", "status")))


def province_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """uv_province rows: requests (named uv) and distinct addresses per minute and location.

    Requests are first counted per (minute, ip); those rows are located through the
    size-bounded segment lookup (a broadcast hash join on the address bucket, so no shuffle),
    then summed per (minute, location).
    """
    by_ip = requests_by_ip(spark, tables_dir)
    located = geo.locate_rows(by_ip, inputs.ranges(spark, tables_dir))
    return located.groupBy("time", F.col("location").alias("province")).agg(
        F.sum("frequency").alias("uv"), F.count(F.lit(1)).alias("distinct_ips"))


def locate_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location of every distinct client address: first range in file order, or unknown."""
    return geo.locate_ips(inputs.requests(spark, tables_dir, ("ip",)), inputs.ranges(spark, tables_dir))


def location_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day and location: requests, errors, distinct addresses and devices.

    Counts are taken per (day, ip, device) first, located through the broadcast segment lookup,
    then rolled up per (day, location); the two distinct counts are planned as one expanded
    aggregation whose shuffles are keyed by the address or device too, so a busy location spreads.
    """
    req = inputs.requests(spark, tables_dir, ("ts", "ip", "status", "device_id"))
    day = local_day(F.col("ts"), settings.ZONE_OFFSET_SECONDS)
    per_device = req.groupBy(day.alias("day"), "ip", "device_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= settings.ERROR_FLOOR).alias("errors"))
    located = geo.locate_rows(per_device, inputs.ranges(spark, tables_dir))
    return located.groupBy("day", "location").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
        F.count_distinct("ip").alias("distinct_ips"), F.count_distinct("device_id").alias("devices"),
        F.max("is_foreign").alias("foreign"))


def time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table label (local ``yyyy/MM/dd HH:mm``) and metric epoch of each minute with requests."""
    minutes = inputs.requests(spark, tables_dir, ("ts",)).select(minute_start(F.col("ts")).alias("time")).distinct()
    return minutes.select("time", local_label(F.col("time"), settings.ZONE_OFFSET_SECONDS).alias("label"),
                          epoch_seconds(F.col("time")).alias("epoch"))


def _metric_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request columns the five metric reports read, parsed once and stored by column."""
    req = inputs.requests(spark, tables_dir, ("ts", "ip", "status", "device_id", "latency"))
    return settings.stored(req, "metric_requests")


def metric_push_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named metric points of every minute's report values."""
    return metrics.metric_points(_metric_requests(spark, tables_dir))


def metric_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON array bodies of each minute's metric points."""
    return metrics.metric_bodies(metrics.metric_points(_metric_requests(spark, tables_dir)))


def dense_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute summary over every minute of the span, zeros for silent minutes and the day's
    visitor estimate carried forward."""
    return visitors.dense_summary(inputs.requests(spark, tables_dir, ("ts", "status", "device_id")))


def arrival_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, devices and late requests per minute of arrival at the broker."""
    return traffic.arrival_counts(inputs.requests(spark, tables_dir, ("ts", "status", "device_id", "arrival")))


def hourly_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors per code and exact devices per hour of event time."""
    return traffic.hour_summary(inputs.requests(spark, tables_dir, ("ts", "status", "device_id")))


def hourly_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact latency percentiles per hour and request path (query string cut)."""
    req = traffic.with_window(inputs.requests(spark, tables_dir, ("ts", "path", "latency")), 3600)
    req = req.withColumn("path", path_without_query(F.col("path")))
    levels = ((0.99, "p99"), (0.95, "p95"), (0.75, "p75"), (0.50, "p50"))
    return latency.exact_percentiles(req, ["time", "path"], levels, count_col="n")


def hourly_latency_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact latency percentiles per hour and device model, to find slow client models."""
    req = inputs.requests(spark, tables_dir, ("ts", "latency"), fields={"model": 8})
    levels = ((0.99, "p99"), (0.95, "p95"), (0.75, "p75"), (0.50, "p50"))
    return latency.exact_percentiles(traffic.with_window(req, 3600), ["time", "model"], levels, count_col="n")


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-minute latency percentiles with bounded rank error."""
    req = traffic.with_window(inputs.requests(spark, tables_dir, ("ts", "latency")), 60)
    return latency.approx_percentiles(req, ["time"])


def exact_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct devices and requests per local day."""
    return visitors.exact_daily_visitors(inputs.requests(spark, tables_dir, ("ts", "device_id")))


def daily_abnormal_ips(spark: SparkSession, tables_dir: str,
                       threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """Addresses above ``threshold`` requests over a local day, with devices and active minutes."""
    return traffic.daily_abnormal_ips(inputs.requests(spark, tables_dir, ("ts", "ip", "device_id")), threshold,
                                      settings.ZONE_OFFSET_SECONDS)


def hourly_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate devices per hour and from the start up to each hour's end.

    The requests are read once, for a stored table of one sketch per hour that answers any range of hours.
    """
    sketches = visitors.hourly_sketches(inputs.requests(spark, tables_dir, ("ts", "device_id")))
    path = settings.run_dir(spark, "hour_sketches")
    visitors.merge_sketches(sketches, path)
    return visitors.hourly_visitors(tables.read_table(spark, path, sketches.schema))


def log_file_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """requests_minute rows rebuilt from the archived log files."""
    req = typed_requests(inputs.file_classified(spark, tables_dir))
    return traffic.request_summary(req)


def restate_late_windows(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Minutes changed by late requests (arrival at or after minute end + delay), with their full
    recomputed summary and the number of late requests."""
    from gatewatch.operators.restate import late_minutes

    return late_minutes(inputs.requests(spark, tables_dir, ("ts", "status", "device_id", "arrival")), delay_seconds)


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input quality per hour of arrival: copies, null payloads, rejects by reason, filtered lines."""
    from gatewatch.operators.quality import reject_counts as counts

    return counts(inputs.records(spark, tables_dir))


def ip_bursts(spark: SparkSession, tables_dir: str, threshold: int = settings.ABNORMAL_THRESHOLD,
              gap_seconds: int = 60) -> DataFrame:
    """Bursts of more than ``threshold`` requests from one address with gaps of at most
    ``gap_seconds``: separates crawlers' short bursts from steady gateways."""
    return traffic.ip_bursts(inputs.requests(spark, tables_dir, ("ts", "ip", "device_id")), threshold, gap_seconds)


def device_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each device, with pauses of up to half an hour: how long people use the app, where they
    enter and where they leave."""
    columns = ("ts", "path", "status", "device_id", "arrival")
    return visits.device_visits(inputs.requests(spark, tables_dir, columns, keep_id=True))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the devices first seen on each local day return on later days."""
    days = settings.stored(visits.active_days(inputs.requests(spark, tables_dir, ("ts", "device_id"))), "active_days")
    return visits.device_retention(days, settings.stored(visits.first_sightings(days), "first_sightings"))


def release_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, errors, devices and 95th percentile of latency by day and app release, to catch a bad release."""
    req = inputs.requests(spark, tables_dir, ("ts", "status", "device_id", "latency"), fields={"attributes": 10})
    named = req.withColumns({"os": releases.attribute(F.col("attributes"), "os"), "app_version": releases.attribute(F.col("attributes"), "appver")})
    return releases.release_health(settings.stored(named.drop("attributes"), "releases"))


def latency_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles of every hour, every local day and the whole time.

    The requests are read once, for a stored table of one summary per minute that answers every span.
    """
    path = settings.run_dir(spark, "latency_sketches")
    sketches = latency.latency_sketches(inputs.requests(spark, tables_dir, ("ts", "latency")))
    tables.replace_windows(sketches, path)
    minutes = tables.read_table(spark, path, sketches.schema)
    levels = ((0.99, "p99"), (0.95, "p95"), (0.75, "p75"), (0.50, "p50"))
    offset = F.expr(f"INTERVAL {settings.ZONE_OFFSET_SECONDS} SECONDS")
    midnight = bucket_start(F.col("time") + offset, 86400) - offset
    spans = []
    for name, start, seconds in (("hour", bucket_start(F.col("time"), 3600), 3600), ("day", midnight, 86400)):
        found = latency.percentiles_from_sketches(minutes.withColumn("start", start), ["start"], levels)
        spans.append(found.select(F.lit(name).alias("span"), "start", (F.col("start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("end"),
                                  "n", *[x for _, x in levels]))
    ends = minutes.agg(F.min("time").alias("start"), (F.max("time") + F.expr("INTERVAL 1 MINUTE")).alias("end"), F.lit("all").alias("span"))
    whole = latency.percentiles_from_sketches(minutes.withColumn("span", F.lit("all")), ["span"], levels).join(ends, "span")
    return spans[0].unionByName(spans[1]).unionByName(whole)


def endpoint_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How users move from one endpoint to the next within a visit: common ways through the app, and where they end."""
    columns = ("ts", "path", "device_id", "arrival")
    return visits.endpoint_transitions(inputs.requests(spark, tables_dir, columns, keep_id=True))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors by endpoint, client location, app release and every combination of them, beside the number to expect.

    Requests are counted by address before addresses are located, and by location before the counts are
    multiplied for the combinations.
    """
    req = inputs.requests(spark, tables_dir, ("ts", "ip", "path", "status"), fields={"attributes": 10})
    counts = req.groupBy(
        local_day(F.col("ts"), settings.ZONE_OFFSET_SECONDS).alias("day"), endpoint(F.col("path")).alias("endpoint"), "ip",
        releases.attribute(F.col("attributes"), "appver").alias("app_version")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= settings.ERROR_FLOOR).alias("errors"))
    located = settings.stored(geo.locate_rows(counts, inputs.ranges(spark, tables_dir)), "located")
    return failures.error_breakdown(located, ["endpoint", "location", "app_version"])


def rate_limit_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client addresses that a limit of 50 requests a minute would block, to judge it before it is switched on."""
    req = inputs.requests(spark, tables_dir, ("ts", "ip", "device_id", "arrival"), keep_id=True)
    return limits.rate_limit_trial(settings.stored(req, "limited"))
