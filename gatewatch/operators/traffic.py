"""Request, error and visitor counts per time window, and per-address counts.

Per-window summaries are two-level aggregations: first per (window, device), then per window.
The first level shuffles on the device as well, so a minute with a hot device or a hot minute
spreads over many tasks; the second level sees one row per (window, device) and sums them with
map-side partial aggregation. Exact distinct devices come out of the same pass as the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import bucket_start, hour_start, minute_start


def with_window(requests: DataFrame, seconds: int = 60, ts: str = "ts", name: str = "time") -> DataFrame:
    return requests.withColumn(name, bucket_start(F.col(ts), seconds))


def _code_name(code: int, prefix: str) -> str:
    return f"{prefix}{code}"


def device_partials(requests: DataFrame, keys: list[str], codes=settings.ERROR_CODES,
                    floor: int = settings.ERROR_FLOOR) -> DataFrame:
    """Counts per (keys, device_id): requests, errors and one column per listed code."""
    aggs = [F.count(F.lit(1)).alias("pv"), F.count_if(F.col("status") >= floor).alias("errs")]
    aggs += [F.count_if(F.col("status") == c).alias(_code_name(c, "errs_")) for c in codes]
    return requests.groupBy(*keys, "device_id").agg(*aggs)


def summarize_partials(partials: DataFrame, keys: list[str], codes=settings.ERROR_CODES,
                       names: dict[str, str] | None = None) -> DataFrame:
    """Second level: sums per key and the number of distinct devices (one partial row each)."""
    names = dict({"pv": "pv_minute", "errs": "errs_minute", "uv": "uv_minute"}, **(names or {}))
    code_cols = [_code_name(c, "errs_") for c in codes]
    aggs = [F.sum("pv").alias(names["pv"]), F.sum("errs").alias(names["errs"])]
    aggs += [F.sum(c).alias(c) for c in code_cols]
    aggs.append(F.count(F.lit(1)).alias(names["uv"]))
    out = partials.groupBy(*keys).agg(*aggs)
    return out.select(*keys, names["pv"], names["errs"], *code_cols, names["uv"])


def request_summary(requests: DataFrame, seconds: int = 60, codes=settings.ERROR_CODES,
                    floor: int = settings.ERROR_FLOOR, names: dict[str, str] | None = None) -> DataFrame:
    """One row per window with at least one request: requests, errors (status >= floor), one
    count per listed code (0 when absent) and exact distinct devices."""
    windowed = with_window(requests, seconds)
    return summarize_partials(device_partials(windowed, ["time"], codes, floor), ["time"], codes, names)


def error_requests(requests: DataFrame, floor: int = settings.ERROR_FLOOR) -> DataFrame:
    """Requests whose status is at or above the error floor."""
    return requests.filter(F.col("status") >= floor)


def page_views(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Requests per window."""
    return with_window(requests, seconds).groupBy("time").agg(F.count(F.lit(1)).alias("pv"))


def error_count(requests: DataFrame, seconds: int = 60, floor: int = settings.ERROR_FLOOR) -> DataFrame:
    """Error requests per window, zero for windows with requests but no errors."""
    return with_window(requests, seconds).groupBy("time").agg(F.count_if(F.col("status") >= floor).alias("errors"))


def error_columns(requests: DataFrame, codes=settings.ERROR_CODES, seconds: int = 60) -> DataFrame:
    """One count column per listed status code (``errs_<code>``), zero when absent."""
    return with_window(requests, seconds).groupBy("time").agg(
        *[F.count_if(F.col("status") == c).alias(_code_name(c, "errs_")) for c in codes])


def unique_visitors(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Exact distinct devices per window, counted from (window, device) partials."""
    per_device = with_window(requests, seconds).select("time", "device_id").distinct()
    return per_device.groupBy("time").agg(F.count(F.lit(1)).alias("uv"))


def errors_by_status(requests: DataFrame, seconds: int = 60, floor: int = settings.ERROR_FLOOR) -> DataFrame:
    """Error requests per window and status, for every code at or above the floor."""
    errors = error_requests(requests, floor)
    return with_window(errors, seconds).groupBy("time", "status").agg(F.count(F.lit(1)).alias("n"))


def requests_by_ip(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Requests per window and client address text (hot addresses combine map-side)."""
    return with_window(requests, seconds).groupBy("time", "ip").agg(F.count(F.lit(1)).alias("frequency"))


def abnormal_ips(by_ip: DataFrame, threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """Addresses whose window count is strictly greater than the threshold."""
    return by_ip.filter(F.col("frequency") > threshold)


def abnormal_ip_counts(by_ip: DataFrame, threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """Number of abnormal addresses per window that has requests, zeros included."""
    return by_ip.groupBy("time").agg(F.count_if(F.col("frequency") > threshold).alias("n"))


def minute_grid(requests: DataFrame, seconds: int = 60, ts: str = "ts") -> DataFrame:
    """Every window start from the earliest to the latest request's window, inclusive.

    The span is first cut into days, one row each, then each day expands to its own windows, so
    the grid is generated in parallel and no task holds more than one day of windows.
    """
    day = 86400
    bounds = requests.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).filter(F.col("lo").isNotNull())
    bounds = bounds.select(bucket_start(F.col("lo"), seconds).alias("lo"), bucket_start(F.col("hi"), seconds).alias("hi"))
    days = bounds.select(
        "lo", "hi",
        F.explode(F.sequence(bucket_start(F.col("lo"), day), bucket_start(F.col("hi"), day),
                             F.expr(f"INTERVAL {day} SECONDS"))).alias("day"),
    ).repartition("day")
    step = F.expr(f"INTERVAL {seconds} SECONDS")
    last = F.col("day") + F.expr(f"INTERVAL {day - seconds} SECONDS")
    first = F.greatest(F.col("day"), F.col("lo"))
    return days.select(F.explode(F.sequence(first, F.least(last, F.col("hi")), step)).alias("time"))


def fill_windows(grid: DataFrame, values: DataFrame, zero_cols: list[str]) -> DataFrame:
    """Left-join per-window values onto the grid; listed columns become 0 where absent."""
    out = grid.join(values, "time", "left")
    return out.select("time", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_cols],
                      *[c for c in values.columns if c not in zero_cols and c != "time"])


def arrival_counts(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Counts per window of arrival (record time), as processing-time batches would see them."""
    windowed = requests.withColumn("time", bucket_start(F.col("arrival"), seconds)).withColumn(
        "is_late", F.col("ts") < F.col("time"))
    partial = windowed.groupBy("time", "device_id").agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_if(F.col("status") >= settings.ERROR_FLOOR).alias("errors"),
        F.count_if("is_late").alias("late"),
    )
    return partial.groupBy("time").agg(
        F.sum("pv").alias("pv"), F.sum("errors").alias("errors"),
        F.count(F.lit(1)).alias("uv"), F.sum("late").alias("late"),
    )


def daily_abnormal_ips(requests: DataFrame, threshold: int, offset_seconds: int) -> DataFrame:
    """Addresses above the threshold over a whole local day, with their devices and active minutes.

    One aggregate reads the requests once. Its two distinct counts are planned as an expanded
    aggregation whose first shuffle is keyed by the device or the minute as well, so a hot
    address spreads over many tasks before the per-address roll-up.
    """
    from gatewatch.functions.timeutil import local_day

    day = local_day(F.col("ts"), offset_seconds).alias("day")
    out = requests.groupBy(day, "ip").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct(minute_start(F.col("ts"))).alias("active_minutes"))
    return out.filter(F.col("frequency") > threshold)


def hour_summary(requests: DataFrame) -> DataFrame:
    names = {"pv": "pv", "errs": "errs", "uv": "uv"}
    return request_summary(requests, 3600, names=names)


__all__ = [
    "error_requests", "page_views", "error_count", "error_columns", "unique_visitors", "request_summary", "errors_by_status", "requests_by_ip", "abnormal_ips", "abnormal_ip_counts",
    "minute_grid", "fill_windows", "arrival_counts", "daily_abnormal_ips", "hour_summary",
    "minute_start", "hour_start",
]


def ip_bursts(requests: DataFrame, threshold: int = settings.ABNORMAL_THRESHOLD, gap_seconds: int = 60) -> DataFrame:
    """Bursts of each client address: maximal runs of its requests in which consecutive requests
    are at most ``gap_seconds`` apart; bursts with more than ``threshold`` requests are kept.

    Requests are first reduced per (ip, minute, device) to first and last time and count, and that
    table is written to the shared folder once. With a gap of at least a minute no burst boundary
    falls inside a minute, so boundaries are found on per-(ip, minute) rows alone: the ordered
    window per address holds one row per active minute, even for an address sending a third of
    all traffic. Distinct devices per burst come from the same table joined to the burst numbers.
    """
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least 60")
    from pyspark.sql import Window

    from gatewatch import settings as config

    base = config.materialize(requests.groupBy("ip", minute_start(F.col("ts")).alias("minute"), "device_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")))
    per_minute = base.groupBy("ip", "minute").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"))
    ordered = Window.partitionBy("ip").orderBy("minute")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(ordered))
    starts = per_minute.withColumn("new", F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("burst", F.sum("new").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    bursts = numbered.groupBy("ip", "burst").agg(
        F.min("first_ts").alias("start"), F.max("last_ts").alias("end"), F.sum("n").alias("requests")).filter(
        F.col("requests") > threshold)
    devices = (base.select("ip", "minute", "device_id")
               .join(numbered.select("ip", "minute", "burst"), ["ip", "minute"])
               .join(bursts.select("ip", "burst"), ["ip", "burst"], "left_semi")
               .select("ip", "burst", "device_id").distinct()
               .groupBy("ip", "burst").agg(F.count(F.lit(1)).alias("devices")))
    duration = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1e6)
    return bursts.join(devices, ["ip", "burst"]).select(
        "ip", "start", "end", "requests", "devices", duration.alias("duration_s"))
