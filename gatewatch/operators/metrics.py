"""Metric points of the monitoring endpoint and their JSON bodies.

A point is (endpoint, metric, timestamp, step, value, counterType, tags); each per-minute report
becomes long-format points with ``unpivot`` and the frames are unioned by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import epoch_seconds
from gatewatch.operators import latency, traffic, visitors

POINT_COLUMNS = ["endpoint", "metric", "timestamp", "step", "value", "counterType", "tags"]


def to_points(df: DataFrame, metric_cols: dict[str, str], time_col: str = "time",
              endpoint: str = settings.METRIC_ENDPOINT, step: int = settings.METRIC_STEP,
              counter_type: str = settings.METRIC_COUNTER_TYPE, tags: str = settings.METRIC_TAGS) -> DataFrame:
    """Wide per-window rows to points: one per window and listed column, named by the mapping."""
    wide = df.select(F.col(time_col).alias("_time"),
                     *[F.col(c).cast("double").alias(name) for c, name in metric_cols.items()])
    long = wide.unpivot("_time", list(metric_cols.values()), "metric", "value").filter(F.col("value").isNotNull())
    return long.select(
        F.lit(endpoint).alias("endpoint"), "metric", epoch_seconds(F.col("_time")).alias("timestamp"),
        F.lit(step).alias("step"), "value", F.lit(counter_type).alias("counterType"), F.lit(tags).alias("tags"))


def metric_points(requests: DataFrame, threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """All points of every minute with requests: those of ``minute_points``, and uvTotal."""
    return minute_points(requests, threshold).unionByName(to_points(visitors.daily_visitors(requests), {"uv": "uvTotal"}))


def minute_points(requests: DataFrame, threshold: int = settings.ABNORMAL_THRESHOLD) -> DataFrame:
    """Points that depend on one minute's requests alone: pv_min, errcounts, errs<code> per code
    seen, uv_Min, abnormalIPCounts (0 included) and the four latency percentiles."""
    summary = traffic.request_summary(requests, codes=())
    base = to_points(summary, {"pv_minute": "pv_min", "errs_minute": "errcounts", "uv_minute": "uv_Min"})
    codes = traffic.errors_by_status(requests).select(
        "time", F.concat(F.lit("errs"), F.col("status").cast("string")).alias("metric"),
        F.col("n").cast("double").alias("value"))
    codes = codes.select(
        F.lit(settings.METRIC_ENDPOINT).alias("endpoint"), "metric", epoch_seconds(F.col("time")).alias("timestamp"),
        F.lit(settings.METRIC_STEP).alias("step"), "value",
        F.lit(settings.METRIC_COUNTER_TYPE).alias("counterType"), F.lit(settings.METRIC_TAGS).alias("tags"))
    abnormal = to_points(traffic.abnormal_ip_counts(traffic.requests_by_ip(requests), threshold),
                         {"n": "abnormalIPCounts"})
    lat = latency.exact_percentiles(traffic.with_window(requests, 60), ["time"])
    pens = to_points(lat, {name: name for _, name in settings.LEVELS})
    return base.unionByName(codes).unionByName(abnormal).unionByName(pens)


def metric_bodies(points: DataFrame) -> DataFrame:
    """One JSON array body per minute, holding every point of that minute.

    A minute has a bounded number of points (a few per report and one per error code seen), so
    collecting them per minute is safe; minutes are spread over tasks by the shuffle.
    """
    obj = F.to_json(F.struct(*[F.col(c) for c in POINT_COLUMNS]))
    out = points.groupBy("timestamp").agg(F.collect_list(obj).alias("objs"))
    return out.select("timestamp", F.concat(F.lit("["), F.array_join("objs", ","), F.lit("]")).alias("body"),
                      F.size("objs").alias("n_points"))
