"""Distinct devices: exact per day, and approximate with mergeable HLL++ sketches.

Sketches are built per minute or hour with map-side partial merging, so no device list ever
travels to one task. Running "so far today" estimates union the minute sketches of a day in time
order: the window is partitioned by day, so a task holds at most one day of minute sketches
(1,440 rows of a few KB), however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import bucket_start, local_day


def window_sketches(requests: DataFrame, seconds: int, lg_k: int = settings.SKETCH_LG_K,
                    offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> DataFrame:
    """One HLL sketch of device ids per window, with the window's local day."""
    windowed = requests.select(bucket_start(F.col("ts"), seconds).alias("time"), "device_id")
    out = windowed.groupBy("time").agg(F.hll_sketch_agg("device_id", lg_k).alias("sketch"))
    return out.withColumn("day", local_day(F.col("time"), offset_seconds))


def running_daily_estimate(sketches: DataFrame, lg_k: int = settings.SKETCH_LG_K) -> DataFrame:
    """Per window: estimated distinct devices of its local day up to the window's end."""
    day_so_far = Window.partitionBy("day").orderBy("time").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    merged = F.hll_union_agg("sketch", True).over(day_so_far)
    return sketches.select("time", "day", F.hll_sketch_estimate(merged).alias("uv"))


def daily_visitors(requests: DataFrame, lg_k: int = settings.SKETCH_LG_K,
                   offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> DataFrame:
    """Approximate distinct devices since local midnight, as of the end of each minute."""
    out = running_daily_estimate(window_sketches(requests, 60, lg_k, offset_seconds), lg_k)
    return out.select("time", "uv")


def exact_daily_visitors(requests: DataFrame, offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> DataFrame:
    """Exact distinct devices and requests per local day, to audit the sketches.

    Counted from (day, device) partials: the shuffle is keyed by device too, so a busy day
    spreads over many tasks.
    """
    per_device = requests.groupBy(local_day(F.col("ts"), offset_seconds).alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("requests"))
    return per_device.groupBy("day").agg(F.count(F.lit(1)).alias("uv"), F.sum("requests").alias("requests"))


def hourly_sketches(requests: DataFrame, lg_k: int = settings.SKETCH_LG_K) -> DataFrame:
    """One mergeable sketch per hour; store these to combine any range of hours later."""
    return window_sketches(requests, 3600, lg_k, 0).select("time", "sketch")


def hourly_visitors(sketches: DataFrame) -> DataFrame:
    """Per hour: its own estimate and the estimate over all hours up to its end.

    The running union is two-level: hours are unioned within their UTC day (window per day),
    days are unioned in order over the whole span (a window over one row per day), and an hour's
    to-date sketch is the union of the previous days' prefix and its own day's prefix.
    """
    hours = sketches.withColumn("day", local_day(F.col("time"), 0))
    in_day = Window.partitionBy("day").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = hours.withColumn("day_prefix", F.hll_union_agg("sketch", True).over(in_day))
    days = hours.groupBy("day").agg(F.hll_union_agg("sketch", True).alias("day_sketch"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.hll_union_agg("day_sketch", True).over(before).alias("prior"))
    joined = hours.join(days, "day")
    to_date = F.when(F.col("prior").isNull(), F.col("day_prefix")).otherwise(
        F.hll_union("prior", "day_prefix", True))
    return joined.select("time", F.hll_sketch_estimate("sketch").alias("uv"),
                         F.hll_sketch_estimate(to_date).alias("uv_to_date"))


def merge_sketches(new: DataFrame, path: str) -> None:
    """Merge (time, sketch) rows into the stored sketch table at ``path``.

    Windows already stored get the union of the stored and the new sketch (sketches are
    mergeable, so late requests only add to an hour); new windows are added. Only the stored
    days the batch touches are rewritten.
    """
    from gatewatch.sinks import tables

    spark = new.sparkSession
    if tables.exists(spark, path):
        stored = tables.read_table(spark, path).join(new.select("time"), "time", "left_semi")
        both = new.withColumnRenamed("sketch", "_new").join(
            stored.withColumnRenamed("sketch", "_old"), "time", "full")
        merged = both.select("time", F.when(F.col("_old").isNull(), F.col("_new"))
                             .when(F.col("_new").isNull(), F.col("_old"))
                             .otherwise(F.hll_union("_old", "_new", True)).alias("sketch"))
    else:
        merged = new
    tables.replace_windows(merged, path)


def distinct_between(spark, path: str, start, end) -> DataFrame:
    """Estimated distinct devices over stored windows in [start, end), without rereading requests."""
    from gatewatch.sinks import tables

    rows = tables.read_table(spark, path).filter((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    return rows.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("uv"))


def dense_summary(requests: DataFrame, lg_k: int = settings.SKETCH_LG_K,
                  offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> DataFrame:
    """Requests, errors and exact devices for every minute from the first to the last request,
    zeros for silent minutes, and the day's estimated devices so far (carried through silence).

    One aggregate over (minute, device) partials yields the counts and the minute sketches;
    those per-minute rows (one per minute, however many requests) are written to the shared
    folder once, and the grid's bounds and the fill both read them, so the requests are read once.
    """
    from gatewatch.operators import traffic

    partials = traffic.device_partials(traffic.with_window(requests, 60), ["time"], codes=())
    per_minute = settings.materialize(partials.groupBy("time").agg(
        F.sum("pv").alias("pv_minute"), F.sum("errs").alias("errs_minute"), F.count(F.lit(1)).alias("uv_minute"),
        F.hll_sketch_agg("device_id", lg_k).alias("sketch")))
    grid = traffic.minute_grid(per_minute, ts="time")
    dense = traffic.fill_windows(grid, per_minute, ["pv_minute", "errs_minute", "uv_minute"])
    dense = dense.withColumn("day", local_day(F.col("time"), offset_seconds))
    so_far = Window.partitionBy("day").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sketch", True).over(so_far)
    return dense.select("time", "pv_minute", "errs_minute", "uv_minute",
                        F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias("uv_day"))
