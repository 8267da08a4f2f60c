"""Late data: find the minutes that late requests changed and restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import minute_start
from gatewatch.operators import traffic


def is_late(delay_seconds: int):
    """A request is late when it arrived at or after its minute's end plus the delay."""
    deadline = F.unix_micros(minute_start(F.col("ts"))) + F.lit((60 + delay_seconds) * 1_000_000)
    return F.unix_micros("arrival") >= deadline


def late_minutes(requests: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per minute holding a late request: the summary over all its requests and the late count.

    One pass: the (minute, device) partials carry a late count next to the request counts, the
    per-minute roll-up sums it, and minutes without late requests are dropped afterwards.
    """
    req = traffic.with_window(requests, 60).withColumn("_late", is_late(delay_seconds))
    aggs = [F.count(F.lit(1)).alias("pv"), F.count_if(F.col("status") >= settings.ERROR_FLOOR).alias("errs"),
            *[F.count_if(F.col("status") == c).alias(f"errs_{c}") for c in settings.ERROR_CODES],
            F.count_if("_late").alias("late")]
    partials = req.groupBy("time", "device_id").agg(*aggs)
    code_cols = [f"errs_{c}" for c in settings.ERROR_CODES]
    out = partials.groupBy("time").agg(
        F.sum("pv").alias("pv_minute"), F.sum("errs").alias("errs_minute"),
        *[F.sum(c).alias(c) for c in code_cols], F.count(F.lit(1)).alias("uv_minute"),
        F.sum("late").alias("late"))
    return out.filter(F.col("late") > 0)
