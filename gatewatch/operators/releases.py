"""Requests, errors, devices and latency by app release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import local_day
from gatewatch.operators import latency, traffic


def attribute(attributes: Column, key: str) -> Column:
    """The value of the first pair ``key/value`` among pairs separated by spaces, or ``-`` without one."""
    pair = F.get(F.filter(F.split(attributes, " "), lambda x: x.startswith(key + "/")), F.lit(0))
    return F.coalesce(F.substr(pair, F.lit(len(key) + 2)), F.lit("-"))


def release_health(requests: DataFrame, offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> DataFrame:
    """One row per local day, os and app_version of ``requests``: requests, errors, devices and p95 latency.

    Both results need the requests, so pass a stored table. ``p95`` is null without any latency.
    """
    keys = ["day", "os", "app_version"]
    dated = requests.withColumn("day", local_day(F.col("ts"), offset_seconds))
    counts = traffic.summarize_partials(traffic.device_partials(dated, keys, codes=()), keys, codes=(),
                                        names={"pv": "requests", "errs": "errors", "uv": "devices"})
    return counts.join(latency.exact_percentiles(dated, keys, ((0.95, "p95"),)), keys, "left")
