"""Visits: runs of one device's requests without long pauses, and how devices come back over days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.text import endpoint, path_without_query
from gatewatch.functions.timeutil import hour_start, local_day

# The device id of requests that name no device.
NO_DEVICE = "-"


def device_visits(requests: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """One row per visit: start, end, requests, errors, and the paths where it began and ended.

    A request that follows the device's previous one by at most ``idle_seconds`` belongs to the same
    visit. Requests of one instant are ordered by arrival and record id. Requests without a device
    make no visits. With ``spark.sql.sessionWindow.merge.sessions.in.local.partition`` (see
    ``session``), visits form before the shuffle, so a busy device sends few rows.
    """
    order = F.struct("ts", "arrival", "topic", "partition", "offset")
    path = path_without_query(F.col("path"))
    visits = requests.where(F.col("device_id") != NO_DEVICE).groupBy("device_id", F.session_window("ts", f"{idle_seconds} seconds")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= settings.ERROR_FLOOR).alias("errors"),
        F.min_by(path, order).alias("entry_path"), F.max_by(path, order).alias("exit_path"))
    return visits.drop("session_window")


def endpoint_transitions(requests: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """How often, and by how many devices, one endpoint follows another within a visit.

    Visits and the order of their requests are those of ``device_visits``. A visit's first step comes
    from null and its last one leads to null. Requests are put in order by device and hour; only the
    first and last ones of these groups are then compared across hours, so a busy device is no bottleneck.
    """
    at = F.struct("ts", "arrival", "topic", "partition", "offset").alias("at")
    rows = requests.where(F.col("device_id") != NO_DEVICE).select("device_id", hour_start(F.col("ts")).alias("hour"), at, endpoint(F.col("path")).alias("endpoint"))
    here = F.struct("at.ts", "endpoint")
    in_hour, overall = Window.partitionBy("device_id", "hour").orderBy("at"), Window.partitionBy("device_id").orderBy("at")
    rows = rows.withColumns({"before": F.lag(here).over(in_hour), "after": F.lead(here).over(in_hour)})
    at_edge = F.col("before").isNull() | F.col("after").isNull()
    edges = rows.where(at_edge).withColumns({"before": F.coalesce("before", F.lag(here).over(overall)),
                                             "after": F.coalesce("after", F.lead(here).over(overall))})

    def same_visit(earlier: Column, later: Column) -> Column:
        return F.coalesce(F.unix_micros(later) - F.unix_micros(earlier) <= idle_seconds * 1_000_000, F.lit(False))

    step = F.struct(F.when(same_visit(F.col("before.ts"), F.col("at.ts")), F.col("before.endpoint")).alias("from_endpoint"),
                    F.col("endpoint").alias("to_endpoint"))
    closing = F.struct(F.col("endpoint").alias("from_endpoint"), F.lit(None).cast("string").alias("to_endpoint"))
    steps = F.when(same_visit(F.col("at.ts"), F.col("after.ts")), F.array(step)).otherwise(F.array(step, closing))
    made = rows.where(~at_edge).unionByName(edges).select("device_id", F.inline(steps))
    by_device = made.groupBy("from_endpoint", "to_endpoint", "device_id").agg(F.count(F.lit(1)).alias("steps"))
    return by_device.groupBy("from_endpoint", "to_endpoint").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("devices"))


def active_days(requests: DataFrame, offset_seconds: int = settings.ZONE_OFFSET_SECONDS) -> DataFrame:
    """The local days on which each device sent a request: device_id, day."""
    return requests.select("device_id", local_day(F.col("ts"), offset_seconds).alias("day")).distinct()


def first_sightings(days: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each device's first day, from ``active_days`` and the ``known`` first sightings of earlier runs."""
    first = days.select("device_id", F.col("day").alias("first_day"))
    if known is not None:
        first = first.unionByName(known.select("device_id", "first_day"))
    return first.groupBy("device_id").agg(F.min("first_day").alias("first_day"))


def device_retention(days: DataFrame, first: DataFrame) -> DataFrame:
    """How many devices first seen on one day have requests on each later day: first_day, day, new_devices, devices.

    ``days`` comes from ``active_days`` and ``first`` from ``first_sightings``. Days without any request
    have no rows; days on which no device of a cohort returned count 0.
    """
    returned = days.join(first, "device_id").groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("devices"))
    cohorts = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_devices"))
    # The days up to the last one, by cohort: a few rows for each, so this needs no join of all with all.
    last = days.agg(F.max("day")).first()[0]
    cells = cohorts.withColumn("day", F.explode(F.sequence("first_day", F.lit(last).cast("date"))))
    cells = cells.join(days.select("day").distinct(), "day", "left_semi").join(returned, ["first_day", "day"], "left")
    return cells.select("first_day", "day", "new_devices", F.coalesce("devices", F.lit(0)).cast("long").alias("devices"))
