"""Visits, returning devices, releases, latency spans and resumed reads against plain loops over the requests."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gatewatch.operators import visits
from gatewatch.operators.releases import attribute
from gatewatch.plans import inputs, reports


def _local_day(ts):
    return (ts.astimezone(dt.timezone.utc) + dt.timedelta(hours=8)).date()


def test_visits(spark, odd):
    columns = ("ts", "path", "status", "device_id", "arrival")
    by_device, want = defaultdict(list), set()
    for r in inputs.requests(spark, odd, columns, keep_id=True).collect():
        by_device[r.device_id].append((r.ts, r.arrival, r.topic, r.partition, r.offset, r.path and r.path.split("?")[0], r.status))
    for device, rows in by_device.items():
        visit, rows = [], sorted(rows, key=lambda x: x[:5])
        for r in [*rows, None] if device != "-" else []:
            if visit and (r is None or (r[0] - visit[-1][0]).total_seconds() > 1800):
                want.add((device, visit[0][0], visit[-1][0], len(visit), sum(x[6] >= 400 for x in visit), visit[0][5], visit[-1][5]))
                visit = []
            visit.append(r)
    got = [tuple(r) for r in reports.device_visits(spark, odd).collect()]
    assert set(got) == want and len(got) == len(want) > 20


def test_a_pause_of_half_an_hour_ends_no_visit(spark):
    # Made-up requests of one device, one of them just after half an hour.
    t0 = dt.datetime(2025, 3, 14, 1, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(seconds=s), "/a?b", 200, "d", t0, "t", 0, i) for i, s in enumerate((0, 1800, 3601))]
    table = spark.createDataFrame(rows, "ts timestamp, path string, status int, device_id string, arrival timestamp, topic string, partition int, offset long")
    assert sorted(r.requests for r in visits.device_visits(table).collect()) == [1, 2]


def test_retention(spark, odd):
    days = defaultdict(set)
    for r in inputs.requests(spark, odd, ("ts", "device_id")).collect():
        days[r.device_id].add(_local_day(r.ts))
    seen = set().union(*days.values())
    want = {(first, day, sum(min(x) == first for x in days.values()), sum(min(x) == first and day in x for x in days.values()))
            for first in {min(x) for x in days.values()} for day in seen if day >= first}
    assert {tuple(r) for r in reports.device_retention(spark, odd).collect()} == want
    active = visits.active_days(inputs.requests(spark, odd, ("ts", "device_id")))
    early = visits.first_sightings(active.where("day <= '2025-03-14'"))
    assert not visits.first_sightings(active.where("day > '2025-03-14'"), early).exceptAll(visits.first_sightings(active)).count()
    exact = {r.day: r.uv for r in reports.exact_daily_visitors(spark, odd).collect()}
    assert {day: sum(n for _, d, _, n in want if d == day) for day in seen} == exact


def test_release_health(spark, odd):
    def value(text, key):
        return next((x.split("/", 1)[1] for x in (text or "").split(" ") if x.startswith(key + "/")), "-")

    groups, want = defaultdict(list), {}
    for r in inputs.requests(spark, odd, ("ts", "status", "device_id", "latency"), fields={"told": 10}).collect():
        groups[_local_day(r.ts), value(r.told, "os"), value(r.told, "appver")].append(r)
    for key, rows in groups.items():
        x = sorted(r.latency for r in rows if r.latency is not None)
        f = (len(x) + 1) * 0.95
        i = math.floor(f)
        p95 = None if not x else x[0] if i < 1 else x[-1] if i >= len(x) else x[i - 1] + (f - i) * (x[i] - x[i - 1])
        want[key] = (len(rows), sum(r.status >= 400 for r in rows), len({r.device_id for r in rows}), p95 and pytest.approx(p95))
    got = reports.release_health(spark, odd).collect()
    assert {(r.day, r.os, r.app_version): (r.requests, r.errors, r.devices, r.p95) for r in got} == want and len(got) == len(want) > 5


def test_the_first_pair_of_a_key_counts(spark):
    told = spark.createDataFrame([("os/iOS appver/1.2/b appver/9  os",), ("xos/1 os",), ("os/",), (None,)], "a string")
    got = told.select(attribute(F.col("a"), "os").alias("os"), attribute(F.col("a"), "appver").alias("v")).collect()
    assert [tuple(r) for r in got] == [("iOS", "1.2/b"), ("-", "-"), ("", "-"), ("-", "-")]


def test_latency_of_any_span(spark, sf001):
    rows = sorted((r.ts, r.latency) for r in inputs.requests(spark, sf001, ("ts", "latency")).where("latency is not null").collect())
    got = reports.latency_by_span(spark, sf001).collect()
    for r in got:
        held = sorted(x for ts, x in rows if r.start <= ts < r.end)
        assert r.n == len(held) and r.p99 >= r.p95 >= r.p75 >= r.p50
        for p, value in ((0.99, r.p99), (0.95, r.p95), (0.75, r.p75), (0.5, r.p50)):
            ranks = [i for i, x in enumerate(held, 1) if x == value]
            assert ranks and ranks[0] - 0.01 * r.n - 1 <= p * r.n <= ranks[-1] + 0.01 * r.n + 1
    for span in ("hour", "day", "all"):
        assert sum(r.n for r in got if r.span == span) == len(rows)
