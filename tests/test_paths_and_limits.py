"""Steps between endpoints, breakdowns of errors and trials of a request limit against plain loops over the requests."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from gatewatch.functions.text import endpoint
from gatewatch.operators import limits, visits
from gatewatch.plans import inputs, reports


def _endpoint(path):
    if path is None:
        return "-"
    return "/".join("{id}" if x and all(c in "0123456789" for c in x) else x for x in path.split("?")[0].split("/"))


def _in_order(rows):
    return sorted(rows, key=lambda r: (r.ts, r.arrival, r.topic, r.partition, r.offset))


def test_endpoints(spark):
    paths = ["/a/12/34/b?x/5", "7", "/a1/1b/٣", "//0/", "", None, "/9\n"]
    got = spark.createDataFrame([(p,) for p in paths], "path string").select(endpoint(F.col("path"))).collect()
    assert [r[0] for r in got] == [_endpoint(p) for p in paths]


def _steps(rows, idle=1800):
    by_device, steps, devices = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        by_device[r.device_id].append(r)
    by_device.pop("-", None)
    for device, of_device in by_device.items():
        last = None
        for r in [*_in_order(of_device), None]:
            new = last is None or r is None or (r.ts - last.ts).total_seconds() > idle
            made = [(last and _endpoint(last.path), None)] * (new and last is not None)
            if r is not None:
                made.append((None if new else _endpoint(last.path), _endpoint(r.path)))
            for step in made:
                steps[step] += 1
                devices[step].add(device)
            last = r
    return {(*step, n, len(devices[step])) for step, n in steps.items()}


def test_transitions(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = inputs.requests(spark, folder, ("ts", "path", "device_id", "arrival"), keep_id=True).collect()
        got = [tuple(r) for r in reports.endpoint_transitions(spark, folder).collect()]
        assert set(got) == _steps(rows) and len(got) == len(set(got)) > 5
        visits_made = reports.device_visits(spark, folder).count()
        assert sum(r[2] for r in got if r[0] is None) == sum(r[2] for r in got if r[1] is None) == visits_made


def test_transitions_across_hours(spark):
    # Made-up requests of one device around full hours, the last one just after half an hour's pause.
    t0 = dt.datetime(2025, 3, 14, 1, 50, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(minutes=m), p, "d", t0, "t", 0, i) for i, (m, p) in enumerate([(0, "/a"), (20, "/b/1"), (50, "/b/2"), (80.02, None)])]
    table = spark.createDataFrame(rows, "ts timestamp, path string, device_id string, arrival timestamp, topic string, partition int, offset long")
    assert {tuple(r) for r in visits.endpoint_transitions(table).collect()} == {
        (None, "/a", 1, 1), ("/a", "/b/{id}", 1, 1), ("/b/{id}", "/b/{id}", 1, 1), ("/b/{id}", None, 1, 1), (None, "-", 1, 1), ("-", None, 1, 1)}


def test_error_breakdown(spark, odd):
    def version(text):
        return next((x.split("/", 1)[1] for x in (text or "").split(" ") if x.startswith("appver/")), "-")

    places = {r.ip: r.location for r in reports.locate_ips(spark, odd).collect()}
    requests, errors = Counter(), Counter()
    for r in inputs.requests(spark, odd, ("ts", "ip", "path", "status"), fields={"told": 10}).collect():
        day = (r.ts.astimezone(dt.timezone.utc) + dt.timedelta(hours=8)).date()
        for key in product([day], (_endpoint(r.path), None), (places[r.ip], None), (version(r.told), None)):
            requests[key] += 1
            errors[key] += r.status >= 400
    want = {k: (n, errors[k], pytest.approx(n * errors[k[0], None, None, None] / requests[k[0], None, None, None])) for k, n in requests.items()}
    got = reports.error_breakdown(spark, odd).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want and len(got) == len(want) > 20


def _blocked(rows, limit, span):
    by_ip, want = defaultdict(list), set()
    for r in rows:
        by_ip[r.ip].append(r)
    for ip, of_ip in by_ip.items():
        accepted, blocked = [], []
        for r in _in_order(of_ip):
            full = sum(t > r.ts - dt.timedelta(seconds=span) for t in accepted[-limit:]) >= limit
            (blocked.append(r) if full else accepted.append(r.ts))
        if blocked:
            want.add((ip, len(of_ip), len(blocked), blocked[0].ts, blocked[-1].ts, len({r.device_id for r in blocked})))
    return want


def test_rate_limit(spark, odd, sf001):
    for folder, limit, span in ((sf001, 50, 60), (odd, 3, 60), (sf001, 5, 600)):
        req = inputs.requests(spark, folder, ("ts", "ip", "device_id", "arrival"), keep_id=True)
        got = [tuple(r) for r in limits.rate_limit_trial(req, limit, span).collect()]
        assert set(got) == _blocked(req.collect(), limit, span) and len(got) == len(set(got)) > 0
    abnormal = {r.ip for r in reports.abnormal_ip_report(spark, sf001).collect()}
    assert abnormal <= {r.ip for r in reports.rate_limit_trial(spark, sf001).collect()}
