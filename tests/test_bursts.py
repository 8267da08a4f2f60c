"""Address bursts against a brute-force scan of each address's sorted requests."""

import datetime as dt

from gatewatch.operators import traffic
from gatewatch.plans import inputs, reports


def _brute(rows, threshold, gap):
    by_ip = {}
    for ts, ip, dev in rows:
        by_ip.setdefault(ip, []).append((ts, dev))
    out = set()
    for ip, reqs in by_ip.items():
        reqs.sort()
        run = [reqs[0]]
        for cur in reqs[1:]:
            if (cur[0] - run[-1][0]).total_seconds() > gap:
                if len(run) > threshold:
                    out.add((ip, run[0][0], run[-1][0], len(run), len({d for _, d in run})))
                run = []
            run.append(cur)
        if len(run) > threshold:
            out.add((ip, run[0][0], run[-1][0], len(run), len({d for _, d in run})))
    return out


def test_bursts_match_brute_force_on_stored_requests(spark, odd):
    req = inputs.requests(spark, odd, ("ts", "ip", "device_id"))
    rows = [tuple(r) for r in req.collect()]
    for threshold, gap in [(50, 60), (3, 60), (5, 300)]:
        got = {(r.ip, r.start, r.end, r.requests, r.devices)
               for r in traffic.ip_bursts(req, threshold, gap).collect()}
        assert got == _brute(rows, threshold, gap)
    assert reports.ip_bursts(spark, odd).count() == len(_brute(rows, 50, 60))


def test_gap_boundaries(spark):
    # Made-up requests: gaps of exactly 60 s stay in one burst, 61 s splits.
    t0 = dt.datetime(2025, 3, 14, 1, 0, 30, tzinfo=dt.timezone.utc)
    offsets = [0, 60, 120, 181, 182]
    df = spark.createDataFrame([(t0 + dt.timedelta(seconds=s), "1.1.1.1", "d") for s in offsets],
                               "ts timestamp, ip string, device_id string")
    got = sorted(r.requests for r in traffic.ip_bursts(df, 0, 60).collect())
    assert got == [2, 3]
