"""Thirteen hand-written lines through every per-minute report, with expectations worked out by
hand: window edges, local midnight, rejects, the substring filter and overlapping ranges.
All addresses, devices and ranges are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatewatch.operators import geo, latency, parse, traffic, visitors
from gatewatch.sources.kafka import read_log_records
from gatewatch.sources.ranges import ip_range_table
from tests.helpers import log_line, records

# ip, local time (+0800), request, status, device, latency
LINES = [
    ("10.0.0.1", "05/Apr/2017:23:58:05", "GET /a HTTP/1.1", "200", "d1", "0.100"),
    ("10.0.0.1", "05/Apr/2017:23:58:20", "POST /b HTTP/1.1", "404", "d1", "0.200"),
    ("10.0.0.1", "05/Apr/2017:23:58:40", "GET /a HTTP/1.1", "500", "d2", "0.300"),
    ("10.0.1.0", "05/Apr/2017:23:58:59", "GET /c HTTP/1.1", "399", "-", "0.400"),
    ("10.0.0.255", "05/Apr/2017:23:59:00", "GET /a HTTP/1.1", "400", "d2", "1.000"),
    ("10.0.0.255", "05/Apr/2017:23:59:10", "GET /a HTTP/1.1", "200", "d3", "3.000"),
    ("10.0.0.1", "05/Apr/2017:23:59:20", "HEAD /a HTTP/1.1", "200", "d9", "9.000"),
    ("8.8.8.8", "05/Apr/2017:23:59:30", "HEAD /GETTING HTTP/1.1", "200", "d4", "2.000"),
    ("200.1.1.1", "06/Apr/2017:00:00:00", "GET /a HTTP/1.1", "502", "d1", "0.500"),
    ("1.0.0.1", "06/Apr/2017:00:02:10", "GET /a HTTP/1.1", "200", "d5", "-"),
    ("1.0.1.1", "06/Apr/2017:00:02:20", "GET /a HTTP/1.1", "200", "d5", "0.700"),
    ("10.0.0.1", "06/Apr/2017:00:02:30", "GET /a HTTP/1.1", None, None, None),
    ("10.0.0.1", "06/Apr/2017:00:02:40", "GET /a HTTP/1.1", "abc", "d6", "0.100"),
]

RANGES = [
    "167772160 167772415 中国 * 广东",
    "167772160 167772671 中国 * 北京",
    "134744064 134744319 美国 * *",
    "16777216 16777471 * * *",
    "16777472 16777727 中国 * *",
    "1 2 中国 x",
]


def _minute(local_hhmm):
    day = 5 if local_hhmm.startswith("23") else 6
    h, m = map(int, local_hhmm.split(":"))
    return dt.datetime(2017, 4, day, h, m) - dt.timedelta(hours=8)


@pytest.fixture(scope="module")
def classified(spark):
    lines = []
    for ip, t, req, status, dev, lat in LINES:
        if status is None:
            lines.append(log_line(ip=ip, time=t + " +0800", request=req, fields=3))
        else:
            lines.append(log_line(ip=ip, time=t + " +0800", request=req, status=status, device=dev, latency=lat))
    recs = read_log_records(records(spark, lines))
    decoded = parse.decode_payload(recs, keep=("topic", "partition", "offset", "timestamp"))
    return parse.classify(parse.filter_methods(decoded)).cache()


@pytest.fixture(scope="module")
def req(classified):
    return parse.typed_requests(classified)


def _utc(rows):
    """Rows keyed by their minute (the sessions here run in UTC, so collected times are UTC)."""
    return {r.time.replace(tzinfo=None): r for r in rows}


def test_rejects(classified):
    got = {r.offset: r.reason for r in parse.rejected_lines(classified).collect()}
    assert got == {11: "short", 12: "bad_status"}


def test_request_summary(req):
    rows = _utc(traffic.request_summary(req).collect())
    expect = {"23:58": (4, 2, {"errs_404": 1}, 3), "23:59": (3, 1, {"errs_400": 1}, 3),
              "00:00": (1, 1, {"errs_502": 1}, 1), "00:02": (2, 0, {}, 1)}
    assert set(rows) == {_minute(k) for k in expect}
    for k, (pv, errs, codes, uv) in expect.items():
        r = rows[_minute(k)]
        assert (r.pv_minute, r.errs_minute, r.uv_minute) == (pv, errs, uv)
        for c in ("errs_400", "errs_404", "errs_405", "errs_408", "errs_499", "errs_502", "errs_503"):
            assert getattr(r, c) == codes.get(c, 0)


def test_dense_summary_and_daily_visitors(req):
    rows = _utc(visitors.dense_summary(req).collect())
    expect = {"23:58": (4, 3), "23:59": (3, 5), "00:00": (1, 1), "00:01": (0, 1), "00:02": (2, 2)}
    assert {k: (rows[_minute(k)].pv_minute, rows[_minute(k)].uv_day) for k in expect} == expect
    assert len(rows) == 5
    daily = {k: v.uv for k, v in _utc(visitors.daily_visitors(req).collect()).items()}
    assert daily == {_minute("23:58"): 3, _minute("23:59"): 5, _minute("00:00"): 1, _minute("00:02"): 2}


def test_latency(req):
    rows = _utc(latency.exact_percentiles(traffic.with_window(req, 60), ["time"]).collect())
    expect = {"23:58": (0.4, 0.4, 0.375, 0.25), "23:59": (3, 3, 3, 2), "00:00": (0.5,) * 4, "00:02": (0.7,) * 4}
    assert set(rows) == {_minute(k) for k in expect}
    for k, vals in expect.items():
        r = rows[_minute(k)]
        assert (r.pen99th, r.pen95th, r.pen75th, r.pen50th) == pytest.approx(vals)


def test_abnormal_addresses(req):
    by_ip = traffic.requests_by_ip(req)
    got = [(r.time, r.ip, r.frequency) for r in traffic.abnormal_ips(by_ip, 2).collect()]
    assert [(ip, n) for _, ip, n in got] == [("10.0.0.1", 3)]
    counts = {k: v.n for k, v in _utc(traffic.abnormal_ip_counts(by_ip, 2).collect()).items()}
    assert counts == {_minute("23:58"): 1, _minute("23:59"): 0, _minute("00:00"): 0, _minute("00:02"): 0}


def test_locations(spark, req):
    ranges = ip_range_table(spark.createDataFrame(list(enumerate(RANGES, 1)), "line_no long, value string"))
    located = geo.locate_rows(traffic.requests_by_ip(req), ranges)
    got = {}
    for r in located.groupBy("time", "location").agg(F.sum("frequency").alias("n")).collect():
        got.setdefault(r.time, {})[r.location] = r.n
    got = {k.replace(tzinfo=None): v for k, v in got.items()}
    assert got == {_minute("23:58"): {"广东": 3, "北京": 1}, _minute("23:59"): {"广东": 2, "美国": 1},
                   _minute("00:00"): {"unknown": 1}, _minute("00:02"): {"unknown_country": 1, "unknown_proc": 1}}


def test_time_labels_across_local_midnight(spark, req):
    from gatewatch.functions.timeutil import epoch_seconds, local_label

    minutes = traffic.with_window(req, 60).select("time").distinct()
    got = {r.label: r.epoch for r in minutes.select(local_label(F.col("time"), 8 * 3600).alias("label"),
                                                      epoch_seconds(F.col("time")).alias("epoch")).collect()}
    utc = dt.timezone.utc
    assert got == {
        "2017/04/05 23:58": int(dt.datetime(2017, 4, 5, 15, 58, tzinfo=utc).timestamp()),
        "2017/04/05 23:59": int(dt.datetime(2017, 4, 5, 15, 59, tzinfo=utc).timestamp()),
        "2017/04/06 00:00": int(dt.datetime(2017, 4, 5, 16, 0, tzinfo=utc).timestamp()),
        "2017/04/06 00:02": int(dt.datetime(2017, 4, 5, 16, 2, tzinfo=utc).timestamp()),
    }
