import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.operators import metrics
from gatewatch.plans import reports
from gatewatch.sinks import http, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_skips_stored_keys_and_replay_adds_nothing(spark, odd):
    report = reports.minute_request_report(spark, odd)
    path = settings.run_dir(spark, "append")
    cutoff = dt.datetime(2025, 3, 14, 16, 0, tzinfo=dt.timezone.utc)
    assert tables.append_new_rows(report.filter(F.col("time") < cutoff), path, ["time"]) > 0
    tables.append_new_rows(report, path, ["time"])
    assert tables.append_new_rows(report, path, ["time"]) == 0
    assert _rows(tables.read_table(spark, path).select(*report.columns)) == _rows(report)


def test_replace_windows_restates_only_given_minutes(spark):
    t0 = dt.datetime(2025, 3, 14, 1, 0, tzinfo=dt.timezone.utc)
    rows = [(t0 + dt.timedelta(minutes=i), i) for i in range(5)]
    df = spark.createDataFrame(rows, "time timestamp, n long")
    path = settings.run_dir(spark, "restate")
    tables.append_new_rows(df, path, ["time"])
    tables.replace_windows(spark.createDataFrame([(rows[2][0], 99)], "time timestamp, n long"), path)
    got = sorted(r.n for r in tables.read_table(spark, path).collect())
    assert got == [0, 1, 3, 4, 99]


class FolderTransport:
    """Records each posted body as a file instead of calling a server."""

    def __init__(self, folder, status=200):
        self.folder, self.status = folder, status

    def __call__(self, url, body):
        name = os.path.join(self.folder, f"{os.getpid()}-{len(os.listdir(self.folder))}-{id(body)}.json")
        with open(name, "w") as fh:
            fh.write(body)
        return self.status


def test_push_delivers_every_point(spark, odd, tmp_path):
    points = reports.metric_push_report(spark, odd)
    bodies = metrics.metric_bodies(points)
    http.push_metrics(bodies, "http://metrics.invalid/push", FolderTransport(str(tmp_path)), minutes_per_request=50)
    sent = []
    for f in os.listdir(tmp_path):
        sent += json.load(open(tmp_path / f))
    assert len(sent) == points.count()
    assert {p["metric"] for p in sent} >= {"pv_min", "errcounts", "uv_Min", "abnormalIPCounts", "uvTotal", "pen99th"}
    assert all(set(p) == set(metrics.POINT_COLUMNS) for p in sent)


def test_push_fails_the_batch_on_error_status(spark, odd, tmp_path):
    bodies = reports.metric_json(spark, odd).limit(3)
    with pytest.raises(Exception):
        http.push_metrics(bodies, "http://metrics.invalid/push", FolderTransport(str(tmp_path), status=500))


def test_metric_bodies_hold_json_numbers(spark, odd):
    rows = reports.metric_json(spark, odd).collect()
    assert rows
    for r in rows[:200]:
        points = json.loads(r.body)
        assert r.n_points == len(points)
        for p in points:
            assert isinstance(p["timestamp"], int) and p["timestamp"] == r.timestamp
            assert isinstance(p["step"], int) and p["step"] == 60
            assert isinstance(p["value"], float)
            assert (p["endpoint"], p["counterType"], p["tags"]) == ("ngxmaster", "GAUGE", "_Minute")
