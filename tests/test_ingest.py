import datetime as dt

from gatewatch.operators import ingest

T0 = dt.datetime(2025, 3, 14, 0, 0, tzinfo=dt.timezone.utc)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_lag_history_as_of_edges(spark):
    # Made-up broker observations and commits of one partition.
    ends = spark.createDataFrame([
        ("weblog", 0, 100, _t(0)), ("weblog", 0, 150, _t(10)), ("weblog", 0, 140, _t(10)),
        ("weblog", 0, None, _t(15)), ("weblog", 0, 300, _t(30)),
    ], "topic string, partition int, end_offset long, observed_at timestamp")
    commits = spark.createDataFrame([
        ("g", "weblog", 0, 50, _t(-5)),     # before any observation
        ("g", "weblog", 0, 90, _t(5)),      # sees the 0-minute observation
        ("g", "weblog", 0, 120, _t(10)),    # same instant as two observations: the greater end
        ("g", "weblog", 0, 120, _t(10)),    # an identical row counts once
        ("g", "weblog", 0, 110, _t(20)),    # rewind; the null observation is skipped
        ("h", "weblog", 0, 10, _t(20)),     # another group's first commit
    ], "group_id string, topic string, partition int, offset long, committed_at timestamp")
    rows = sorted((r.group_id, r.committed_at.replace(tzinfo=None), r.offset, r.end_offset, r.lag, r.rewind)
                  for r in ingest.consumer_lag_history(commits, ends).collect())
    naive = [t.replace(tzinfo=None) for t in (_t(-5), _t(5), _t(10), _t(20))]
    assert rows == [
        ("g", naive[0], 50, None, None, False),
        ("g", naive[1], 90, 100, 9, False),
        ("g", naive[2], 120, 150, 29, False),
        ("g", naive[3], 110, 150, 39, True),
        ("h", naive[3], 10, 150, 139, False),
    ]


def test_resume_offsets_clamp_and_default(spark):
    recs = spark.createDataFrame([("weblog", p, o, T0) for p, o in [(0, 10), (0, 20), (1, 5), (1, 7), (2, 3)]],
                                 "topic string, partition int, offset long, timestamp timestamp")
    ends = spark.createDataFrame([("weblog", 0, 25, _t(1)), ("weblog", 1, None, _t(1))],
                                 "topic string, partition int, end_offset long, observed_at timestamp")
    commits = spark.createDataFrame([("g", "weblog", 0, 999, _t(1)), ("g", "weblog", 1, 2, _t(1)),
                                     ("other", "weblog", 2, 3, _t(1))],
                                    "group_id string, topic string, partition int, offset long, committed_at timestamp")
    got = {r.partition: (r.start_offset, r.source)
           for r in ingest.resume_offsets(recs, commits, ends, "g", from_start=True).collect()}
    assert got == {0: (25, "clamped"), 1: (5, "clamped"), 2: (3, "default")}
    latest = {r.partition: r.start_offset for r in ingest.resume_offsets(recs, commits, ends, "g", False).collect()}
    assert latest[2] == 4
