"""Stored-table jobs: replay safety, resuming from processed offsets, backfill and restatement."""

import os

from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.operators.restate import is_late
from gatewatch.operators import traffic
from gatewatch.plans import incremental, inputs, reports
from gatewatch.sinks import tables
from gatewatch.sources.files import LINE_ID
from gatewatch.streaming import lines


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_backfill_from_log_folder(spark, odd, tmp_path):
    folder = tmp_path / "archive"
    folder.mkdir()
    archive = spark.read.parquet(os.path.join(odd, "access_lines.parquet")).dropDuplicates(["file", "line_no"])
    by_file = {}
    for r in archive.collect():
        by_file.setdefault(r.file, []).append((r.line_no, r.value))
    for name, rows in by_file.items():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        with open(folder / name.strip("/").replace("/", "_"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(v for _, v in rows))
    store = settings.run_dir(spark, "backfill")
    rebuilt = incremental.backfill_from_folder(spark, str(folder), store)
    want = reports.log_file_backfill(spark, odd)
    assert _rows(rebuilt, want.columns) == _rows(want, want.columns)
    stored = tables.read_table(spark, os.path.join(store, "requests_minute"))
    assert _rows(stored, want.columns) == _rows(want, want.columns)
    rejected = lines.rejects(spark, store, LINE_ID)
    assert rejected.count() > 0 and rejected.columns == ["file", "line_no", "line", "reason"]


def test_restatement_makes_stored_minutes_match_full_report(spark, odd):
    store = settings.run_dir(spark, "restate")
    req = inputs.requests(spark, odd)
    on_time = req.filter(~is_late(600))
    tables.append_new_rows(traffic.request_summary(on_time), os.path.join(store, "requests_minute"), ["time"])
    restated = incremental.restate_late(req, store)
    assert restated.count() > 0
    want = reports.minute_request_report(spark, odd)
    stored = tables.read_table(spark, os.path.join(store, "requests_minute"))
    assert _rows(stored, want.columns) == _rows(want, want.columns)
    days = tables.read_table(spark, os.path.join(store, "uv_day"))
    daily = reports.daily_visitor_report(spark, odd)
    changed = restated.select(F.to_date(F.col("time") + F.expr("INTERVAL 8 HOURS")).alias("d")).distinct()
    want = daily.withColumn("d", F.to_date(F.col("time") + F.expr("INTERVAL 8 HOURS"))).join(changed, "d", "left_semi")
    assert _rows(days, ["time", "uv"]) == _rows(want, ["time", "uv"])
