"""Physical plans: no Python evaluation in the core reports, pruned scans, hash joins."""

import pytest

from gatewatch.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.minute_request_report, reports.minute_latency_report,
                                 reports.daily_visitor_report, reports.province_traffic_report,
                                 reports.metric_push_report])
def test_core_reports_stay_in_the_jvm(spark, odd, job):
    plan = _plan(job(spark, odd))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, odd):
    from gatewatch.plans import ingest

    for df in (reports.reject_counts(spark, odd), ingest.ingest_progress(spark, odd)):
        plan = _plan(df)
        assert "ReadSchema" in plan and "key:binary" not in plan and "timestamp_type" not in plan
    assert "value:binary" not in _plan(ingest.ingest_progress(spark, odd))


def test_lines_are_parsed_once(spark, odd):
    plan = _plan(reports.minute_request_report(spark, odd))
    assert plan.count("split(") == plan.count("gettimestamp(") == 1
