"""Laws between reports over the stored tables."""

from pyspark.sql import functions as F

from gatewatch.plans import reports


def test_province_uv_sums_to_page_views(spark, odd):
    prov = reports.province_traffic_report(spark, odd).groupBy("time").agg(F.sum("uv").alias("uv"))
    pv = reports.minute_request_report(spark, odd).select("time", "pv_minute")
    assert prov.join(pv, "time", "full").filter(~F.col("uv").eqNullSafe(F.col("pv_minute"))).count() == 0


def test_errors_by_status_sum_to_errors(spark, odd):
    errs = reports.errors_by_status(spark, odd).groupBy("time").agg(F.sum("n").alias("n"))
    summary = reports.minute_request_report(spark, odd).filter("errs_minute > 0").select("time", "errs_minute")
    assert errs.join(summary, "time", "full").filter(~F.col("n").eqNullSafe(F.col("errs_minute"))).count() == 0


def test_dense_summary_covers_every_minute(spark, odd):
    dense = reports.dense_request_summary(spark, odd)
    span = dense.agg(F.min("time").alias("lo"), F.max("time").alias("hi"), F.count("*").alias("n")).first()
    assert span.n == (span.hi - span.lo).total_seconds() // 60 + 1
    sparse = reports.minute_request_report(spark, odd)
    assert dense.filter("pv_minute > 0").count() == sparse.count()


def test_restated_minutes_match_full_report(spark, odd):
    restated = reports.restate_late_windows(spark, odd)
    full = reports.minute_request_report(spark, odd)
    cols = [c for c in full.columns]
    assert restated.select(*cols).subtract(full).count() == 0
    assert restated.filter("late <= 0").count() == 0


def test_single_report_operators_agree_with_the_summary(spark, odd):
    from gatewatch.operators import traffic
    from gatewatch.plans import inputs

    req = inputs.requests(spark, odd, ("ts", "status", "device_id"))
    summary = traffic.request_summary(req)
    parts = (traffic.page_views(req).join(traffic.error_count(req), "time")
             .join(traffic.error_columns(req), "time").join(traffic.unique_visitors(req), "time"))
    renamed = parts.select("time", F.col("pv").alias("pv_minute"), F.col("errors").alias("errs_minute"),
                           *[c for c in parts.columns if c.startswith("errs_")], F.col("uv").alias("uv_minute"))
    assert renamed.select(*summary.columns).subtract(summary).count() == 0
    assert renamed.count() == summary.count()
    assert traffic.error_requests(req).filter("status < 400").count() == 0


def test_dense_visitor_estimate_equals_daily_report_on_busy_minutes(spark, odd):
    dense = reports.dense_request_summary(spark, odd).filter("pv_minute > 0").select("time", "uv_day")
    daily = reports.daily_visitor_report(spark, odd)
    joined = dense.join(daily, "time", "full")
    assert joined.filter(~F.col("uv_day").eqNullSafe(F.col("uv"))).count() == 0
