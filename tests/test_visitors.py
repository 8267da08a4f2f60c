import datetime as dt

from pyspark.sql import functions as F

from gatewatch.operators import visitors


def test_sketch_within_three_percent_on_many_ids(spark):
    base = dt.datetime(2025, 3, 14, 1, 0, tzinfo=dt.timezone.utc)
    df = spark.range(0, 300_000).select(
        (F.lit(base) + F.make_dt_interval(secs=F.col("id") % 3600)).alias("ts"),
        F.concat(F.lit("dev"), (F.col("id") % 150_000).cast("string")).alias("device_id"))
    est = visitors.exact_daily_visitors(df).first()
    assert est.uv == 150_000
    hourly = visitors.hourly_visitors(visitors.hourly_sketches(df)).first()
    assert abs(hourly.uv - 150_000) / 150_000 < 0.03


def test_daily_estimate_restarts_at_local_midnight(spark):
    # Made-up requests: 23:59 and 00:00 local time (UTC+08:00) fall on different days.
    rows = [(dt.datetime(2025, 3, 14, 15, 59, 30, tzinfo=dt.timezone.utc), "a"),
            (dt.datetime(2025, 3, 14, 15, 59, 40, tzinfo=dt.timezone.utc), "b"),
            (dt.datetime(2025, 3, 14, 16, 0, 0, tzinfo=dt.timezone.utc), "a"),
            (dt.datetime(2025, 3, 14, 16, 2, 0, tzinfo=dt.timezone.utc), "c")]
    df = spark.createDataFrame(rows, "ts timestamp, device_id string")
    got = [r.uv for r in visitors.daily_visitors(df).orderBy("time").collect()]
    assert got == [2, 1, 2]


def test_stored_hourly_sketches_merge_and_combine(spark, odd):
    from gatewatch import settings
    from gatewatch.plans import inputs

    req = inputs.requests(spark, odd, ("ts", "device_id", "arrival"))
    cut = req.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(arrival))")).first()[0]
    early = F.unix_micros("arrival") <= F.lit(cut)
    path = settings.run_dir(spark, "hour_sketches")
    visitors.merge_sketches(visitors.hourly_sketches(req.filter(early)), path)
    visitors.merge_sketches(visitors.hourly_sketches(req.filter(~early)), path)
    stored = {r.time: r.uv for r in spark.read.parquet(path).select(
        "time", F.hll_sketch_estimate("sketch").alias("uv")).collect()}
    direct = {r.time: r.uv for r in visitors.hourly_visitors(visitors.hourly_sketches(req)).collect()}
    assert stored == direct
    lo = dt.datetime(2025, 3, 13, 16, 0, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2025, 3, 14, 16, 0, tzinfo=dt.timezone.utc)
    est = visitors.distinct_between(spark, path, lo, hi).first().uv
    exact = req.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))).select("device_id").distinct().count()
    assert abs(est - exact) <= 0.03 * exact


def test_reports_from_stored_sketches_of_no_requests(spark, odd, tmp_path):
    from gatewatch.plans import reports

    spark.read.parquet(f"{odd}/log_messages.parquet").limit(0).write.parquet(f"{tmp_path}/log_messages.parquet")
    assert reports.hourly_visitors_approx(spark, str(tmp_path)).count() == 0
    assert reports.latency_by_span(spark, str(tmp_path)).where("n > 0").count() == 0
