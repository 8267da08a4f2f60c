"""Hourly latency per device model, against plain Python over the same lines."""

from collections import defaultdict

from pyspark.sql import functions as F

from gatewatch.plans import inputs, reports


def percentile(values: list[float], p: float) -> float:
    f = (len(values) + 1) * p
    i = int(f)
    if i == 0 or i >= len(values):
        return values[0 if i == 0 else -1]
    return values[i - 1] + (f - i) * (values[i] - values[i - 1])


def test_percentiles_of_each_model(spark, sf001):
    lines = {(r["partition"], r["offset"]): r["line"] for r in inputs.lines(spark, sf001).collect()}
    found = defaultdict(list)
    requests = inputs.requests(spark, sf001, ("ts", "latency"), keep_id=True).where("latency is not null")
    for r in requests.withColumn("hour", F.unix_timestamp("ts") - F.unix_timestamp("ts") % 3600).collect():
        model = lines[r["partition"], r["offset"]].split("^^A")[8].strip("".join(map(chr, range(33))))
        found[r["hour"], model].append(r["latency"])
    rows = reports.hourly_latency_by_model(spark, sf001).withColumn("hour", F.unix_timestamp("time")).collect()
    assert {(r["hour"], r["model"]): r["n"] for r in rows} == {k: len(v) for k, v in found.items()}
    for r in rows:
        values = sorted(found[r["hour"], r["model"]])
        for p, name in ((0.99, "p99"), (0.95, "p95"), (0.75, "p75"), (0.5, "p50")):
            assert abs(r[name] - percentile(values, p)) < 1e-9
