import random

import numpy as np
from gatewatch import settings
from gatewatch.operators import latency

LEVELS = ((0.0, "p0"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95"), (0.99, "p99"), (1.0, "p100"))


def weibull(values, p):
    """Rank (n+1)p interpolation, clamped to the ends."""
    x = sorted(values)
    n = len(x)
    f = (n + 1) * p
    i = int(np.floor(f))
    if i < 1:
        return x[0]
    if i >= n:
        return x[-1]
    return x[i - 1] + (f - i) * (x[i] - x[i - 1])


def test_exact_percentiles_match_the_rule(spark):
    rnd = random.Random(3)
    rows = []
    for g in range(40):
        n = rnd.choice([1, 2, 3, 10, 57, 200])
        for _ in range(n):
            rows.append((g, round(rnd.expovariate(5), 3) if rnd.random() > 0.1 else 0.5))
    rows.append((99, None))
    df = spark.createDataFrame(rows, "g int, latency double")
    got = {r.g: r for r in latency.exact_percentiles(df, ["g"], LEVELS, count_col="n").collect()}
    assert 99 not in got
    for g in {r[0] for r in rows if r[1] is not None}:
        vals = [v for k, v in rows if k == g]
        assert got[g].n == len(vals)
        for p, name in LEVELS:
            assert abs(getattr(got[g], name) - weibull(vals, p)) < 1e-9
        assert np.isclose(got[g].p50, np.percentile(vals, 50, method="weibull"))


def test_one_to_ten_example(spark):
    df = spark.createDataFrame([(0, float(v)) for v in range(1, 11)], "g int, latency double")
    r = latency.exact_percentiles(df, ["g"]).first()
    assert (r.pen99th, r.pen95th, r.pen75th, r.pen50th) == (10.0, 10.0, 8.25, 5.5)


def test_approx_rank_bound(spark):
    rnd = random.Random(5)
    vals = [round(rnd.uniform(0, 3), 3) for _ in range(5000)]
    df = spark.createDataFrame([(0, v) for v in vals], "g int, latency double")
    r = latency.approx_percentiles(df, ["g"]).first()
    x = sorted(vals)
    n = len(x)
    prev = None
    for p, name in settings.LEVELS:
        v = getattr(r, name)
        ranks = [i + 1 for i, y in enumerate(x) if y == v]
        assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
        if prev is not None:
            assert v <= prev
        prev = v


def test_path_groups_cut_the_query_string(spark):
    from pyspark.sql import functions as F

    from gatewatch.functions.text import path_without_query

    rows = [("/a?x=1", 0.1), ("/a?y", 0.3), ("/a", 0.2), ("/B?", 0.5), (None, 0.4), ("/%E8%8C%B6?q", 0.6)]
    df = spark.createDataFrame(rows, "path string, latency double").select(
        path_without_query(F.col("path")).alias("path"), "latency")
    got = {r.path: (r.n, r.p50) for r in latency.exact_percentiles(df, ["path"], ((0.5, "p50"),), "n").collect()}
    assert got == {"/a": (3, 0.2), "/B": (1, 0.5), None: (1, 0.4), "/%E8%8C%B6": (1, 0.6)}
