"""Latency percentiles per window.

Exact percentiles use the interpolation rule of the latency table (Hyndman and Fan's definition
6): for the n sorted values x1..xn of a window and level p, f = (n+1)p and i = floor(f); the result
is x1 if i = 0, xn if i >= n, else xi + (f - i)(x(i+1) - xi). Spark's ``percentile`` uses a
different rule, so the exact operator works on a value histogram instead:

1. count rows per (group, latency): partial aggregation collapses repeated values map-side;
2. per group, the running count in latency order (a window over the histogram, whose size is
   bounded by the number of distinct latencies, not by the number of requests);
3. for each level, the values at ranks lo and hi are the least latencies whose running count
   reaches the rank, picked by a conditional ``min`` in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.timeutil import bucket_start

# Size of the latency sketches: ranks are off by about 0.3 %.
SKETCH_K = 1000


def latency_histogram(requests: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys, latency) for requests with a latency."""
    return (requests.filter(F.col("latency").isNotNull())
            .groupBy(*keys, "latency").agg(F.count(F.lit(1)).alias("cnt")))


def percentiles_from_histogram(hist: DataFrame, keys: list[str], levels=settings.LEVELS,
                               count_col: str | None = None) -> DataFrame:
    """Exact interpolated percentiles per key from (keys, latency, cnt) rows."""
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("latency").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(
        *keys, "latency",
        F.sum("cnt").over(running).alias("cum"),
        F.sum("cnt").over(by_key).alias("n"),
    )
    aggs = [F.first("n").alias("n")]
    projections = []
    n = F.col("n")
    for p, name in levels:
        f = (n + 1).cast("double") * F.lit(float(p))
        i = F.floor(f).cast("long")
        lo_rank = F.when(i < 1, F.lit(1)).when(i >= n, n).otherwise(i)
        hi_rank = F.when(i < 1, F.lit(1)).when(i >= n, n).otherwise(i + 1)
        frac = F.when((i < 1) | (i >= n), F.lit(0.0)).otherwise(f - i)
        aggs += [
            F.min(F.when(F.col("cum") >= lo_rank, F.col("latency"))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("cum") >= hi_rank, F.col("latency"))).alias(f"_{name}_hi"),
            F.first(frac).alias(f"_{name}_f"),
        ]
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        projections.append((lo + fr * (hi - lo)).alias(name))
    # The window above is partitioned by the keys, so this aggregate reuses its partitioning.
    per_key = ranked.groupBy(*keys).agg(*aggs)
    extra = [F.col("n").alias(count_col)] if count_col else []
    return per_key.select(*keys, *extra, *projections)


def exact_percentiles(requests: DataFrame, keys: list[str], levels=settings.LEVELS,
                      count_col: str | None = None) -> DataFrame:
    return percentiles_from_histogram(latency_histogram(requests, keys), keys, levels, count_col)


def latency_sketches(requests: DataFrame, seconds: int = 60, k: int = SKETCH_K) -> DataFrame:
    """One mergeable summary of the latencies of each window that has any: time, sketch."""
    windowed = requests.where(F.col("latency").isNotNull()).select(bucket_start(F.col("ts"), seconds).alias("time"), "latency")
    return windowed.groupBy("time").agg(F.kll_sketch_agg_double("latency", k).alias("sketch"))


def percentiles_from_sketches(sketches: DataFrame, keys: list[str], levels=settings.LEVELS, k: int = SKETCH_K) -> DataFrame:
    """Number of latencies and approximate percentiles per key, from ``sketches`` alone.

    Each result is one of the latencies, whose rank is off by less than a hundredth of their number.
    """
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", k).alias("_all"))
    found = F.kll_sketch_get_quantile_double("_all", F.array(*[F.lit(float(p)) for p, _ in levels]))
    return merged.select(*keys, F.kll_sketch_get_n_double("_all").alias("n"), found.alias("_q")).select(
        *keys, "n", *[F.col("_q")[i].alias(name) for i, (_, name) in enumerate(levels)])


def approx_percentiles(requests: DataFrame, keys: list[str], levels=settings.LEVELS,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna summaries merged map-side); each result is an
    observed latency whose rank is within n/accuracy of the exact rank. Works on streams too."""
    values = F.percentile_approx("latency", [float(p) for p, _ in levels], accuracy)
    out = requests.filter(F.col("latency").isNotNull()).groupBy(*keys).agg(values.alias("_q"))
    return out.select(*keys, *[F.col("_q")[k].alias(name) for k, (_, name) in enumerate(levels)])
