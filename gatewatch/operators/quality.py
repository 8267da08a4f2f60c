"""Input-quality counts per hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.functions.timeutil import hour_start
from gatewatch.operators.parse import classify, decode_payload, method_filter

RECORD_ID = ["topic", "partition", "offset"]

# Record classes other than a valid request, in the order of their integer codes 1..5.
CLASSES = ("null_value", "filtered", "short", "bad_status", "bad_time")


def reject_counts(records: DataFrame) -> DataFrame:
    """Copies beyond the first, null payloads, rejects by reason and filtered-out lines per hour.

    Every row (copies included) is classified by narrow column expressions; then one aggregate
    per record id counts its copies and keeps its class. The shuffle carries ids, times and a
    small class code, never payloads; copies are exact, so any copy's class is the record's.
    """
    lines = decode_payload(records, keep=(*RECORD_ID, "timestamp"))
    kept = method_filter(F.col("line"))
    classified = classify(lines, keep=(*RECORD_ID, "timestamp"), arrival=None)
    # Classes as small integers, so the per-record aggregate stays a hash aggregation.
    code = (F.when(F.col("line").isNull(), F.lit(1))
            .when(~kept, F.lit(2))
            .when(F.col("reason") == "short", F.lit(3))
            .when(F.col("reason") == "bad_status", F.lit(4))
            .when(F.col("reason") == "bad_time", F.lit(5)))
    per_row = classified.select(*RECORD_ID, "timestamp", code.alias("code"))
    per_record = per_row.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp"), F.max("code").alias("code"))
    # element_at with a null index does not give null, so valid requests are guarded explicitly.
    names = F.when(F.col("code").isNotNull(), F.element_at(F.array(*[F.lit(n) for n in CLASSES]), F.col("code")))
    per_record = per_record.withColumn("label", names)
    # one row per record, exploded into its duplicate count and its class (either may be absent)
    counts = F.array(F.struct(F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("k")),
                     F.struct(F.col("label").alias("reason"), F.lit(1).cast("long").alias("k")))
    flat = per_record.select(hour_start(F.col("timestamp")).alias("time"), F.explode(counts).alias("c")).select(
        "time", "c.reason", "c.k").filter(F.col("reason").isNotNull() & (F.col("k") > 0))
    return flat.groupBy("time", "reason").agg(F.sum("k").cast("long").alias("n"))
