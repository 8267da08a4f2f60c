"""Kafka ingest reports: progress per partition, lag against the log end, resume offsets.

All inputs are keyed by (topic, partition); the only ordered computations are windows partitioned
by Kafka partition, so each task sees one partition's offsets or commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]


def ingest_progress(records: DataFrame) -> DataFrame:
    """Least and greatest offset, distinct offsets and last arrival per partition.

    Copies are dropped by a (topic, partition, offset) aggregation first, so the distinct count is
    a plain count and a hot partition's offsets spread over tasks by offset.
    """
    per_offset = records.groupBy(*PARTITION, "offset").agg(F.max("timestamp").alias("timestamp"))
    return per_offset.groupBy(*PARTITION).agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("last_arrival"))


def latest_end_offsets(end_offsets: DataFrame) -> DataFrame:
    """Per partition: end offset of the most recent answered observation (ties: greatest end)."""
    answered = end_offsets.filter(F.col("end_offset").isNotNull())
    best = answered.groupBy(*PARTITION).agg(
        F.max_by("end_offset", F.struct("observed_at", "end_offset")).alias("end_offset"))
    return best


def consumer_lag(progress: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Records the log end is ahead of the next offset to read; 0 when the end is unknown."""
    ends = latest_end_offsets(end_offsets)
    joined = progress.join(ends, PARTITION, "left")
    lag = F.coalesce(F.col("end_offset") - (F.col("max_offset") + 1), F.lit(0)).cast("long")
    return joined.select(*PARTITION, "max_offset", "end_offset", lag.alias("lag"))


def consumer_lag_history(commits: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Lag at every distinct commit against the partition's log end as last observed by then.

    The as-of lookup is a union of commits and observations ordered by time within each Kafka
    partition: an observation sorts before a commit of the same instant, observations of one
    instant by end offset, and ``last(ignorenulls)`` carries the latest end forward. No pair of
    commit and observation is ever formed.
    """
    distinct = commits.select("group_id", *PARTITION, "committed_at", "offset").distinct()
    obs = end_offsets.filter(F.col("end_offset").isNotNull()).select(
        F.lit(None).cast("string").alias("group_id"), *PARTITION, F.col("observed_at").alias("t"),
        F.lit(None).cast("long").alias("offset"), "end_offset", F.lit(0).alias("kind"))
    com = distinct.select("group_id", *PARTITION, F.col("committed_at").alias("t"), "offset",
                          F.lit(None).cast("long").alias("end_offset"), F.lit(1).alias("kind"))
    timeline = obs.unionByName(com)
    upto = (Window.partitionBy(*PARTITION).orderBy("t", "kind", "end_offset")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asof = timeline.withColumn("seen_end", F.last("end_offset", ignorenulls=True).over(upto)).filter(
        F.col("kind") == 1)
    prev = F.lag("offset").over(Window.partitionBy("group_id", *PARTITION).orderBy("t", "offset"))
    out = asof.select(
        "group_id", *PARTITION, F.col("t").alias("committed_at"), "offset",
        F.col("seen_end").alias("end_offset"),
        (F.col("seen_end") - (F.col("offset") + 1)).alias("lag"),
        F.coalesce(F.col("offset") < prev, F.lit(False)).alias("rewind"))
    return out


def resume_offsets(records: DataFrame, commits: DataFrame, end_offsets: DataFrame, group_id: str,
                   from_start: bool = True) -> DataFrame:
    """Offset each partition resumes from after a stop.

    With a commit: commit + 1, clamped into [earliest, latest]. Without: earliest when starting
    from the beginning, else latest. ``latest`` is the last observed log end, or the greatest
    offset + 1 when the broker never answered.
    """
    span = records.groupBy(*PARTITION).agg(F.min("offset").alias("earliest"), F.max("offset").alias("max_offset"))
    ends = latest_end_offsets(end_offsets)
    last_commit = commits.filter(F.col("group_id") == group_id).groupBy(*PARTITION).agg(
        F.max_by("offset", F.struct("committed_at", "offset")).alias("committed"))
    joined = span.join(ends, PARTITION, "left").join(last_commit, PARTITION, "left")
    latest = F.coalesce(F.col("end_offset"), F.col("max_offset") + 1)
    wanted = F.col("committed") + 1
    start = (F.when(F.col("committed").isNull(), F.col("earliest") if from_start else latest)
             .when(wanted > latest, latest)
             .when(wanted < F.col("earliest"), F.col("earliest"))
             .otherwise(wanted))
    source = (F.when(F.col("committed").isNull(), F.lit("default"))
              .when((wanted > latest) | (wanted < F.col("earliest")), F.lit("clamped"))
              .otherwise(F.lit("commit")))
    return joined.select(*PARTITION, start.cast("long").alias("start_offset"), source.alias("source"))
