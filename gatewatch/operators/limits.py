"""Trial of a request limit per client address on logged requests."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch import settings


def accepted(moments: Iterator[pa.RecordBatch], limit: int, span_micros: int) -> Iterator[pa.RecordBatch]:
    """Add how many of the ``n`` requests of each address and moment the limit accepts.

    Rows (ip, at, n) come by address and time. Between batches only the accepted requests of the last
    span are kept, so memory doesn't depend on how busy an address is.
    """
    current, recent, held = None, deque(), 0
    for batch in moments:
        taken = []
        for ip, at, n in zip(*(batch[c].to_pylist() for c in ("ip", "at", "n"))):
            if ip != current:
                current, held = ip, 0
                recent.clear()
            while recent and recent[0][0] <= at - span_micros:
                held -= recent.popleft()[1]
            taken.append(min(n, limit - held))
            if taken[-1]:
                recent.append((at, taken[-1]))
                held += taken[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(taken, pa.int64())], names=["ip", "at", "n", "accepted"])


def rate_limit_trial(requests: DataFrame, limit: int = settings.ABNORMAL_THRESHOLD, span_seconds: int = 60) -> DataFrame:
    """The addresses that a limit of ``limit`` requests in ``span_seconds`` would have blocked at times.

    A request is blocked if ``limit`` earlier ones of its address were accepted less than the span ago.
    Requests of one moment are ordered by arrival and record id. ``requests`` is read twice: pass a stored table.

    Whether a request is accepted depends on all before it, so one task walks through an address, but over
    one row for each moment: at a log's resolution these are seconds, however many requests they hold.
    """
    timed = requests.withColumn("at", F.unix_micros("ts"))
    moments = timed.groupBy("ip", "at").agg(F.count(F.lit(1)).alias("n"))
    # Addresses that never sent more than the limit can't be blocked.
    busy = moments.groupBy("ip").agg(F.sum("n").alias("requests")).where(F.col("requests") > limit)
    ordered = moments.join(busy, "ip", "left_semi").select("ip", "at", "n").repartition("ip").sortWithinPartitions("ip", "at")
    judged = settings.stored(ordered.mapInArrow(lambda rows: accepted(rows, limit, span_seconds * 1_000_000),
                                                "ip string, at long, n long, accepted long"), "judged")
    over = judged.where("n > accepted")
    ips = judged.groupBy("ip").agg(
        F.sum("n").alias("requests"), F.sum(F.col("n") - F.col("accepted")).alias("blocked"),
        F.timestamp_micros(F.min(F.when(F.col("n") > F.col("accepted"), F.col("at")))).alias("first_blocked"),
        F.timestamp_micros(F.max(F.when(F.col("n") > F.col("accepted"), F.col("at")))).alias("last_blocked")).where("blocked > 0")
    place = F.row_number().over(Window.partitionBy("ip", "at").orderBy("arrival", "topic", "partition", "offset"))
    late = timed.join(over.select("ip", "at", "accepted"), ["ip", "at"]).withColumn("place", place).where("place > accepted")
    devices = late.select("ip", "device_id").distinct().groupBy("ip").agg(F.count(F.lit(1)).alias("devices"))
    return ips.join(devices, "ip")
