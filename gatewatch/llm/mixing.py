"""Interleaving sources to target weights as a Pfair schedule.

A source with weight w owes its block j by position ceil(j / w) and may not send it before
floor((j - 1) / w). Taking the block with the earliest deadline at each position keeps every source
within one block of its target at all times. One pass over the positions notes how many blocks
each source has sent at the start of every stretch; from there the stretches are laid out in parallel.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.frames import groups_of, leading, number_rows, set_aside

# Weights are whole shares of this number, far more than a mixture has positions.
FINENESS = 1 << 60

# Positions that a task lays out at a time.
STRETCH = 100_000

# Positions up to which every executor gets them all, so that the documents need no shuffle.
BROADCAST_POSITIONS = 500_000

BLOCK_ROWS = 16


def tempered(counts: dict[str, int], power: float) -> dict[str, float]:
    """Target weights in proportion to ``count ** power``: below 1, small sources gain weight."""
    raised = {k: n ** power for k, n in counts.items()}
    return {k: x / sum(raised.values()) for k, x in raised.items()}


def whole_shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """``weights`` as whole shares of ``period``, one at least, by largest remainder."""
    free, total = period - len(weights), sum(map(Fraction, weights.values()))
    exact = {k: free * Fraction(w) / total for k, w in weights.items()}
    shares = {k: 1 + int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[: period - sum(shares.values())]:
        shares[k] += 1
    return shares


def schedule(shares: dict[str, int], start: int = 0, sent: dict[str, int] | None = None) -> Iterator[str]:
    """The source of each position of one period from ``start`` on, earliest deadline first.

    ``sent`` has the blocks that each source has sent before ``start``.
    """
    period, ready = sum(shares.values()), []
    waiting = [((sent or {}).get(k, 0) * period // shares[k], k, (sent or {}).get(k, 0) + 1) for k in shares]
    heapq.heapify(waiting)
    for now in range(start, period):
        while waiting and waiting[0][0] <= now:
            _, k, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-j * period // shares[k]), k, j))
        _, k, j = heapq.heappop(ready)
        yield k
        heapq.heappush(waiting, (j * period // shares[k], k, j + 1))


def stretches(shares: dict[str, int], blocks: dict[str, int]) -> tuple[list[tuple[int, dict[str, int]]], int, dict[str, int]]:
    """Start of each stretch with the blocks sent before it, until every source has sent its ``blocks``.

    Also the number of positions, and the blocks that each source has sent in them.
    """
    starts, sent, unsent = [], dict.fromkeys(shares, 0), len(blocks)
    for now, k in enumerate(schedule(shares)):
        if now % STRETCH == 0:
            starts.append((now, dict(sent)))
        sent[k] += 1
        unsent -= sent[k] == blocks[k]
        if not unsent:
            return starts, now + 1, sent
    raise ValueError("a weight is too small for its source ever to be sent")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.9, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source and others) with epoch, block, position and place.

    Each source's rows are shuffled and cut into blocks of ``BLOCK_ROWS``; ``position`` orders the
    blocks of all sources, and ``place`` the rows of a block. The mixture goes on until every row
    has been sent. A source that runs out before that starts again: its rows come once for each
    ``epoch``. Without ``weights`` by source, the sources' row counts to ``power`` set them. Rows
    with a null source are a source named "". A source missing in ``weights`` is an error.
    """
    docs = docs.drop("epoch", "block", "position", "place")
    renamed, columns = set_aside(docs, "doc_id", "text", "source")
    rows = renamed.withColumns({"_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
                             "_draw": F.xxhash64(F.lit(seed), "doc_id", "text")})
    counts = {r["_source"]: r["count"] for r in rows.groupBy("_source").count().collect()}
    if not counts:
        return docs.selectExpr("*", "0L epoch", "0L block", "0L position", "0L place")
    weights = weights or tempered(counts, power)
    if missing := sorted(counts.keys() - weights.keys()):
        raise ValueError(f"no weight for sources {missing[:5]}")
    if any(weights[k] <= 0 for k in counts):
        raise ValueError("weights must be positive, as every row is sent")
    shares = whole_shares({k: weights[k] for k in counts}, FINENESS)
    blocks = {k: -(-n // BLOCK_ROWS) for k, n in counts.items()}
    starts, length, total = stretches(shares, blocks)
    size = STRETCH

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sent, sources, numbers = dict(row["sent"]), [], []
                places = range(row["start"], min(row["start"] + size, length))
                for _, k in zip(places, schedule(shares, row["start"], dict(sent))):
                    sources.append(k)
                    numbers.append(sent[k])
                    sent[k] += 1
                yield pa.RecordBatch.from_pydict({"_source": pa.array(sources, pa.string()), "block": pa.array(numbers, pa.int64()),
                                                  "position": pa.array(places, pa.int64())})

    spark = docs.sparkSession
    positions = spark.createDataFrame(starts, "start long, sent map<string, long>").mapInArrow(lay_out, "_source string, block long, position long")
    if length <= BROADCAST_POSITIONS:
        positions = F.broadcast(positions)
    plan = spark.createDataFrame([(k, blocks[k], total[k]) for k in counts], "_source string, _blocks long, _sent long")

    groups = groups_of(sum(counts.values()))
    rows = number_rows(rows, ["_source"], leading("_draw", groups), ["_draw", "doc_id"], "_rank").join(F.broadcast(plan), "_source")
    first = F.expr(f"_rank div {BLOCK_ROWS}")
    turns = F.expr(f"(_sent - (_rank div {BLOCK_ROWS}) + _blocks - 1) div _blocks")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), turns - 1)))
    rows = rows.withColumn("block", F.col("epoch") * F.col("_blocks") + first)
    rows = rows.join(positions, ["_source", "block"])
    return rows.select(*columns, "epoch", "block", "position", F.expr(f"_rank % {BLOCK_ROWS}").alias("place"))
