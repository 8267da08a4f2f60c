"""Exact search for the vectors with the highest inner products, by an impact-ordered index.

Vectors are made of whole numbers and lie in blocks. A block keeps, for each component, its vectors
in ``LEVELS`` segments by value. For a query every segment has an impact: what it can add to a score at
most. The search goes through the segments of all components by descending impact and adds these up.
From time to time it works out which vectors can still be among the best. It stops once scoring those
exactly takes less work than the segments that are left, so the result doesn't depend on where it stops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.frames import store

LEVELS = 16

# Vectors of a block, whose places take 16 bits, and blocks that a task searches one after another.
BLOCK = 16_384
SHELF = 4

# Queries that a task answers; fewer if there aren't enough for all tasks.
QUERIES = 4096

# Segments between two looks at what is still possible.
_LOOK = 64

_PACKED = "ids binary, vectors binary"


def _pack(rows: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows; shorter vectors are filled up with zeros."""
    lists = rows["vector"].combine_chunks()
    vectors = np.zeros((len(lists), dims), np.int64)
    vectors[np.arange(dims) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return rows["vec_id"].to_numpy().astype(np.int64), vectors


@dataclass
class Block:
    """``members[d]`` lists the places of all vectors by level in component ``d``; level ``l`` starts at ``starts[d, l]``."""

    ids: np.ndarray
    vectors: np.ndarray
    members: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Block:
        low = vectors.min(axis=0)
        level = (vectors - low) * LEVELS // (vectors.max(axis=0) - low + 1)
        starts = np.zeros((vectors.shape[1], LEVELS + 1), np.int64)
        for d, own in enumerate(level.T):
            starts[d, 1:] = np.cumsum(np.bincount(own, minlength=LEVELS))
        return cls(ids, vectors, np.argsort(level.T, axis=1, kind="stable").astype(np.uint16), starts)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest value that each segment may hold."""
        low = self.vectors.min(axis=0)[:, None]
        width = self.vectors.max(axis=0)[:, None] - low + 1
        cuts = low - (-np.arange(LEVELS + 1) * width // LEVELS)
        return cuts[:, :-1], cuts[:, 1:] - 1


Best = tuple[np.ndarray, np.ndarray]


def _merge(k: int, a: Best, b: Best) -> Best:
    """The ``k`` best of two lists of (scores, ids), by falling score and rising id."""
    scores, ids = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(block: Block, edges: tuple[np.ndarray, np.ndarray], query: np.ndarray, own: int, k: int, best: Best) -> Best:
    """The ``k`` best vectors of ``best`` and the block for one query, without its ``own`` id."""
    n, dims = block.vectors.shape
    most = np.maximum(query[:, None] * edges[0], query[:, None] * edges[1])
    floor = most.min(axis=1)
    impact = most - floor[:, None]
    sizes = np.diff(block.starts, axis=1)
    order = np.argsort(-impact, axis=None, kind="stable")
    order = order[(sizes.ravel()[order] > 0) & (impact.ravel()[order] > 0)]
    component, level = np.unravel_index(order, impact.shape)
    gains, left = impact.ravel()[order], np.append(np.cumsum(sizes.ravel()[order][::-1])[::-1], 0)
    first, end = block.starts[component, level], block.starts[component, level + 1]

    gained, seen = np.full(n, floor.sum()), np.zeros(n, np.int64)
    others = block.ids != own
    for at in range(0, len(order) + 1, _LOOK):
        # Components that a vector hasn't met yet add no more than the next segment does.
        bound = gained + (dims - seen) * (gains[at] if at < len(gains) else 0)
        if len(best[0]) == k:
            possible = np.flatnonzero((bound >= best[0][-1]) & others)
            if len(possible) * dims <= left[min(at, len(order))]:
                break
        elif n <= k:
            break
        # The vectors ahead so far raise the score that others have to reach.
        ahead = np.argpartition(-gained, min(k, n - 1))[: k + 1]
        ahead = ahead[others[ahead] & ~np.isin(block.ids[ahead], best[1])]
        best = _merge(k, best, (block.vectors[ahead] @ query, block.ids[ahead]))
        for d, a, b, gain in zip(component[at: at + _LOOK], first[at: at + _LOOK], end[at: at + _LOOK], gains[at: at + _LOOK]):
            met = block.members[d, a:b]
            gained[met] += gain
            seen[met] += 1
    else:
        bound = gained
    possible = np.flatnonzero(others & ((bound >= best[0][-1]) if len(best[0]) == k else True))
    possible = possible[~np.isin(block.ids[possible], best[1])]
    return _merge(k, best, (block.vectors[possible] @ query, block.ids[possible]))


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vectors`` (vec_id, embedding) with each component x as ``floor(scale * x)``: vec_id, vector.

    Rows without an id, and vectors that are null or hold null or non-finite components, are left out.
    So are those longer than 2^26 after that, as sums of their products might not fit 64 bits.
    """
    x = F.transform("embedding", lambda x: scale * x.cast("double"))
    length = F.aggregate(x, F.lit(0.0), lambda total, y: total + y * y)
    # A null or NaN component makes the sum null or NaN, which counts as more than any number.
    sound = vectors.where(F.col("vec_id").isNotNull() & (length < 2.0 ** 52))
    return sound.select("vec_id", F.transform(x, lambda y: F.floor(y)).alias("vector")).distinct()


def _dealt(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts))


def most_similar(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``, all if there are fewer.

    Both have columns vec_id and vector (see ``whole_numbers``), with each vec_id once. Returns query_id,
    rank from 1, vec_id and score. Ties go to the smaller vec_id, and no row is found for its own id.
    Of two vectors the shorter counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    dims, n = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1, vectors.count()
    asked = queries.count()
    shelves = n // (BLOCK * SHELF) + 1
    batches = asked // min(QUERIES, asked // (2 * spark.sparkContext.defaultParallelism) + 1) + 1

    def pack(rows: pa.Table) -> pa.Table:
        ids, vectors = _pack(rows, dims)
        return pa.table({"batch": rows["batch"][:1], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    def index(rows: pa.Table) -> pa.Table:
        block = Block.of(*_pack(rows, dims))
        return pa.table({"block": rows["block"][:1]} | {x: [getattr(block, x).tobytes()] for x in ("ids", "vectors", "members", "starts")})

    def answer(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[int, Best] = {}
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        asked = [(i, q) for row in queries.to_pylist() for i, q in
                 zip(np.frombuffer(row["ids"], np.int64).tolist(), np.frombuffer(row["vectors"], np.int64).reshape(-1, dims))]
        for row in blocks.select(["ids", "vectors", "members", "starts"]).to_pylist() if asked else ():
            ids = np.frombuffer(row["ids"], np.int64)
            block = Block(ids, np.frombuffer(row["vectors"], np.int64).reshape(-1, dims),
                          np.frombuffer(row["members"], np.uint16).reshape(dims, -1), np.frombuffer(row["starts"], np.int64).reshape(dims, -1))
            edges = block.edges()
            for i, query in asked:
                found[i] = search(block, edges, query, i, k, found.get(i, none))
        none = [np.zeros(0, np.int64)]
        return pa.table({"query_id": np.concatenate(none + [np.full(len(x[0]), i) for i, x in found.items()]),
                         "vec_id": np.concatenate(none + [x[1] for x in found.values()]), "score": np.concatenate(none + [x[0] for x in found.values()])})

    blocks = vectors.withColumn("block", _dealt(n // BLOCK + 1)).groupBy("block").applyInArrow(
        index, f"block long, {_PACKED}, members binary, starts binary")
    blocks = store(blocks, "vector_index").withColumn("shelf", F.col("block") % shelves)
    asking = queries.withColumn("batch", _dealt(batches)).groupBy("batch").applyInArrow(pack, f"batch long, {_PACKED}")
    # Every batch of queries meets every shelf of blocks in a task of its own.
    blocks = blocks.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)).cast("array<long>")))
    asking = asking.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1)).cast("array<long>")))
    found = blocks.groupBy("batch", "shelf").cogroup(asking.groupBy("batch", "shelf")).applyInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
