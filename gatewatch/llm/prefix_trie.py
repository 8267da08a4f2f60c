"""The trie of conversation openings, with totals over subtrees rolled up in bands of depth.

Each distinct sequence of first turns is a node. Adding a value of every node to all nodes above it
would make as many rows as the trie is deep for each node. Adding it to the parent, level by level,
would take as many rounds. Instead nodes add only to those above them within a band of ``BAND`` levels.
The tops of the bands form a trie of their own, which is treated alike. Once their totals are complete,
they are added to the nodes of the band above. So a node makes ``BAND`` rows at most each way, and the
number of rounds grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.frames import store

BAND = 8

# Neighbouring conv_ids that are written as one text on the way to a hash of them all.
ID_RANGE = 10_000


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation: conv_id, depth, node, chars and last.

    ``node`` stands for the turns so far: it's made of sums of hashes that cover each turn and its place.
    """
    turns = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    hashes = [F.xxhash64(*x).cast("decimal(20, 0)") for x in (("depth", "role", "text"), ("text", "role", "depth"))]
    turns = turns.select("conv_id", "depth", F.char_length("text").cast("long").alias("chars"), *[h.alias(f"h{i}") for i, h in enumerate(hashes)])
    none = F.lit(0).cast("decimal(20, 0)")
    roots = conversations.select("conv_id").where("conv_id is not null").union(turns.select("conv_id")).distinct()
    rows = turns.union(roots.select("conv_id", F.lit(0).cast("long"), F.lit(0).cast("long"), none, none))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    node = F.unhex(F.md5(F.concat_ws(",", *[F.sum(h).over(so_far.rowsBetween(Window.unboundedPreceding, 0)) for h in ("h0", "h1")])))
    return rows.select("conv_id", "depth", node.alias("node"), "chars", F.lead("depth").over(so_far).isNull().alias("last"))


def _sums(rows: DataFrame, values: list[str]) -> DataFrame:
    return rows.groupBy("node").agg(*[F.sum(x).alias(x) for x in values])


def subtree_sums(own: DataFrame, prefixes: DataFrame, deepest: int, values: list[str], step: int = 1) -> DataFrame:
    """For each node of ``own`` (node, conv_id, depth, values), the sums of ``values`` over its subtree.

    The nodes lie at multiples of ``step`` in depth, and conv_id names a conversation that passes them.
    ``prefixes`` (conv_id, depth, node) holds the ways down to them.
    """
    level = F.floor(F.col("depth") / step)
    way = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-BAND, -1)
    above = prefixes.where(F.col("depth") % step == 0).select("conv_id", "depth", F.collect_list("node").over(way).alias("above"))
    # The top of a band reaches to the top of the band above, and every other node to that of its own.
    reach = (F.pmod(level - 1, F.lit(BAND)) + 1).cast("int")
    paths = own.where("depth > 0").select("conv_id", "depth").join(above, ["conv_id", "depth"])
    paths = paths.select("conv_id", "depth", F.explode(F.slice("above", -reach, reach)).alias("node"))
    top = level % BAND == 0

    def lifted(rows: DataFrame) -> DataFrame:
        return rows.drop("node").join(paths, ["conv_id", "depth"]).select("node", *values)

    band = _sums(own.select("node", *values).union(lifted(own.where(~top))), values)
    band = store(own.drop(*values).join(band, "node"), "band")
    if deepest < BAND * step:
        return band
    tops = store(subtree_sums(band.where(top), prefixes, deepest, values, step * BAND), "tops")
    rest = band.where(~top)
    return tops.unionByName(rest.drop(*values).join(_sums(rest.select("node", *values).union(lifted(tops)), values), "node"))


def _digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids in ascending order, joined by commas: node, ends_sha256.

    Many conversations can be alike. So ids become texts by range, and the texts pass through the hash one by one.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for this, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if this == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = this, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([x for x, _ in done], pa.binary()), "ends_sha256": pa.array([x for _, x in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

    return texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at ``depth`` d is a sequence of d turns; the root has none. ``conv_id`` is its least
    conversation, ``parent_conv_id`` that of the node above, ``n_convs`` the conversations that start
    with it and ``n_children`` the nodes right below. Over the subtree, itself included, ``n_leaves``
    counts nodes without children, and ``saved_tokens`` the characters that needn't be processed again
    if each node's last text is processed once. ``ends_sha256`` hashes the conversations that end here.

    ``conversations`` (conv_id) may name some without any turns. Turns are in order of turn, null
    first, then role and text. Null roles and texts are empty; rows without a conv_id are left out.
    """
    prefixes = store(_prefixes(turns, turns if conversations is None else conversations), "prefixes")
    nodes = prefixes.groupBy("node", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    # The least conversation of a node passes its parent too.
    parents = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = store(nodes.join(parents, ["conv_id", "depth"], "left"), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    own = nodes.select("node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    deepest = prefixes.agg(F.max("depth")).first()[0] or 0
    sums = subtree_sums(own, prefixes, deepest, ["n_leaves", "saved_tokens"]).select("node", "n_leaves", "saved_tokens")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _digest_ids(prefixes.where("last").select("node", "conv_id"))
    return (nodes.join(sums, "node").join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
