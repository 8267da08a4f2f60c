"""Near-duplicate documents by an inverted join on the coordinates of their MinHash signatures.

Two documents are linked if their sets of five-word shingles are similar enough: by default, if they
overlap by 85 % or more. Each distinct set gets a signature of ``COORDINATES`` values; sets this
similar agree in ``least_matches`` coordinates or more (but for a share of ``LOST`` of the pairs right
at the threshold). So they must meet under one of any ``COORDINATES - matches + 1`` coordinates, if
all sets choose theirs in the same order. That order puts rare values first, so passages that many
documents share open no long lists.

Large groups don't become all their pairs. Each posting list first links its members to its most
typical one, then those that differ too much from it to theirs. Only members that this leaves in
different components are compared further, and most of their pairs are ruled out by parity sketches,
which give a number of shingles that two sets differ in at least.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.frames import components, map_texts, store
from gatewatch.llm.words import LOWER, SPACES, Block, mix, sorted_within, split_words, window_hashes, window_starts, word_hashes

COORDINATES = 128
SHINGLE = 5

# Share of the pairs right at the threshold that may be missed; more similar ones are missed less.
LOST = 1e-5

# Counters that estimate how many sets share a signature value. They only order the values, so
# too few of them cost time but no links.
COUNTERS = 1 << 20

# Members of a posting list that are compared at a time; longer lists are compared in blocks.
LIST_BLOCK = 4000

# 64-bit words of a parity sketch. Fewer rule out fewer pairs, but never a link.
SKETCH_WORDS = 32

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(similarity: float) -> int:
    """Coordinates in which all but ``LOST`` of the pairs of this similarity agree."""
    chances = [math.comb(COORDINATES, k) * similarity ** k * (1 - similarity) ** (COORDINATES - k) for k in range(COORDINATES + 1)]
    return int(np.searchsorted(np.cumsum(chances), LOST, "right"))


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted within it, and the first of each text.

    A text of fewer than five words has its whole word sequence as one shingle.
    """
    words = split_words(block, SPACES)
    hashes = word_hashes(block, words, LOWER)
    counts = words.counts
    owner = np.repeat(np.arange(len(block)), counts)
    full = window_starts(words, SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    found = np.concatenate([window_hashes(hashes, full, SHINGLE),
                            window_hashes(hashes, words.bounds[short], counts[short])])
    found, owner = sorted_within(found, np.concatenate([owner[full], short]).astype(np.uint32))
    return found, np.searchsorted(owner, np.arange(len(block) + 1))


def _bytes(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as one binary value."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _set_keys(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros((2, len(found) + 1), np.uint64)
    np.cumsum(mix(found), out=sums[0, 1:])
    np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
    return (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).T


def parity_sketches(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of bits for each set; each shingle flips one of them.

    Shingles that two sets share flip the same bits, so the sets differ in as many shingles as
    their sketches do in bits, or more.
    """
    words = np.zeros((len(bounds) - 1) * SKETCH_WORDS, np.uint64)
    own = np.repeat(np.arange(len(bounds) - 1) * SKETCH_WORDS, np.diff(bounds))
    word = (found >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    np.bitwise_xor.at(words, own + word.astype(np.int64), np.uint64(1) << (found & np.uint64(63)))
    return words.reshape(-1, SKETCH_WORDS)


def may_overlap(size: int, sizes: np.ndarray, sketch: np.ndarray, sketches: np.ndarray, similarity: float = 0.85) -> np.ndarray:
    """Whether a set can overlap by ``similarity`` with each of several others, by their sizes and sketches."""
    part, whole = Fraction(str(similarity)).as_integer_ratio()
    apart = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return (whole - part) * (size + sizes) >= (whole + part) * apart


def _signatures(rows: pa.RecordBatch, block: Block) -> dict:
    found, bounds = shingles(block)
    sizes = np.diff(bounds)
    some = np.flatnonzero(sizes)
    signature = np.zeros((len(block), COORDINATES), np.uint32)
    for k, factor in enumerate(_FACTORS if len(some) else ()):
        signature[some, k] = np.minimum.reduceat(found * factor, bounds[some]) >> np.uint64(32)
    return {"doc_id": rows["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
            "node": _bytes(_set_keys(found, bounds)), "signature": _bytes(signature)}


def _briefs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last byte of each value of the signatures."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "values": _bytes(_tokens(batch).astype(np.uint8))})


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    """Coordinate and value of each signature as one number, a row for each signature."""
    values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return values.astype(np.uint64) | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)


def _counter(mixed: np.ndarray) -> np.ndarray:
    return (mixed % np.uint64(COUNTERS)).astype(np.int64)


def _list_lengths(sets: DataFrame) -> np.ndarray:
    """About how many sets share a value, by counter: ``COUNTERS`` numbers, whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(_counter(mix(_tokens(batch).ravel())), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": at, "n": total[at]})

    counted = sets.select("signature").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()
    out = np.zeros(COUNTERS, np.uint32)
    out[counted["counter"].to_numpy()] = np.minimum(counted["n"].to_numpy(), (1 << 32) - 1)
    return out


def _postings(sets: DataFrame, matches: int) -> DataFrame:
    """Each set under its rarest coordinate values; ``typical`` is higher the more common all its values are."""
    lengths = _list_lengths(sets)
    kept = COORDINATES - matches + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                tokens = _tokens(batch)
                mixed = mix(tokens)
                common = lengths[_counter(mixed)].astype(np.uint64)
                rank = common << np.uint64(32) | mixed >> np.uint64(32)
                first = np.argpartition(rank, kept - 1, axis=1)[:, :kept]
                yield pa.RecordBatch.from_pydict({
                    "token": np.take_along_axis(tokens, first, 1).ravel().astype(np.int64),
                    "id": np.repeat(batch["id"].to_numpy(), kept),
                    "typical": np.repeat(common.sum(axis=1).astype(np.int64), kept)})

    return sets.select("id", "signature").mapInArrow(post, "token long, id long, typical long")


def _agreeing(i: int, others: np.ndarray, values: np.ndarray, matches: int) -> np.ndarray:
    return others[(values[others] == values[i]).sum(axis=1) >= matches]


def _stars(start: int, end: int, values: np.ndarray, rows: pa.Table, matches: int) -> Iterator[tuple[int, np.ndarray]]:
    """Link the members of a list to its most typical one, and those left over to each other likewise."""
    order = start + np.argsort(-rows["typical"].to_numpy()[start:end], kind="stable")
    linked = np.zeros(end - start, bool)
    for i in order:
        if not linked[i - start]:
            others = _agreeing(i, order[order != i], values, matches)
            linked[others - start] = True
            yield i, others


def _bridges(start: int, end: int, values: np.ndarray, rows: pa.Table, matches: int, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """All pairs of a list whose members belong to different components and may overlap enough.

    Two sets may meet in many lists; the one of the first coordinate under which both are posted counts.
    """
    roots, here = rows["root"].to_numpy()[start:end], rows["token"][start].as_py() >> 32
    posted = np.stack([rows[x].to_numpy()[start:end] for x in ("low", "high")], axis=1)
    posted = np.unpackbits(np.ascontiguousarray(posted).view(np.uint8), axis=1, bitorder="little").astype(bool)
    sizes = rows["n_shingles"].to_numpy()[start:end]
    sketches = np.frombuffer(b"".join(rows["sketch"][start:end].to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
    for i in range(end - start - 1):
        others = i + 1 + np.flatnonzero(roots[i + 1:] != roots[i])
        others = others[may_overlap(sizes[i], sizes[others], sketches[i], sketches[others], similarity)]
        others = _agreeing(start + i, start + others, values, matches)
        own = np.flatnonzero(posted[i, :here])
        met = (values[others][:, own] == values[start + i, own]) & posted[others - start][:, own]
        yield start + i, others[~met.any(axis=1)]


def _pairs(members: DataFrame, size: int, choose: Callable) -> DataFrame:
    """Pairs (a, b) of ``members`` (token, n, id, values and others; about ``size`` rows) that ``choose``
    finds in each list."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("list")
        lists, ids = table["list"].to_numpy(), table["id"].to_numpy()
        values = b"".join(table["values"].to_pylist())
        values = np.frombuffer(values, f"u{len(values) // len(ids) // COORDINATES}").reshape(len(ids), -1)
        ends = np.append(np.flatnonzero(np.diff(lists)) + 1, len(lists))
        found = [(ids[i], ids[others]) for start, end in zip(np.append(0, ends[:-1]), ends)
                 for i, others in choose(start, end, values, table) if len(others)]
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(none + [np.full(len(x), i) for i, x in found]),
                         "b": np.concatenate(none + [x for _, x in found])})

    # Long lists are cut into blocks, and each pair of blocks is compared by itself.
    blocks = F.ceil(F.col("n") / LIST_BLOCK).cast("int")
    cut = (members.withColumn("mine", F.pmod(F.xxhash64("id"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("list", F.xxhash64("token", F.least("mine", "other"), F.greatest("mine", "other")))
           .withColumn("batch", F.pmod("list", F.lit(1 + size // LIST_BLOCK))))
    cut = cut.drop("n", "mine", "other")
    pairs = cut.groupBy("batch").applyInArrow(compare, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose whole shingle sets overlap by ``similarity`` or more."""
    part, whole = Fraction(str(similarity)).as_integer_ratio()
    a = contents.select(F.col("id").alias("a"), F.col("shingles").alias("in_a"))
    b = contents.select(F.col("id").alias("b"), F.col("shingles").alias("in_b"))
    return (pairs.join(a, "a").join(b, "b").withColumn("both", F.size(F.array_intersect("in_a", "in_b")))
            .where(whole * F.col("both") >= part * (F.size("in_a") + F.size("in_b") - F.col("both"))).select("a", "b"))


def near_duplicates(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if the shingles they share are ``similarity`` or more of all that they have.
    ``component_id`` is the least doc_id that links lead to, and ``kept`` marks its row. A row with
    a null doc_id stays by itself: it is kept, and its component_id is null. So does an empty or
    null text, but its component_id is its doc_id. Of several rows with one doc_id each is
    compared; all are kept if that doc_id is the least.
    """
    docs, matches = docs.select("doc_id", "text"), least_matches(similarity)
    signed = store(map_texts(docs, _signatures, "doc_id long, n_shingles long, node binary, signature binary"), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    sets = store(sets.withColumn("id", F.monotonically_increasing_id()), "sets")

    posted = _postings(sets, matches)
    shared = posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    lists = store(posted.join(shared, "token"), "lists")
    size = lists.count()
    # One byte of each value will do here: chance agreement only adds pairs to confirm.
    brief = sets.select("id", "signature").mapInArrow(_briefs, "id long, values binary")
    stars = store(_pairs(lists.join(brief, "id"), size, partial(_stars, matches=matches)), "stars")

    def content(rows: pa.RecordBatch, block: Block) -> dict:
        found, bounds = shingles(block)
        # Another row may have the same doc_id and another text.
        same = pa.array([a == b for a, b in zip(_bytes(_set_keys(found, bounds)).to_pylist(), rows["node"].to_pylist())], pa.bool_())
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))
        return {"id": rows["id"].filter(same), "shingles": lists.filter(same), "n_shingles": pa.array(np.diff(bounds), pa.int64()).filter(same),
                "sketch": _bytes(parity_sketches(found, bounds)).filter(same)}

    paired = stars.select(F.col("a").alias("id")).union(stars.select("b")).distinct()
    paired = sets.select("id", "doc_id", "node").join(paired, "id")
    contents = map_texts(docs.join(paired, "doc_id"), content, "id long, shingles array<long>, n_shingles long, sketch binary")
    contents = store(contents.dropDuplicates(["id"]), "contents")

    links = store(_confirmed(stars, contents, similarity), "links")
    rooted = lists.join(components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    # A set without a pair so far has none.
    members = rooted.join(contents.select("id"), "id", "left_semi").join(split.select("token"), "token", "left_semi")
    coordinate = F.shiftright("token", 32).cast("int")
    bit = F.expr("shiftleft(1L, cast(shiftright(token, 32) as int) % 64)")
    posted = members.groupBy("id").agg(F.coalesce(F.bit_or(F.when(coordinate < 64, bit)), F.lit(0)).alias("low"),
                                       F.coalesce(F.bit_or(F.when(coordinate >= 64, bit)), F.lit(0)).alias("high"))
    members = (members.drop("typical").join(posted, "id").join(sets.select("id", F.col("signature").alias("values")), "id")
               .join(contents.select("id", "n_shingles", "sketch"), "id"))
    more = _pairs(members, size, partial(_bridges, matches=matches, similarity=similarity))
    more = store(_confirmed(more, contents, similarity), "bridges")
    roots = components(links.union(more)).withColumnRenamed("node", "id")
    roots = sets.select("id", "node").join(roots, "id", "left").select("node", F.coalesce("root", "id").alias("root"))

    placed = signed.drop("signature").join(roots, "node", "left")
    alone = F.expr("n_shingles = 0 or doc_id is null")
    least = placed.where(~alone).groupBy("root").agg(F.min("doc_id").alias("least"))
    placed = placed.join(least, "root", "left").withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("least")))
    return placed.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
