"""Removal of long byte strings that an earlier document holds, by merging Burrows-Wheeler transforms.

Two equal strings of 50 bytes have the same least hash among their 20-byte pieces. So texts are cut
into segments of neighbouring strings with one least hash, and segments whose hash is nowhere else
are done. The others meet in buckets by that hash. There neighbouring parts of the corpus make up
shards with their own sorted suffixes. The shards are merged by refining their interleaving from the
right to the left, without comparing suffixes again: it starts with the last word of 8 bytes of each
string, and each pass sorts it by the word 7 bytes before and lets go of strings that share no more
with others. What is still together at the first word is a repeated interval: one string of 50
bytes, which its first document keeps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.frames import by_range, store
from gatewatch.llm.words import Block, blocks, mix

WINDOW = 50
PIECE = 20
WORD = 8
PART_BYTES = 2 << 20
BUCKET_BYTES = 4 << 20
SHARD_BYTES = 1 << 16

_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_STRETCH = 1 << 15  # places hashed at a time, few enough to stay in a processor's cache


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place of ``data`` as a number; these sort as the bytes do."""
    return np.ndarray(max(0, len(data) - WORD + 1), ">u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _least_hashes(data: np.ndarray) -> np.ndarray:
    """The least hash of a piece in each window of ``data``."""
    least = np.empty(max(0, len(data) - WINDOW + 1), np.uint64)
    for at in range(0, len(least), _STRETCH):
        words = _words(data[at: at + _STRETCH + WINDOW - 1])
        n = len(words) + WORD - PIECE
        hashes = words[:n] * _FACTORS[0]
        hashes += words[WORD: WORD + n] * _FACTORS[1]
        hashes += words[PIECE - WORD:] * _FACTORS[2]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _FACTORS[0]
        for step in (1, 2, 4, 8, 15):  # the least of 31 neighbours
            hashes = np.minimum(hashes[:-step], hashes[step:])
        least[at: at + _STRETCH] = hashes
    return least


def _run_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each run of ``sizes`` bytes, 8 or more, from ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = -(-sizes // WORD)  # the last word may overlap the one before it
    first = np.cumsum(n) - n
    index = np.arange(n.sum()) - np.repeat(first, n)
    words = _words(data)[np.minimum(np.repeat(starts, n) + WORD * index, np.repeat(starts + sizes - WORD, n))]
    return mix(np.add.reduceat(mix(words + index.astype(np.uint64) * _FACTORS[0]), first) + sizes.astype(np.uint64))


def _new(values: np.ndarray) -> np.ndarray:
    """Marks each of the sorted ``values`` that differs from the one before it."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


class Part:
    """The segments of a part's texts: first and last window, least hash, text, and which are alike."""

    def __init__(self, docs: pa.Table, buckets: int):
        order = pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
        self.docs = docs.take(order).combine_chunks()
        self.block: Block = next(blocks(self.docs["text"].combine_chunks(), 1 << 60))
        least, offsets = _least_hashes(self.block.data), self.block.offsets
        new = np.ones(len(least) + 1, bool)
        new[1:-1] = least[1:] != least[:-1]
        # A segment also ends with its text, and no window starts in the last 49 bytes of one.
        tails = np.maximum(offsets[:-1], offsets[1:] - WINDOW + 1)
        for edges in (offsets[:-1], tails):
            new[edges[edges < len(new)]] = True
        edges = np.flatnonzero(new)
        text = np.searchsorted(offsets, edges[:-1], "right") - 1
        whole = edges[:-1] < tails[text]
        self.first, self.last, self.text = edges[:-1][whole], edges[1:][whole] - 1, text[whole]
        key = least[self.first]
        # The bucket, and 32 bits that tell the keys in it apart; two that they don't only cost time.
        self.key = key % np.uint64(buckets) << np.uint64(32) | key >> np.uint64(32)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct least hashes in order, and whether more than one text has them."""
        order = np.argsort(self.key)
        key, text = self.key[order], self.text[order]
        starts = np.flatnonzero(_new(key))
        if not len(starts):
            return key, np.zeros(0, bool)
        return key[starts], np.minimum.reduceat(text, starts) != np.maximum.reduceat(text, starts)

    def distinct(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segments with a ``shared`` key, one of each text in order of key, the first that is like each, and all."""
        some = np.flatnonzero(np.isin(self.key, shared))
        body = _run_hashes(self.block.data, self.first[some], self.last[some] + WINDOW - self.first[some])
        order = np.lexsort((self.first[some], body, self.key[some]))
        some, body = some[order], body[order]
        new = np.ones(len(some), bool)
        new[1:] = (body[1:] != body[:-1]) | (self.key[some[1:]] != self.key[some[:-1]])
        return some[new], np.cumsum(new) - 1, some


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs of ``sizes`` from ``starts``, one run after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _first_of_equal(values: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values``, the place of the first that equals it."""
    new = _new(values)
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _alone(new: np.ndarray) -> np.ndarray:
    """Marks the groups of one, where ``new`` marks the first of each group."""
    return new & np.append(new[1:], True)[: len(new)]


def _sort_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the pairs (``high``, ``low``) of numbers below 2^31, and which begin a new pair in it."""
    bits = int(low.max(initial=0)).bit_length()
    pairs, places = high << bits | low, len(high).bit_length()
    # Sorting numbers that end in their place is much faster than argsort.
    if int(high.max(initial=0)).bit_length() + bits + places < 64:
        pairs = np.sort(pairs << places | np.arange(len(pairs)))
        return pairs & (1 << places) - 1, _new(pairs >> places)
    order = np.argsort(pairs)
    return order, _new(pairs[order])


def sorted_suffixes(ring: np.ndarray) -> np.ndarray:
    """Places of the bytes of ``ring`` in the order of the 64 bytes from there."""
    n, words = len(ring), _words(np.resize(ring, len(ring) + WORD - 1))
    suffixes = np.argsort(words)
    # A rank is the number of smaller places, so that ties can be broken among themselves.
    rank, tied, at, new = np.empty(n, np.int64), np.arange(n), suffixes, _new(words[suffixes])
    for step in (8, 16, 32):
        first = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        rank[at] = first
        left = ~_alone(new)
        tied, at = tied[left], at[left]
        order, new = _sort_pairs(first[left], rank[(at + step) % n])
        at = at[order]
        suffixes[tied] = at
    return suffixes


def merge(words: np.ndarray, back: np.ndarray, at: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the strings that end with the word at ``at`` begin, in order, and which begin a new string.

    ``words`` holds the first 8 symbols of the shards' sorted suffixes, one shard after another, and
    ``back`` the place of the suffix that starts 7 symbols earlier. Words are numbered over all shards.
    Then each pass refines the interleaving by one more word, from the right to the left; it shares a
    symbol with the word after it. A string that parts from all others drops out.
    """
    order = np.argsort(words)
    new = _new(words[order])
    alone, number = _alone(new), np.empty(len(words), np.int64)
    number[order] = np.where(alone, 0, np.cumsum(new & ~alone))
    group, new = number[at], np.zeros(len(at), bool)
    for _ in range(passes):
        at = back[at]
        word = number[at]
        shared = (word > 0) & (group > 0)
        at = at[shared]
        order, new = _sort_pairs(word[shared], group[shared])
        together = ~_alone(new)
        at, new = at[order[together]], new[together]
        group = np.cumsum(new)
    return at, new


def earlier_windows(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each part (bytes, segment sizes, texts), which windows a segment of an earlier text holds."""
    data, sizes = (np.concatenate([x[i] for x in parts]) for i in (0, 1))
    number = np.repeat(np.arange(len(parts)), [len(x[1]) for x in parts])
    owner = (number << 32) + np.concatenate([x[2] for x in parts])
    start = np.cumsum(sizes) - sizes
    # Copies of a segment are judged by the first one.
    body = _run_hashes(data, start, sizes)
    order = np.lexsort((owner, body))
    first = np.empty(len(order), np.int64)
    first[order] = order[_first_of_equal(body[order])]
    own = np.flatnonzero(first == np.arange(len(first)))

    long = sizes[own]
    zeros = np.cumsum(long + 1) - long - 1  # a 0 stands before each segment
    ring = np.zeros(long.sum() + len(own), np.uint8)
    ring[_ranges(zeros + 1, long)] = data[_ranges(start[own], long)] + 1  # UTF-8 has no byte 255
    cuts = zeros[np.flatnonzero(np.diff(zeros // SHARD_BYTES, prepend=-1))]
    suffixes = np.concatenate([a + sorted_suffixes(ring[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(ring)))])
    rank = np.empty(len(ring), np.int64)
    rank[suffixes] = np.arange(len(ring))
    last = _ranges(zeros + 1 + WINDOW - WORD, long - WINDOW + 1)  # the last word of each window
    words = _words(np.append(ring, np.zeros(WORD - 1, np.uint8)))
    at, new = merge(words[suffixes], rank[suffixes - WORD + 1], rank[last], (WINDOW - WORD) // (WORD - 1))

    gone = np.zeros(len(ring), bool)
    if len(at):
        at = suffixes[at]
        text = owner[own[np.searchsorted(zeros, at) - 1]]
        gone[at] = text > np.minimum.reduceat(text, np.flatnonzero(new))[np.cumsum(new) - 1]
    windows, begin = sizes - WINDOW + 1, np.zeros(len(sizes), np.int64)
    begin[own] = zeros + 1
    found = gone[_ranges(begin[first], windows)] | np.repeat(owner > owner[first], windows)
    return np.split(found, np.cumsum(np.bincount(number, windows, len(parts)).astype(np.int64))[:-1])


def remove_shared_strings(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, kept (bytes), n_bytes, n_removed, n_spans.

    A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
    doc_id. Strings are judged on the input and don't cross documents; ``n_spans`` counts the runs
    of removed bytes. Null texts are empty. Null doc_ids come first; equal ones follow by text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    laid = by_range(docs, "doc_id", PART_BYTES)
    buckets = (laid.selectExpr("sum(octet_length(text))").first()[0] or 0) // BUCKET_BYTES + 1

    def bucket_of(key: np.ndarray) -> np.ndarray:
        return (key >> np.uint64(32)).astype(np.int64)

    def ask(docs: pa.Table) -> pa.Table:
        distinct, local = Part(docs, buckets).keys()
        bucket = bucket_of(distinct)  # in order, as the keys are
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        cells = [(int(bucket[a]), distinct[a:b].astype(np.uint32).tobytes(), np.packbits(local[a:b]).tobytes())
                 for a, b in zip(starts, np.append(starts[1:], len(bucket)))]
        part = docs["part"][0].as_py()
        return pa.table({"part": pa.array([part] * len(cells), pa.int64()), "bucket": pa.array([x[0] for x in cells], pa.int64()),
                         "keys": pa.array([x[1] for x in cells], pa.binary()), "local": pa.array([x[2] for x in cells], pa.binary())})

    def answer(cells: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint32) for x in cells["keys"].to_pylist()]
        local = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(cells["local"].to_pylist(), keys)]
        _, which, n = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = np.split((n[which] > 1) | (np.concatenate(local) > 0), np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"part": cells["part"], "bucket": cells["bucket"], "shared": pa.array([k[s].tobytes() for k, s in zip(keys, shared)], pa.binary())})

    def shared_keys(rows: pa.Table) -> np.ndarray:
        found = [np.uint64(bucket << 32) | np.frombuffer(keys, np.uint32) for bucket, keys in
                 zip(rows["bucket"].to_pylist(), rows["shared"].to_pylist()) if keys is not None]
        return np.concatenate([np.zeros(0, np.uint64), *found])

    def send(docs: pa.Table, shared: pa.Table) -> pa.Table:
        part = Part(docs, buckets)
        one, _, _ = part.distinct(shared_keys(shared))
        bucket, sizes = bucket_of(part.key[one]), part.last[one] + WINDOW - part.first[one]
        data, ends, cells = part.block.data[_ranges(part.first[one], sizes)], np.append(0, np.cumsum(sizes)), []
        sizes, texts = sizes.astype(np.int32), part.text[one].astype(np.int32)
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))  # in order, as the keys are
        for a, b in zip(starts, np.append(starts[1:], len(one))):
            cells.append((int(bucket[a]), data[ends[a]: ends[b]].tobytes(), sizes[a:b].tobytes(), texts[a:b].tobytes()))
        return pa.table({"part": pa.array([docs["part"][0].as_py()] * len(cells), pa.int64()), "bucket": pa.array([x[0] for x in cells], pa.int64()),
                         **{k: pa.array([x[i] for x in cells], pa.binary()) for i, k in enumerate(("data", "sizes", "texts"), 1)}})

    def judge(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("part")
        columns = [[np.frombuffer(x, t) for x in cells[k].to_pylist()] for k, t in (("data", "u1"), ("sizes", "i4"), ("texts", "i4"))]
        gone = earlier_windows([(a, b.astype(np.int64), c) for a, b, c in zip(*columns)])
        return pa.table({"part": cells["part"], "bucket": cells["bucket"], "gone": pa.array([np.packbits(x).tobytes() for x in gone], pa.binary())})

    def remove(key: tuple, docs: pa.Table, judged: pa.Table) -> pa.Table:
        part = Part(docs, buckets)
        one, which, some = part.distinct(shared_keys(judged))
        bucket, windows = bucket_of(part.key[one]), part.last[one] - part.first[one] + 1
        start, ends = np.cumsum(windows) - windows, np.append(0, np.cumsum(windows))
        bits, judged = np.zeros(ends[-1], bool), judged.filter(pc.is_valid(judged["gone"]))
        first, last = (ends[np.searchsorted(bucket, judged["bucket"].to_numpy(), side)] for side in ("left", "right"))
        for a, b, gone in zip(first, last, judged["gone"].to_pylist()):
            bits[a:b] = np.unpackbits(np.frombuffer(gone, np.uint8), count=b - a)
        # A segment that an earlier text of this part has as a whole goes as a whole.
        gone = bits[_ranges(start[which], windows[which])] | np.repeat(part.text[some] > part.text[one[which]], windows[which])
        starts = _ranges(part.first[some], windows[which])[gone]
        offsets, out = part.block.offsets, np.zeros(len(part.block.data), bool)
        out[starts] = True
        for step in (1, 2, 4, 8, 16, WINDOW - 32):  # each window's start stands for all of its bytes
            out[step:] |= out[:-step]
        kept = np.concatenate([[0], np.cumsum(~out)])[offsets]
        edge = out.copy()
        edge[1:] &= ~out[:-1]
        edge[offsets[:-1][np.diff(offsets) > 0]] = out[offsets[:-1][np.diff(offsets) > 0]]
        spans = np.diff(np.concatenate([[0], np.cumsum(edge)])[offsets])
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part.block), [None, pa.py_buffer(kept), pa.py_buffer(part.block.data[~out])])
        size = np.diff(offsets)
        return pa.table({"doc_id": part.docs["doc_id"], "kept": texts.cast(pa.binary()), "n_bytes": size,
                         "n_removed": size - np.diff(kept), "n_spans": spans})

    asked = laid.groupBy("part").applyInArrow(ask, "part long, bucket long, keys binary, local binary")
    shared = store(asked.groupBy("bucket").applyInArrow(answer, "part long, bucket long, shared binary"), "shared_keys")
    sent = laid.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        send, "part long, bucket long, data binary, sizes binary, texts binary")
    judged = store(sent.groupBy("bucket").applyInArrow(judge, "part long, bucket long, gone binary"), "judged_strings")
    return laid.groupBy("part").cogroup(judged.unionByName(shared, allowMissingColumns=True).groupBy("part")).applyInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
