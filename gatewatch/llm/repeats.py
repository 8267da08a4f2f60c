"""Removal of passages that occur earlier in the corpus, by hashes of every window of words.

Documents are laid out in parts by doc_id. Each part hashes all its windows (Rabin-Karp) and keeps
the first of equal ones, and the parts' hashes meet in buckets that tell each part which of them
an earlier part has too. Only 8 bytes for each distinct window and a bit for the answer travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gatewatch.llm.frames import by_range
from gatewatch.llm.words import SPACES, Block, Words, blocks, covered, split_words, window_hashes, window_starts, word_hashes

WINDOW = 20

# Text of a part, and window hashes of a bucket: what one task holds at a time.
PART_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20


def _windows(docs: pa.Table) -> tuple[pa.Table, list[tuple[Block, Words, np.ndarray]], np.ndarray]:
    """The part's rows in order, the words and window starts of its blocks, and all window hashes."""
    order = pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
    docs = docs.take(order)
    docs = docs.combine_chunks()
    found, hashes = [], [np.zeros(0, np.uint64)]
    for block in blocks(docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string())):
        words = split_words(block, SPACES)
        starts = window_starts(words, WINDOW)
        found.append((block, words, starts))
        hashes.append(window_hashes(word_hashes(block, words), starts, WINDOW))
    return docs, found, np.concatenate(hashes)


def _cuts(distinct: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted ``distinct`` hashes begins, and the end."""
    edges = [np.uint64((i << 64) // buckets) for i in range(buckets)]
    return np.append(np.searchsorted(distinct, np.array(edges, np.uint64)), len(distinct))


def _without(block: Block, words: Words, gone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts' remaining words, joined by one space, and their number."""
    kept = np.flatnonzero(~gone)
    count = np.diff(np.searchsorted(kept, words.bounds))
    owner = np.repeat(np.arange(len(block)), count)
    later = np.zeros(len(kept), bool)
    later[1:] = owner[1:] == owner[:-1]
    # Every kept word but a text's first brings along the byte before it as the space between them.
    first = words.starts[kept] - later
    data = block.data.copy()
    data[first[later]] = 0x20
    steps = np.bincount(first, minlength=len(data) + 1) - np.bincount(words.ends[kept], minlength=len(data) + 1)
    inside = np.cumsum(steps[: len(data)]) > 0
    offsets = np.concatenate([[0], np.cumsum(inside)])[block.offsets]
    texts = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return texts.cast(pa.string()), count


def _spans(words: Words, gone: np.ndarray) -> pa.Array:
    """First word and end of each maximal run of removed words, by text."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[words.bounds] = True
    before, after = np.concatenate([[False], gone]), np.concatenate([gone, [False]])
    first, end = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
    bounds = np.searchsorted(first, words.bounds)
    shift = np.repeat(words.bounds[:-1], np.diff(bounds))
    pairs = pa.StructArray.from_arrays([pa.array(first - shift), pa.array(end - shift)], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, text, n_words, n_removed, removed.

    A word goes if it lies in a run of 20 words that also starts earlier: in a document with a
    smaller doc_id, or further ahead in the same one. All runs are judged on the input. ``text``
    holds the remaining words, joined by one space, and ``removed`` the maximal runs of removed
    ones. Null texts have no words. Rows with a null doc_id come before all others, and rows with
    the same doc_id follow each other by text.
    """
    laid = by_range(docs.select("doc_id", "text"), "doc_id", PART_BYTES)
    size = laid.selectExpr("sum(octet_length(text))").first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def ask(docs: pa.Table) -> pa.Table:
        distinct = np.unique(_windows(docs)[2])
        cuts = _cuts(distinct, buckets)
        cells = [(i, distinct[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        part = docs["part"][0].as_py()
        return pa.table({"part": pa.array([part] * len(cells), pa.int64()), "bucket": pa.array([i for i, _ in cells], pa.int64()),
                         "hashes": pa.array([x for _, x in cells], pa.binary())})

    def answer(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("part")
        hashes = [np.frombuffer(x, np.uint64) for x in cells["hashes"].to_pylist()]
        repeated = np.ones(sum(map(len, hashes)), bool)
        repeated[np.unique(np.concatenate(hashes), return_index=True)[1]] = False
        ends = np.cumsum([len(x) for x in hashes])
        bits = [np.packbits(x).tobytes() for x in np.split(repeated, ends[:-1])]
        return pa.table({"part": cells["part"], "bucket": cells["bucket"], "repeated": pa.array(bits, pa.binary())})

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs, found, hashes = _windows(docs)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        cuts, earlier = _cuts(distinct, buckets), np.zeros(len(distinct), bool)
        for bucket, bits in zip(answers["bucket"].to_pylist(), answers["repeated"].to_pylist()):
            a, b = cuts[bucket], cuts[bucket + 1]
            earlier[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        repeated = np.ones(len(hashes), bool)
        repeated[first] = False
        repeated |= earlier[which]
        out, at = [], 0
        for block, words, starts in found:
            gone = covered(int(words.bounds[-1]), starts[repeated[at: at + len(starts)]], WINDOW)
            at += len(starts)
            texts, kept = _without(block, words, gone)
            out.append(pa.table({
                "doc_id": docs["doc_id"].slice(block.first, len(block)), "text": texts, "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(words.counts - kept, pa.int64()), "removed": _spans(words, gone)}))
        return pa.concat_tables(out)

    cells = laid.groupBy("part").applyInArrow(ask, "part long, bucket long, hashes binary")
    answers = cells.groupBy("bucket").applyInArrow(answer, "part long, bucket long, repeated binary")
    return laid.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long, removed array<struct<first: long, end: long>>")
