"""Phrases whose words stick together, counted by dynamic itemset counting.

The corpus is dealt to ``SHARDS`` shards that are scanned in a cycle. Words are counted from the first
scan on. A longer phrase starts to count as soon as both phrases that it consists of, one word
shorter, have proved frequent, and stops after one full cycle. So the scans count phrases of several
lengths at a time, and never most of the phrases that can't be frequent.

What has proved frequent is noted in one byte for each of ``SLOTS`` hash values: the scan from which on
it counts. Phrases that share a slot start together, which costs some counting but changes no count.

The scans count hashes, since most phrases turn out to be rare. Only phrases whose hash is frequent are
then spelled out and counted as text, so that hashes that clash change no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.llm.frames import store
from gatewatch.llm.words import LOWER, Block, Words, blocks, mix, split_words, window_hashes, word_hashes

SHARDS = 4
SLOTS = 1 << 23
NEVER = 255

# Bits that tell which hashes are frequent, by the leading bits of the hash.
PLACE_BITS = 27

# Phrases are spelled out in so many turns, by their hash, so that one turn's share is shuffled at a time.
TURNS = 3

UNKNOWN = "und"

# Text that a task reads at a time, and counted rows and hashes that it adds up before they leave it.
_BYTES = 1 << 20
_ROWS = 600_000
_KEYS = 1 << 21

_BLANKS = np.zeros(256, bool)
_BLANKS[[0x20, 0x09]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _salt(languages: pa.Array) -> np.ndarray:
    """A 64-bit number for the language of each row."""
    coded = languages.dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(salts, np.uint64)[coded.indices.to_numpy()]


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _pieces(block: Block) -> tuple[Block, Words, np.ndarray]:
    """The block with one space between the words of a piece, its words, and whether each continues a piece."""
    data = LOWER[block.data]
    words = split_words(Block(block.first, data, block.offsets), _BLANKS | _STOPS)
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
    goes_on = np.zeros(len(words.starts), bool)
    goes_on[1:] = stops[words.starts[1:]] == stops[words.ends[:-1]]
    goes_on[words.bounds[:-1][words.counts > 0]] = False
    kept = np.cumsum(np.bincount(words.starts, minlength=len(data) + 1) - np.bincount(words.ends, minlength=len(data) + 1))[:-1] > 0
    gaps = words.starts[goes_on] - 1
    kept[gaps], data[gaps] = True, 0x20
    place = np.concatenate([[0], np.cumsum(kept)])
    return Block(block.first, data[kept], place[block.offsets]), Words(place[words.starts], place[words.ends], words.bounds), goes_on


def _column(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows that hold the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    large = pa.large_string() if kind == pa.string() else pa.large_binary()
    return pa.Array.from_buffers(large, len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(kind)


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[s:e]`` for each pair of ``starts`` and ``ends``."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return _column(data[at], offsets, pa.string())


def _word_keys(block: Block, words: Words, languages: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word and its language."""
    return mix(word_hashes(block, words) ^ np.repeat(_salt(languages), words.counts))


def _codes(keys: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """31 bits of each word's hash, and a last bit that tells if the word continues a piece."""
    return (keys >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFFE) | goes_on


def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of each text's words."""
    for batch in batches:
        for block in blocks(batch["text"], _BYTES):
            rows = batch.slice(block.first, len(block))
            block, words, goes_on = _pieces(block)
            codes = _codes(_word_keys(block, words, rows["lang"]), goes_on)
            yield pa.RecordBatch.from_pydict({
                "lang": rows["lang"], "n": words.counts, "codes": _column(codes, words.bounds, pa.binary()), "shard": rows["shard"]})


def _extended(starts: np.ndarray, size: int, codes: np.ndarray) -> np.ndarray:
    """Those of ``starts`` from which ``size`` words lie in one piece, if one word less does."""
    starts = starts[starts + size <= len(codes)]
    return starts[(codes[starts + size - 1] & 1).astype(bool)]


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, and the sum of its ``n``."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return order[new], np.add.reduceat(n[order], new)


def _phrase_keys(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each of ``starts``, wherever their piece begins."""
    return window_hashes((codes | 1).astype(np.uint64), starts, size)


def tally(codes: np.ndarray, scan: int, since: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the phrases that scan number ``scan`` has to count, by size, one for each occurrence.

    ``since[m - 1]`` holds for each slot the scan from which its phrases of ``m`` words are known to be frequent.
    """
    starts = np.arange(len(codes))
    first = np.zeros(len(codes), np.int64)
    for size in range(1, len(since) + 2):
        if size > 1:
            # A phrase starts to count with the later of the two shorter ones that it consists of.
            known = np.full(len(codes) + 1, NEVER, np.uint8)
            known[starts] = since[size - 2][_places(keys) % len(since[0])]
            starts = _extended(starts, size, codes)
            first = np.maximum(known[starts], known[starts + 1]).astype(np.int64)
            starts, first = starts[first < NEVER], first[first < NEVER]
        keys = _phrase_keys(codes, starts, size)
        yield size, keys[(first <= scan) & (scan < first + SHARDS)]


def packed(found: Iterable[tuple[int, np.ndarray]], parts: int, least: int, slots: int) -> Iterator[pa.RecordBatch]:
    """Distinct hashes and how often each occurs, in ``parts`` rows by the leading bits, with the slots of those known to be frequent.

    Of each hash the 32 bits after the leading ones are kept, which tell the hashes of a part apart well enough.
    """
    spare = np.uint64(33 - parts.bit_length())
    waiting: dict[int, list[np.ndarray]] = {}

    def add_up(size: int) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(waiting.pop(size)) >> spare)
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n, keys = np.diff(new, append=len(keys)), keys[new]
        bounds = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
        often = np.flatnonzero(n >= least)
        known = pa.ListArray.from_arrays(np.searchsorted(often, bounds).astype(np.int32), (_places(keys[often] << spare) % slots).astype(np.int32))
        return pa.RecordBatch.from_pydict({
            "part": np.arange(parts, dtype=np.int32), "keys": _column(keys.astype(np.uint32), bounds, pa.binary()),
            "n": _column(n.astype(np.uint32), bounds, pa.binary()), "known": known, "size": np.full(parts, size, np.int32)})

    for size, keys in found:
        if len(keys):
            waiting.setdefault(size, []).append(keys)
            if sum(map(len, waiting[size])) > _KEYS:
                yield add_up(size)
    for size in list(waiting):
        yield add_up(size)


def spelled(batch: pa.RecordBatch, longest: int, often: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    """Count this turn's phrases whose hashes are marked in ``often``: lang, phrase, size, n, and a hash of the first two."""
    for block in blocks(batch["text"], _BYTES):
        rows = batch.slice(block.first, len(block))
        block, words, goes_on = _pieces(block)
        own = _word_keys(block, words, rows["lang"])
        codes = _codes(own, goes_on)
        row = np.repeat(np.arange(len(block)), words.counts)
        starts = np.arange(len(codes))
        for size in range(1, longest + 1):
            if size > 1:
                starts = _extended(starts, size, codes)
            places = _places(_phrase_keys(codes, starts, size))
            starts = starts[(often[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)]
            keys = window_hashes(own, starts, size)
            mine = keys % np.uint64(TURNS) == turn
            if mine.any():
                keys = keys[mine]
                some, n = _sums(keys, np.ones(len(keys), np.int64))
                at = starts[mine][some]
                yield pa.RecordBatch.from_pydict({
                    "lang": rows["lang"].take(pa.array(row[at])), "phrase": _gather(block.data, words.starts[at], words.ends[at + size - 1]),
                    "size": np.full(len(at), size, np.int32), "n": n, "key": keys[some]})


def merged(counts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts with fewer rows, as phrases come back in the texts of a task."""
    waiting: dict[int, list[pa.RecordBatch]] = {}

    def add_up(size: int) -> Iterator[pa.RecordBatch]:
        found = pa.concat_batches(waiting.pop(size))
        some, n = _sums(found["key"].to_numpy(), found["n"].to_numpy())
        yield pa.RecordBatch.from_pydict({"lang": found["lang"].take(pa.array(some)), "phrase": found["phrase"].take(pa.array(some)),
                                          "size": np.full(len(some), size, np.int32), "n": n})

    for batch in counts:
        size = batch["size"][0].as_py()
        waiting.setdefault(size, []).append(batch)
        if sum(map(len, waiting[size])) > _ROWS:
            yield from add_up(size)
    for size in list(waiting):
        yield from add_up(size)


def _frequent_places(counts: DataFrame, parts: int, least: int) -> DataFrame:
    """For each part of the hashes, a bit for each place that tells if a hash there occurs ``least`` times or more."""
    def add_up(rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows[c].to_pylist()), np.uint32) for c in ("keys", "n"))
        some, n = _sums(keys, n.astype(np.int64))
        bits = np.zeros((1 << PLACE_BITS) // parts, bool)
        bits[keys[some[n >= least]].astype(np.int64) * len(bits) >> 32] = True
        return pa.table({"part": rows["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return counts.where(F.length("keys") > 0).select("part", "keys", "n").groupBy("part").applyInArrow(add_up, "part int, bits binary")


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language, and words by language.

    The first table has lang, phrase, size and n, the second lang and n.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = texts.withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int"))
    dealt = store(dealt.mapInArrow(encoded, "lang string, n long, codes binary, shard int"), "shards", "shard")
    words = dealt.groupBy("lang").agg(F.sum("n").alias("n"))
    # A part is added up at once, so there are more of them for more words.
    parts = 1 << max(4, ((words.agg(F.sum("n")).first()[0] or 0) // _KEYS).bit_length())
    slots = SLOTS
    since = [np.full(slots, NEVER, np.uint8) for _ in range(longest - 1)]
    often = np.zeros((1 << PLACE_BITS) // 8, np.uint8)
    scans = []
    context = docs.sparkSession.sparkContext
    for scan in range(longest * SHARDS):
        tables = context.broadcast(since)

        def count(batches: Iterator[pa.RecordBatch], scan: int = scan, tables: Broadcast = tables) -> Iterator[pa.RecordBatch]:
            yield from packed((found for batch in batches for block in blocks(batch["codes"], 2 * _BYTES)
                               for found in tally(block.data.view(np.uint32), scan, tables.value)), parts, least, slots)
            # Idle workers would hold on to this memory while the counts are shuffled.
            pa.default_memory_pool().release_unused()

        shard = dealt.where(F.col("shard") == scan % SHARDS).select("codes")
        scans.append(store(shard.mapInArrow(count, "part int, keys binary, n binary, known array<int>, size int"), "scan", "size"))
        tables.destroy()
        size, begun = divmod(scan + 1, SHARDS)
        if not begun:
            # By now all phrases of this size have been through a full cycle.
            of_size = reduce(DataFrame.union, scans[size - 1:]).where(F.col("size") == size)
            for part, bits in store(_frequent_places(of_size, parts, least), "places").collect():
                often[part * len(bits): (part + 1) * len(bits)] |= np.frombuffer(bits, np.uint8)
                if size < longest:
                    at = (np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) + part * len(bits) * 8) % slots
                    since[size - 1][at] = np.minimum(since[size - 1][at], scan + 1)
        unfinished = range(size + (begun > 0), longest)
        if unfinished:
            known = scans[-1].where(F.col("size").between(unfinished[0], unfinished[-1])).select("size", F.explode("known").alias("slot"))
            known = known.distinct().toArrow()
            of, at = known["size"].to_numpy(), known["slot"].to_numpy()
            for i, own in enumerate(since, 1):
                own[at[of == i]] = np.minimum(own[at[of == i]], scan + 1)

    marks = context.broadcast(often)

    totals = []
    for turn in range(TURNS):
        def spell(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            yield from merged(found for batch in batches for found in spelled(batch, longest, marks.value, turn))
            pa.default_memory_pool().release_unused()

        counts = texts.mapInArrow(spell, "lang string, phrase string, size int, n long")
        total = counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        totals.append(store(total, "frequent"))
    marks.destroy()
    return reduce(DataFrame.union, totals), words


def _part(words: str, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    Words are runs without spaces or tabs, with A-Z in lower case; phrases don't cross punctuation or
    line ends. A phrase of two words or more that occurs ``a`` times, ``least`` or more, is cut where
    that makes its score lowest: ``floor(1000000 * a * a / (l * r))`` for parts that occur ``l`` and
    ``r`` times. ``n`` is the language's number of words. A phrase is left out if a longer frequent one
    holds at least half of its occurrences. Null texts have no words, and a null lang is "und".
    """
    frequent, words = frequent_phrases(docs, longest, least)
    phrases = frequent.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    inside = (phrases.where("size > 2").withColumn("part_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)))
              .groupBy("lang", _part("words", F.col("first"), F.col("part_size")).alias("phrase")).agg(F.max("a").alias("longer")))
    phrases = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("left"),
                       _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals hold the products, which may pass 64 bits.
    wide = {x: f"cast({x} as decimal(15, 0))" for x in "alr"}
    cuts = cuts.withColumn("score", F.expr(f"1000000 * ({wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # A language's phrases are ranked in groups first, so that no task sorts them all.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(64))
    scored = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))).where(F.col("place") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
