"""Benchmark decontamination by winnowed fingerprints.

Texts are compared by runs of ``WINDOW`` words. The fingerprint of a run is the least hash of its
``GRAM``-word sequences, which neighbouring runs mostly share, so a text has few of them. Any run that a
document shares with a benchmark item has the same fingerprint on both sides. Where a document meets a
fingerprint of the benchmark, its runs around that place are compared whole.

Documents meet runs, not items: a run that many items share is met once, and names its items at the end.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.frames import map_texts, set_aside, store
from gatewatch.llm.words import LOWER, PUNCTUATION, Block, Words, split_words, window_hashes, window_starts, word_hashes

WINDOW = 13
GRAM = 6

# A word before it is lower-cased: letters, digits and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _words(block: Block) -> Words:
    """Lower-cased words of letters and digits."""
    block.data = LOWER[block.data]
    return split_words(block, PUNCTUATION)


def _runs(words: Words, hashes: np.ndarray, lengths: Iterable[int]) -> tuple[np.ndarray, ...]:
    """Text, first word, length and fingerprint of every run of ``WINDOW`` words, and of all runs of ``lengths``.

    Runs shorter than ``WINDOW`` have a fingerprint of their own.
    """
    starts = window_starts(words, GRAM)
    grams = np.full(len(hashes) + 1, np.iinfo(np.uint64).max, np.uint64)
    grams[starts] = window_hashes(hashes, starts, GRAM)
    full = window_starts(words, WINDOW)
    least = grams[full]
    for i in range(1, WINDOW - GRAM + 1):
        least = np.minimum(least, grams[full + i])
    first, size, prints = [full], [np.full(len(full), WINDOW)], [least]
    for n in lengths:
        first.append(window_starts(words, n))
        size.append(np.full(len(first[-1]), n))
        prints.append(_whole(hashes, first[-1], size[-1]))
    first = np.concatenate(first)
    return np.searchsorted(words.bounds, first, "right") - 1, first, np.concatenate(size), np.concatenate(prints)


def _whole(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, first, size) + size.astype(np.uint64)


def _item_runs(rows: pa.RecordBatch, block: Block) -> dict:
    """The runs to look for: those of ``WINDOW`` words, or the whole item if it is shorter."""
    words = _words(block)
    hashes = word_hashes(block, words)
    owner, first, size, prints = _runs(words, hashes, range(1, WINDOW))
    wanted = size == np.minimum(words.counts, WINDOW)[owner]
    return {"item_id": rows["item_id"].take(pa.array(owner[wanted])), "run": _whole(hashes, first, size)[wanted].view(np.int64),
            "print": prints[wanted].view(np.int64), "length": size[wanted]}


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and others) with n_words, n_hit, item_ids and contaminated.

    ``n_hit`` counts the words that lie in a run of 13 words of an item of ``items`` (item_id,
    text), or in a whole shorter item. ``item_ids`` lists, as sorted strings, the items that have
    such runs; an item without an id is not listed, but its words are hit like others. A document is
    contaminated if a twentieth of its words are hit. Null and empty texts have no words and hit
    nothing; every row of a repeated doc_id is judged by its own text.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    wanted = store(map_texts(items, _item_runs, "item_id string, run long, print long, length long"), "item_runs")
    lengths = sorted(r["length"] for r in wanted.where(F.col("length") < WINDOW).select("length").distinct().collect())
    # Runs found in the same items, such as those of a common prompt, refer to one list of them.
    runs = wanted.groupBy("run").agg(F.array_sort(F.collect_set("item_id")).alias("ids")).withColumn("held_by", F.xxhash64("ids"))
    runs = store(runs, "runs")

    def prints(rows: pa.RecordBatch, block: Block) -> dict:
        words = _words(block)
        owner, _, _, found = _runs(words, word_hashes(block, words), lengths)
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        return {"text_key": rows["text_key"].take(pa.array(owner[new])), "print": found[new].view(np.int64)}

    def extend(rows: pa.RecordBatch, block: Block) -> dict:
        words = _words(block)
        hashes = word_hashes(block, words)
        owner, first, size, found = _runs(words, hashes, lengths)
        met = np.isin(found, pc.list_flatten(rows["prints"]).to_numpy().view(np.uint64))
        owner, first, size = owner[met], first[met], size[met]
        return {"text_key": rows["text_key"].take(pa.array(owner)), "first": first - words.bounds[owner], "size": size,
                "run": _whole(hashes, first, size).view(np.int64)}

    # Copies of a text hit the same runs, so one key stands for them all.
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    met = map_texts(keyed, prints, "text_key long, print long").join(wanted.select("print").distinct(), "print")
    met = store(met.groupBy("text_key").agg(F.collect_set("print").alias("prints")), "met")
    near = map_texts(keyed.join(met, "text_key"), extend, "text_key long, first long, size long, run long").distinct()
    hits = store(near.join(runs.select("run", "held_by"), "run").drop("run"), "hits")
    named = hits.select("text_key", "held_by").distinct().join(runs.select("held_by", "ids").dropDuplicates(["held_by"]), "held_by")
    named = named.select("text_key", F.explode("ids").alias("id")).groupBy("text_key").agg(F.array_sort(F.collect_set("id")).alias("_ids"))
    # A text's hit words are counted here, so that the texts themselves needn't move.
    hit = F.flatten(F.collect_list(F.sequence("first", F.col("first") + F.col("size") - 1)))
    found = hits.groupBy("text_key").agg(F.size(F.array_distinct(hit)).cast("long").alias("_n_hit"))
    found = store(found.join(named, "text_key", "left").withColumnRenamed("text_key", "_key"), "found")

    added = ["n_words", "n_hit", "item_ids", "contaminated"]
    kept, columns = set_aside(docs.drop(*added), "text")
    kept = kept.withColumns({"_text_key": F.xxhash64("text"), "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")})
    joined = kept.join(found, F.col("_text_key") == F.col("_key"), "left").withColumn("n_hit", F.coalesce("_n_hit", F.lit(0)))
    return joined.select(*columns, "n_words", "n_hit", F.coalesce("_ids", F.array().cast("array<string>")).alias("item_ids"),
                         F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))
