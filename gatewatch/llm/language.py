"""Language identification with error-correcting output codes.

Each language has a codeword of ``BITS`` bits. For each bit, one binary classifier over character
n-grams tells the languages that have it set from the others. A text gets the language whose
codeword loses least against the classifiers' margins; a close second makes it ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.llm.words import Block, blocks

BITS = 31
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
GRAMS = (1, 2, 3, 4)

# About how many labelled texts of each language the classifiers learn from.
SAMPLE = 1000

UNKNOWN = "und"

# Texts, and bytes of them, whose n-grams are counted at a time.
_TEXTS = 16
_SLICE = 1 << 16

_LETTERS = np.zeros(256, bool)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = True
_LATIN = _LETTERS.copy()
_LETTERS[0x80:] = True  # for n-grams, all other characters count as letters
_FOLD = np.where(_LETTERS, np.arange(256), 0x20).astype(np.uint8)
_FOLD[0x41:0x5B] += 0x20

_SPREAD = np.uint32(0x9E3779B1)


def _counts(block: Block) -> Iterator[tuple[int, np.ndarray]]:
    """How often a few texts have each feature: the first of these texts, and a row for each.

    Features are hashed n-grams of letters; everything else counts as a space.
    """
    for first in range(0, len(block), _TEXTS):
        bounds = block.offsets[first: first + _TEXTS + 1]
        counts = np.zeros((len(bounds) - 1) * FEATURES, np.int64)
        for at in range(int(bounds[0]), int(bounds[-1]), _SLICE):
            end = min(at + _SLICE + max(GRAMS) - 1, int(bounds[-1]))
            data = _FOLD[block.data[at:end]].astype(np.uint32)
            owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint32), np.diff(np.clip(bounds, at, end)))
            value, found = np.zeros(len(data), np.uint32), []
            for n in range(1, max(GRAMS) + 1):
                value = value[: max(0, len(data) - n + 1)] << np.uint32(8) | data[n - 1:]
                if n in GRAMS:
                    starts = min(_SLICE, len(value))
                    here, text = value[:starts], owner[:starts]
                    inside = (text == owner[n - 1: n - 1 + starts]) & (here != 0x20) & (here & np.uint32(0xFFFF) != 0x2020)
                    feature = (here + np.uint32(n << 28)) * _SPREAD >> np.uint32(32 - FEATURE_BITS)
                    found.append((text * np.uint32(FEATURES) + feature)[inside])
            counts += np.bincount(np.concatenate(found), minlength=len(counts))
        yield first, counts.reshape(-1, FEATURES)


def codewords(n: int, bits: int = BITS) -> np.ndarray:
    """``n`` codewords of 1 and -1, chosen one by one from random ones as far apart as possible."""
    rng = np.random.default_rng(11)
    chosen = [np.ones(bits, np.int8)]
    while len(chosen) < n:
        tries = rng.choice(np.array([-1, 1], np.int8), (512, bits))
        far = np.min([(tries != c).sum(axis=1) for c in chosen], axis=0)
        chosen.append(tries[np.argmax(far)])
    return np.array(chosen[:n])


@dataclass
class Model:
    """``weights`` has a row for each feature and a column for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its score from 0 to 1, and whether the text has letters."""
        margins, sizes = np.zeros((len(block), self.codes.shape[1])), np.zeros(len(block))
        # Bits that set the same languages apart have the same classifier.
        _, own, same = np.unique(self.codes, axis=1, return_index=True, return_inverse=True)
        weights = np.ascontiguousarray(self.weights[:, own])
        for first, counts in _counts(block):
            sizes[first: first + len(counts)] = counts.sum(axis=1)
            margins[first: first + len(counts)] = (counts.astype(np.float32) @ weights)[:, same.ravel()]
        margins /= np.maximum(sizes, 1)[:, None]
        # Loss-weighted decoding: the exponential loss of each bit of a codeword under its margin.
        loss = np.exp(-4 * margins[:, None, :] * self.codes[None]).mean(axis=2)
        share = 1 / np.maximum(loss, 1e-12) ** 4
        share /= share.sum(axis=1, keepdims=True)
        letters = np.diff(np.concatenate([[0], np.cumsum(_LATIN[block.data])])[block.offsets]) > 0
        for i in np.flatnonzero(~letters):
            letters[i] = any(map(str.isalpha, bytes(block.data[block.offsets[i]: block.offsets[i + 1]]).decode(errors="replace")))
        return loss.argmin(axis=1), share.max(axis=1), letters


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from about ``sample`` rows of ``labelled`` (doc_id, text, lang) for each language.

    Rows with a null text or lang teach nothing. The fit reads each sampled text whole.
    """
    order = F.xxhash64("text", "doc_id")
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().collect()
    total = {r["lang"]: r["count"] for r in counts}
    if not total:
        return Model([UNKNOWN], codewords(1), np.zeros((FEATURES, BITS), np.float32))
    share = F.create_map(*[x for k, n in total.items() for x in (F.lit(k), F.lit(min(1.0, sample / n)))])
    drawn = known.where(F.pmod(order, F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = {}
        for batch in batches:
            names = batch["lang"].to_pylist()
            for block in blocks(batch["text"]):
                for first, counts in _counts(block):
                    for name, own in zip(names[block.first + first:], counts):
                        grams[name] = grams.get(name, 0) + own
        for name, n in grams.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "feature": at, "n": n[at]})

    counted = (drawn.select("text", "lang").mapInArrow(count, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(total)
    grams = np.zeros((len(languages), FEATURES))
    grams[[languages.index(x) for x in counted["lang"]], counted["feature"].to_numpy(int)] = counted["n"]
    shares = (grams + 0.5) / (grams + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((FEATURES, BITS), np.float32)
    for bit in range(BITS):
        one = codes[:, bit] > 0
        if one.any() and not one.all():
            weights[:, bit] = np.log(shares[one].mean(axis=0) / shares[~one].mean(axis=0))
        else:
            weights[:, bit] = codes[0, bit]
    return Model(languages, codes, weights)


def identify(docs: DataFrame, model: Model, doubt: float = 0.6) -> DataFrame:
    """``docs`` with lang_pred, score and ambiguous, from column ``text`` alone.

    ``score`` is the best language's share of the inverse losses of all codewords; below ``doubt``
    the text is ``ambiguous``. A text that is null or has no letters is "und" with score 0.
    """
    added = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*added)
    schema = T.StructType(docs.schema.fields + [T.StructField("lang_pred", T.StringType()),
                                                T.StructField("score", T.DoubleType()),
                                                T.StructField("ambiguous", T.BooleanType())])
    names = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                rows = batch.slice(block.first, len(block))
                best, score, letters = model.predict(block)
                score = np.where(letters, score, 0.0)
                yield pa.RecordBatch.from_pydict({k: rows[k] for k in rows.schema.names} | {
                    "lang_pred": names.take(pa.array(np.where(letters, best, len(names) - 1))),
                    "score": score, "ambiguous": score < doubt})

    return docs.mapInArrow(run, schema)
