"""Document fingerprints that don't depend on the order of paragraphs and can be updated.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors, modulo powers of two. So equal multisets of paragraphs have equal fingerprints, inserting
or deleting paragraphs adds or subtracts theirs, and the difference of two fingerprints tells how
many paragraphs differ.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewatch.llm.words import Block, blocks, mix, split_words, word_hashes

# Components of 1 or -1 per paragraph, summed modulo 2^16. More of them make likeness sharper.
LANES = 128

_NEWLINES = np.zeros(256, bool)
_NEWLINES[[0x0A, 0x0D]] = True

# The number of paragraphs and two sums of 64-bit hashes precede the lanes.
_LAYOUT = np.dtype([("n", "<u8"), ("sums", "<u8", 2), ("lanes", "<u2", LANES)])


def vectors(block: Block) -> np.ndarray:
    """The fingerprint of each text as a record of numbers. Blank lines don't count."""
    paragraphs = split_words(block, _NEWLINES)
    hashes = word_hashes(block, paragraphs)
    wide = np.stack([mix(hashes + np.uint64(i)) for i in range(LANES // 64)], axis=1)
    signs = np.unpackbits(np.ascontiguousarray(wide).view(np.uint8), axis=1).astype(np.int16) * 2 - 1
    out = np.zeros(len(block), _LAYOUT)
    out["n"] = paragraphs.counts
    some = np.flatnonzero(paragraphs.counts)
    if len(some):
        first = paragraphs.bounds[some]
        out["lanes"][some] = np.add.reduceat(signs.view(np.uint16), first, axis=0)
        for i in range(2):
            out["sums"][some, i] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5 + i)), first)
    return out


def encode(records: np.ndarray) -> list[str]:
    return [base64.b64encode(x.tobytes()).decode() for x in records]


def decode(texts: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(map(base64.b64decode, texts)), _LAYOUT)


def combine(whole: np.ndarray, part: np.ndarray, insert: bool = True) -> np.ndarray:
    """Fingerprints after inserting, or deleting, the paragraphs that ``part`` stands for."""
    out = whole.copy()
    for name in _LAYOUT.names:
        out[name] = whole[name] + part[name] if insert else whole[name] - part[name]
    return out


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common paragraphs, 0 to 1; exactly 1 for equal fingerprints only."""
    differ = ((a["lanes"] - b["lanes"]).astype(np.int16).astype(float) ** 2).mean(axis=1)
    share = np.clip(1 - differ / np.maximum(1.0, a["n"].astype(float) + b["n"]), 0, 1 - 1e-6)
    return np.where(a == b, 1.0, share)


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with each text column named in ``columns`` replaced by its fingerprint, under the name given there,
    which replaces a column of that name.

    A null text has the fingerprint of an empty one.
    """
    rest = df.drop(*columns, *columns.values())
    schema = T.StructType(rest.schema.fields + [T.StructField(x, T.StringType()) for x in columns.values()])

    rest_names = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: batch[k] for k in rest_names}
            for text, name in columns.items():
                out[name] = pa.array([x for block in blocks(batch[text]) for x in encode(vectors(block))], pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return df.select(*rest.columns, *columns).mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``alike`` for two columns of fingerprints."""
    return pd.Series(alike(decode(a.tolist()), decode(b.tolist())))
