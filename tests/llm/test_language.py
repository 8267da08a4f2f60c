"""N-gram counts behind language identification, against a plain count."""

import random

import numpy as np
import pyarrow as pa

from gatewatch.llm import language
from gatewatch.llm.words import blocks


def letter_grams(text: str) -> int:
    """N-grams that hold letters and don't end in two characters of other kinds."""
    data = bytes(x | 0x20 if chr(x).isalpha() and x < 0x80 else x if x >= 0x80 else 0x20 for x in text.encode())
    grams = [data[i: i + n] for n in language.GRAMS for i in range(len(data) - n + 1)]
    return sum(x != b" " and x[-2:] != b"  " for x in grams)


def test_every_gram_counts_once_however_the_text_is_cut(monkeypatch):
    rng = random.Random(3)
    texts = ["", "a", "  ", "é", "a1", *("".join(rng.choices("abC é.9", k=rng.randrange(90))) for _ in range(40)), "Abc d" * 30_000]
    block = next(blocks(pa.array(texts)))

    def counts() -> np.ndarray:
        return np.concatenate([rows for _, rows in language._counts(block)])

    whole = counts()
    assert whole.sum(axis=1).tolist() == [letter_grams(x) for x in texts]
    monkeypatch.setattr(language, "_SLICE", 1001)
    assert (counts() == whole).all()
