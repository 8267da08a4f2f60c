"""Words, shingles and rolling hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

All functions work on a ``Block``: the bytes of several texts laid end to end. Hashes are
polynomials modulo 2^64 (Rabin-Karp), so the hash of any run of words comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 1

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but digits and lower-case letters separates words.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:0x80] = True
PUNCTUATION[0x30:0x3A] = PUNCTUATION[0x61:0x7B] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Block:
    """``data`` holds the bytes of all texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; a longer text gets its own block.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    raw = texts.buffers()
    offsets = np.frombuffer(raw[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Block(at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


def split_words(block: Block, breaks: np.ndarray) -> Words:
    """The maximal runs of bytes not marked in ``breaks``, never across two texts."""
    inside = ~breaks[block.data]
    edges = np.zeros(len(inside) + 1, bool)
    edges[block.offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edges))
    ends = np.flatnonzero(before & (~after | edges))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2^64 for ``i`` below ``n``; the last tables are kept."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        if size > 2 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[s:e]`` for each pair of ``starts`` and ``ends``."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(block: Block, words: Words, letters: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word; ``letters`` maps bytes first (``LOWER`` folds A-Z)."""
    data = block.data if letters is None else letters[block.data]
    size = (words.ends - words.starts).astype(np.uint64)
    return mix(run_hashes(data.astype(np.uint64) + np.uint64(1), words.starts, words.ends, _BYTE_BASE) + size)


def window_starts(words: Words, n: int) -> np.ndarray:
    """First word of every run of ``n`` words that lies within one text."""
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(words.bounds[-1])
    return np.flatnonzero(left >= n)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Rolling hash of the ``n`` words from each of ``starts``."""
    return run_hashes(hashes, starts, starts + n, _WORD_BASE)


def covered(length: int, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Marks each of ``length`` places that lies in one of the runs of ``n`` from ``starts``."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(starts + n, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def sorted_within(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``(owner, hash)`` pairs, by owner and then hash."""
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]
