"""Token counts of a SentencePiece tokenizer, byte-pair or unigram.

The scores of a byte-pair vocabulary order its merges: of all neighbours that form a piece, those
with the best score are joined first, until none are left. Those of a unigram vocabulary add up: an
Aho-Corasick automaton finds every piece in a word, and dynamic programming carries the best score
and its number of pieces to each place. Of equal scores the one whose last piece starts first wins,
as in the tokenizer itself. Words are counted one by one and remembered, which gives the whole
text's count because no piece reaches from one word into the next.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as proto

SPACE = "\u2581"

# How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0

# Words that a worker remembers.
REMEMBERED = 200_000


class Counter:
    """Counts the pieces into which the SentencePiece model ``path`` cuts texts."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
        self.word = self._word_counter(proto.ModelProto.FromString(model.serialized_model_proto()))
        self.scores = pieces
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.single = {x for x in pieces if len(x) == 1}
        inner = re.compile(f"[^{SPACE}]{SPACE}")
        # Words end before a space, if no piece holds one behind a letter, and at characters in no piece.
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+") if not any(inner.search(x) or "\n" in x for x in pieces) else re.compile(r"(?s).+")
        self.known: dict[str, int] = {}

    def _word_counter(self, model: proto.ModelProto) -> Callable[[str], int]:
        kind = model.trainer_spec.model_type
        if kind == proto.TrainerSpec.UNIGRAM:
            return self.best
        special = {proto.ModelProto.SentencePiece.USER_DEFINED, proto.ModelProto.SentencePiece.UNUSED}
        if kind != proto.TrainerSpec.BPE or not self.bytes or any(x.type in special for x in model.pieces):
            raise ValueError("only unigram models and byte-pair models with byte fallback and without user-defined or unused pieces can be counted")
        return self.merged

    def merged(self, word: str) -> int:
        """Pieces that are left of ``word`` after all merges, the best score first and of equal ones the leftmost."""
        scores, parts, size = self.scores, list(word), len(word)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(-scores[x], i, x) for i, x in enumerate(map(str.__add__, parts, parts[1:])) if x in scores]
        heapify(waiting)
        while waiting:
            _, i, piece = heappop(waiting)
            j = after[i]
            # One of the two may have been merged with another neighbour since.
            if j == size or not parts[i] or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j] = piece, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (x := piece + parts[k]) in scores:
                    heappush(waiting, (-scores[x], i, x))
            if (h := before[i]) >= 0 and (x := parts[h] + piece) in scores:
                heappush(waiting, (-scores[x], h, x))
        return sum(1 if x in scores else len(x.encode()) for x in parts if x)

    def best(self, word: str) -> int:
        """Pieces of the segmentation of ``word`` with the best sum of scores."""
        best = [(0.0, 0)] + [(float("-inf"), 0)] * len(word)
        matches: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.found.iter(word):
            matches[end].append(match)
        for end, char in enumerate(word):
            score, count = best[end + 1]
            # Longest first: of equal scores the earliest start stays.
            for length, own in sorted(matches[end], reverse=True):
                before = best[end + 1 - length]
                if before[0] + own > score:
                    score, count = before[0] + own, before[1] + 1
            if char not in self.single and best[end][0] + self.unknown > score:
                score, count = best[end][0] + self.unknown, best[end][1] + (len(char.encode()) if self.bytes else 1)
            best[end + 1] = score, count
        return best[-1][1]

    def text(self, text: str) -> int:
        total, known = 0, self.known
        if not text:
            return 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = known[word] = self.word(word)
            total += n
        return total


_counters: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` (text and others) with n_tokens, under the SentencePiece file ``model``, which every executor can read.

    Null and empty texts have no tokens.
    """
    rest = docs.drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _counters:
            _counters[model] = Counter(model)
        for batch in batches:
            counts = [_counters[model].text(x.as_py() or "") for x in batch["text"]]
            yield pa.RecordBatch.from_pydict({k: batch[k] for k in batch.schema.names} | {"n_tokens": pa.array(counts, pa.int64())})

    return rest.mapInArrow(run, T.StructType(rest.schema.fields + [T.StructField("n_tokens", T.LongType())]))
