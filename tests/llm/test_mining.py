"""Phrases, conversation openings and vector search against brute force, odd rows among them."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gatewatch.llm import frames, phrases, top_k
from gatewatch.llm.phrases import collocations
from gatewatch.llm.prefix_trie import prefix_trie
from gatewatch.llm.top_k import most_similar, whole_numbers


def _collocations(rows, longest, least, top):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, n in found.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i:i + m]] = max(longer[p[i:i + m]], a)
        scored = []
        for p, a in frequent.items():
            if 2 * longer[p] < a:
                score, _, l, r = min((1000000 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, slots", [(3, phrases.SLOTS), (4, 50)])
def test_collocations(spark, monkeypatch, longest, slots):
    """Also where all phrases share a few slots."""
    monkeypatch.setattr(phrases, "SLOTS", slots)
    rng = random.Random(4)
    # Made-up texts of few words, so that phrases repeat; with odd ones among them.
    words = ["New", "york", "é", "new\t", "b.", "c,d", "e \n", "ß ", "!"] + [f"w{i}" for i in range(12)]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(120)]
    rows += [(None, "en"), ("", None), ("  ", "fr"), ("one two " * 3000, "en"), *[("a b c d e", "es")] * 12]
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "text string, lang string, n string").repartition(6)
    got = sorted(tuple(r) for r in collocations(table, longest, 8, 70).collect())
    assert got == _collocations(rows, longest, 8, 70) and len(got) > 20
    assert collocations(table.limit(0)).count() == 0


def test_rare_phrases_are_not_spelled_out(spark, monkeypatch):
    """All words are frequent and nearly all pairs are rare, so text is kept of few phrases only."""
    kept = []

    def store(df, name, *folders):
        stored = frames.store(df, name, *folders)
        if "phrase" in df.columns:
            kept.append(stored)
        return stored

    monkeypatch.setattr(phrases, "store", store)
    rng = random.Random(8)
    rows = [(" ".join(["new york", *rng.choices([f"w{i}" for i in range(90)], k=40)]), "en") for _ in range(60)]
    found, words = phrases.frequent_phrases(spark.createDataFrame(rows, "text string, lang string").repartition(3), 2, 12)
    assert [r.phrase for r in found.where("size = 2").collect()] == ["new york"] and words.first().n == 60 * 42
    assert kept and all(table.where("n < 12").count() == 0 for table in kept)


def _trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, own in members.items()}


def test_conversation_openings(spark):
    rng = random.Random(6)
    # Made-up turns; some conversations are far deeper than a band, alike, or without turns.
    long = tuple(("user", f"é{i}") for i in range(150))
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["a", "bb", ""])) for _ in range(rng.randrange(1, 7))) for c in range(-5, 60)}
    conversations |= {c: long[: rng.randrange(1, 151)] for c in range(100, 130)} | {c: long[:9] for c in range(9_990, 10_020)}
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], "conv_id long, turn long, role string, text string, depth string")
    assert {tuple(r) for r in prefix_trie(table).collect()} == _trie(conversations)
    silent = spark.createDataFrame([(c,) for c in (*conversations, 777)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(table, silent).collect()} == _trie(conversations | {777: ()})
    assert prefix_trie(table.limit(0)).count() == 0


def test_most_similar(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 300)
    monkeypatch.setattr(top_k, "QUERIES", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 12))
    # Made-up vectors around a few centres, with repeated and odd ones.
    rows = [(i, (centres[i % 9] + rng.normal(size=12) / 5).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3300)] + [(3300, [0.0] * 12), (3301, [1.5]), (3302, []), (-20, [9000.0] * 12)]
    odd = [(3303, None), (3304, [1.0, None]), (3305, [math.nan]), (3306, [math.inf]), (None, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:5]], "vec_id long, embedding array<double>, score string").repartition(5)
    vectors = whole_numbers(table)
    for k, few in ((10, vectors), (5, vectors.where("vec_id between 0 and 3"))):
        got = {tuple(r) for r in most_similar(few, vectors.where("vec_id % 20 = 0"), k).collect()}
        held = {i: np.array([math.floor(1024 * x) for x in v] + [0] * (12 - len(v))) for i, v in rows}
        want, ids = set(), [r.vec_id for r in few.collect()]
        for i in (i for i in held if i % 20 == 0):
            best = sorted((-int(held[j] @ held[i]), j) for j in ids if j != i)[:k]
            want |= {(i, at, j, -s) for at, (s, j) in enumerate(best, 1)}
        assert got == want
    assert most_similar(vectors.limit(0), vectors).count() == 0 and most_similar(vectors, vectors.limit(0)).count() == 0
