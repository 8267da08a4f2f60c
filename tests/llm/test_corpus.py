"""Corpus operators against brute force, on small tables with nulls, empty texts, ties and repeated rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatewatch.llm import mixing, near_dedup, repeats, suffix_merge
from gatewatch.llm.decontaminate import contamination
from gatewatch.llm.language import fit, identify
from gatewatch.llm.mixing import mix_sources, schedule, whole_shares
from gatewatch.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, source string, size string"


def _texts(seed):
    """Made-up texts that share passages, with odd ones among them."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    pool = [rng.choices(words, k=60) for _ in range(6)]
    out = [None, "", " \n ", "one", "one", "one two three four", "x" * 300, "ab " * 200]
    for i in range(60):
        text = rng.choices(words, k=rng.randrange(5, 90)) + rng.choice(pool)[rng.randrange(20):] + rng.choices(words, k=rng.randrange(9))
        out += [" ".join(text)] * (1 + (i % 9 == 0))
    base = rng.choices(words, k=200)
    for edits in (0, 1, 2, 3, 5, 8, 12):  # chains of near copies
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(200)] = "edit"
        out.append("\t".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, f"s{i % 3}" if i % 11 else None, "extra") for i, x in enumerate(_texts(3))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, empty, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 4000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)
    seen, want = set(), {}
    for r in sorted(docs.collect()):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want[r.doc_id] = (len(words), " ".join(w for i, w in enumerate(words) if i not in gone), gone)
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.text, {i for x in r.removed for i in range(x.first, x.end)}) for r in got} == want
    assert sum(r.n_removed for r in got) > 0 and repeats.remove_repeats(empty).count() == 0


def test_shared_strings(docs, empty, monkeypatch):
    monkeypatch.setattr(suffix_merge, "PART_BYTES", 4000)
    monkeypatch.setattr(suffix_merge, "BUCKET_BYTES", 4000)
    seen, want = set(), {}
    for r in sorted(docs.collect()):
        data = (r.text or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        want[r.doc_id] = (bytes(b for i, b in enumerate(data) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone))
    got = suffix_merge.remove_shared_strings(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == want
    assert suffix_merge.remove_shared_strings(empty).count() == 0


def test_near_duplicate_groups(docs, empty):
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_of_another_similarity(spark):
    words = [f"w{i}" for i in range(104)]
    # 90 of 110 shingles are in both texts.
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)]))], "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(table, similarity=0.8).collect()} == {1}
    assert {r.component_id for r in near_dedup.near_duplicates(table, similarity=0.85).collect()} == {1, 2}


def test_contamination(spark, docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, texts[20][40:190]), (2, "Two, THREE! four"), (3, None), (4, ""), (5, texts[30]), (5, texts[30]), (5, texts[31]), (None, texts[33])]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for item, text in items:
        words = split((text or "").lower())
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).update([] if item is None else [str(item)])
    want = {}
    for i, text in texts.items():
        words, hit, met = split((text or "").lower()), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[j:j + n]))) is not None:
                    met |= found
                    hit.update(range(j, j + n))
        want[i] = (len(words), len(hit), sorted(met), bool(hit) and 20 * len(hit) >= len(words))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(docs, table)
    assert got.columns[:4] == docs.columns
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got.collect()} == want
    assert contamination(empty, table).count() == 0 and not contamination(docs, table.limit(0)).where("contaminated").count()


def test_prompt_that_all_items_share(spark):
    prompt = " ".join(f"p{i}" for i in range(30))
    items = spark.range(3000).select(F.col("id").alias("item_id"), F.concat(F.lit(prompt + " "), F.expr("repeat(concat('q', id, ' '), 20)")).alias("text"))
    table = spark.range(400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.concat(F.lit("d"), F.col("id") % 200), F.lit(prompt), F.lit("end")).alias("text"))
    rows = contamination(table, items).select("n_words", "n_hit", F.size("item_ids").alias("n"), "contaminated").collect()
    assert len(rows) == 400 and set(map(tuple, rows)) == {(32, 30, 3000, True)}


def test_shards_hold_the_same_mixture(docs, empty):
    rows = assign_shards(docs.union(docs), 7).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    assert len(rows) == 2 * docs.count() and max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.source == source for r in own) for own in by_shard.values()]
        assert max(counts) - min(counts) <= 2
    assert assign_shards(empty, 7).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    source = F.when(F.col("id") < 2000, F.col("id").cast("string")).otherwise("large")
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), source.alias("source"))
    small = assign_shards(table, 8).groupBy("shard").agg(F.count_if(F.col("source") != "large").alias("n")).collect()
    assert len(small) == 8 and all(190 <= r.n <= 310 for r in small)


def test_columns_of_the_caller_stay(docs):
    named = {"_source": F.lit("a"), "_key": F.lit("b"), "_draw": F.lit("c"), "_met": F.lit("d")}
    for out in (assign_shards(docs.withColumns(named), 3), mix_sources(docs.withColumns(named)), contamination(docs.withColumns(named), docs.selectExpr("doc_id item_id", "text"))):
        assert {tuple(r) for r in out.select(*named).collect()} == {("a", "b", "c", "d")}


def test_schedule_stays_within_one_block_of_the_weights():
    shares = whole_shares({"a": 0.5, "b": 0.31, "c": 0.17, "d": 0.02}, 1000)
    sent = dict.fromkeys(shares, 0)
    for at, source in enumerate(schedule(shares), 1):
        sent[source] += 1
        assert all(abs(sent[k] - at * shares[k] / 1000) < 1 for k in shares)
    assert sent == shares


def test_mixture_stays_within_one_block_of_the_exact_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH", 700)
    source = F.when(F.col("id") < 20, "tiny").when(F.col("id") % 3 == 0, "small").otherwise("large")
    table = spark.range(120_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), source.alias("source"))
    weights = mixing.tempered({r["source"]: r["count"] for r in table.groupBy("source").count().collect()}, 0.9)
    for most in (mixing.BROADCAST_POSITIONS, 0):
        monkeypatch.setattr(mixing, "BROADCAST_POSITIONS", most)
        rows = mix_sources(table).select("position", "source").distinct().orderBy("position").collect()
        sent = dict.fromkeys(weights, 0)
        for at, r in enumerate(rows, 1):
            sent[r.source] += 1
            assert r.position == at - 1 and all(abs(sent[k] - at * weights[k]) < 1 for k in weights)
        assert len(rows) > 7000 and sent["tiny"] >= 2


def test_mixture_sends_every_row(docs, empty):
    rows = mix_sources(docs, {"s0": 0.6, "s1": 0.2, "s2": 0.1, "": 0.1}).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert len({(r.position, r.place) for r in rows}) == len(rows)
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    with pytest.raises(ValueError):
        mix_sources(docs, {"s0": 1.0})
    assert mix_sources(empty).count() == 0


def test_language_of_held_out_texts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(table.where(~held_out))
    found = identify(table.where(held_out), model)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("— … —",), ("🙂🙂 12",)], "text string")
    assert identify(spark.createDataFrame([("12 é",), ("日本",)], "text string"), model).where("lang_pred != 'und'").count() == 2
    assert {(r.lang_pred, r.score) for r in identify(odd, model).collect()} == {("und", 0.0)}
    untaught = fit(table.limit(0))
    assert identify(odd, untaught).count() == 5


def test_sketches_rule_out_no_link():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common[:n], rng.integers(0, 1 << 63, own, dtype=np.uint64)]))
            for n in (0, 1, 20, 300, 5000) for own in (0, 1, 3, 25, 60, 400)]
    sizes = np.array([len(x) for x in sets])
    sketches = near_dedup.parity_sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
    ruled_out = 0
    for a, size, sketch in zip(sets, sizes, sketches):
        may = near_dedup.may_overlap(size, sizes, sketch, sketches)
        both = np.array([len(np.intersect1d(a, b)) for b in sets])
        assert may[100 * both >= 85 * (size + sizes - both)].all()
        ruled_out += (~may).sum()
    assert ruled_out > len(sets)


def test_more_shards_than_sixteen_bits_number():
    rng = np.random.default_rng(9)
    texts = rng.integers(97, 123, ((1 << 16) + 10, 60), dtype=np.uint8)
    texts[-1][5:] = texts[0][:-5]
    gone = suffix_merge.earlier_windows([(x, np.array([60]), np.array([0])) for x in texts])
    assert [x.sum() for x in gone] == [0] * (len(texts) - 1) + [6] and gone[-1][5:].all()


def test_small_parts_share_a_suffix_sort(monkeypatch):
    rng, sort, sorted_sizes = random.Random(4), suffix_merge.sorted_suffixes, []
    monkeypatch.setattr(suffix_merge, "SHARD_BYTES", 5000)
    monkeypatch.setattr(suffix_merge, "sorted_suffixes", lambda ring: sorted_sizes.append(len(ring)) or sort(ring))
    pool = ["".join(rng.choices("ab", k=150)) for _ in range(5)] + ["a" * 150]
    texts = [("".join(rng.choices("ab", k=rng.randrange(50))) + rng.choice(pool)[rng.randrange(60):] * 2).encode() for _ in range(300)]
    gone = suffix_merge.earlier_windows([(np.frombuffer(x, np.uint8), np.array([len(x)]), np.array([0])) for x in texts])
    seen = set()
    for text, found in zip(texts, gone, strict=True):
        windows = [text[i:i + 50] for i in range(len(text) - 49)]
        assert found.tolist() == [w in seen for w in windows]
        seen.update(windows)
    assert 1 < len(sorted_sizes) < 20


def test_pairs_are_sorted_whether_or_not_they_fit_with_their_place():
    rng = np.random.default_rng(2)
    for most in (3, 1 << 31):
        high, low = rng.integers(0, most, (2, 500))
        high[250:], low[250:] = high[:250], low[:250]
        order, new = suffix_merge._sort_pairs(high, low)
        pairs = list(zip(high[order].tolist(), low[order].tolist()))
        assert pairs == sorted(zip(high.tolist(), low.tolist()))
        assert new.tolist() == [i == 0 or pairs[i - 1] != x for i, x in enumerate(pairs)]


def test_suffixes_are_in_order():
    ring = np.frombuffer(b"\0ababab\0abab\0" + b"a" * 90 + b"b" * 9, np.uint8)
    keys = [bytes(np.roll(ring, -i)[:64]) for i in suffix_merge.sorted_suffixes(ring)]
    assert keys == sorted(keys)


def test_few_pairs_at_the_threshold_are_missed():
    rng = np.random.default_rng(5)
    for similarity in (0.8, 0.85, 0.9):
        agreeing = rng.binomial(near_dedup.COORDINATES, similarity, 4_000_000)
        assert (agreeing < near_dedup.least_matches(similarity)).mean() < 1.5e-5
