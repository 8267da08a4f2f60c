"""Chat formatting, fingerprints and token counts: exact round trips and the tokenizer itself."""

import os
import random

import pyarrow as pa
import sentencepiece

from gatewatch.llm import multiset
from gatewatch.llm.chat import format_conversations, parse, read_conversations, render
from gatewatch.llm.token_counts import Counter, count_tokens
from gatewatch.llm.words import blocks


def test_any_conversation_reads_back():
    # Made-up turns from pieces that clash with the format's own marks.
    rng, pieces = random.Random(5), ["<s>", "</s>", "<br>", "\\", "<", "s>", "\n", "a", "/", "[INST]"]
    for _ in range(5000):
        turns = [("".join(rng.choices(pieces, k=rng.randrange(4))), "".join(rng.choices(pieces, k=rng.randrange(7))))
                 for _ in range(rng.randrange(4))]
        assert parse(render(turns)[0]) == turns


def test_learned_text_is_the_assistants(spark):
    # Made-up turns, out of order, with nulls and a repeated row.
    rows = [(1, 1, "assistant", "</s>b"), (1, 0, "user", "a"), (1, 3, "assistant", "c"), (1, 3, "assistant", "c"), (None, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    assert got[1].learned == ["</s>b", "c", "c"]
    assert [tuple(t) for t in got[1].turns] == [("user", "a"), ("assistant", "</s>b"), ("assistant", "c"), ("assistant", "c")]
    assert [tuple(t) for t in got[None].turns] == [("", "")]
    assert format_conversations(table.limit(0)).count() == 0


def _prints(*texts):
    return multiset.vectors(next(blocks(pa.array(texts, pa.string()))))


def test_fingerprints_follow_the_multiset():
    a, b, c, d, empty = _prints("one\ntwo\ntwo\nthree", "two\nthree\n\none\ntwo", "one\ntwo\nthree", "two", None)
    assert a == b and a != c
    assert multiset.combine(c, d) == a and multiset.combine(a, d, insert=False) == c
    assert empty["n"] == 0 and not empty["lanes"].any()


def test_likeness_falls_with_the_share_of_common_paragraphs():
    lines = [f"line {i}" for i in range(80)]
    whole, half, other = _prints("\n".join(lines), "\n".join(lines[:40] + [x + "!" for x in lines[40:]]), "\n".join(x + "?" for x in lines))
    one = lambda a, b: multiset.alike(a.reshape(1), b.reshape(1))[0]
    assert one(whole, whole) == 1 and 0.25 < one(whole, half) < 0.75 and one(whole, other) < 0.35


def test_token_counts_equal_the_tokenizers(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer, counter = sentencepiece.SentencePieceProcessor(model_file=path), Counter(path)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(150).collect()]
    # Made-up texts with runs of spaces, characters outside the vocabulary and long words.
    odd = [" " * n + "a" + " " * n for n in range(40)] + ["\n\n  a\n b \n", "information", "日本\n𒀀𒀁 á\t▁x", "<s> </s> <0x0A>", "x" * 999, "abab" * 99]
    for text in texts + odd:
        assert counter.text(text) == len(tokenizer.encode(text)), text
    table = spark.createDataFrame([(None,), ("",), ("the cat",)], "text string")
    assert [r.n_tokens for r in count_tokens(table, path).collect()] == [0, 0, len(tokenizer.encode("the cat"))]


def test_token_counts_equal_a_unigram_tokenizers(spark, sf001, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # the same pieces and scores as a unigram model
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as f:
        f.write(model.SerializeToString())
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    words = {w for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(50).collect() for w in r.text.split()}
    counter = Counter(path)
    for word in [*sorted(words)[:2000], "日本", "á", "x" * 40]:
        assert counter.text(word) == len(tokenizer.nbest_encode(word, nbest_size=1)[0]), word
    table = spark.createDataFrame([(None,), ("",), ("the cat",)], "text string")
    assert [r.n_tokens for r in count_tokens(table, path).collect()] == [0, 0, counter.text("the cat")]
