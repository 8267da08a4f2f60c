"""The corpus operators over a folder of stored tables, one function (spark, dir) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.chat import format_conversations, read_conversations
from gatewatch.llm.decontaminate import contamination
from gatewatch.llm.language import fit, identify
from gatewatch.llm.mixing import mix_sources
from gatewatch.llm.multiset import add_fingerprints, likeness
from gatewatch.llm.near_dedup import near_duplicates
from gatewatch.llm.phrases import collocations
from gatewatch.llm.repeats import remove_repeats
from gatewatch.llm.sharding import assign_shards
from gatewatch.llm.suffix_merge import remove_shared_strings
from gatewatch.llm.token_counts import count_tokens
from gatewatch.llm.top_k import most_similar, whole_numbers
from gatewatch.sources.tables import load

SHARDS = 40


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside a held-out fifth."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with each source in proportion in every shard."""
    rows = assign_shards(load(spark, tables_dir, "documents").select("doc_id", "text", "source"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "source")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which training reads the documents, with each source at its target weight."""
    rows = mix_sources(load(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return rows.select("doc_id", "source", "epoch", "block", "position", "place")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    rows = contamination(load(spark, tables_dir, "documents").select("doc_id", "text"), load(spark, tables_dir, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each to keep."""
    return near_duplicates(load(spark, tables_dir, "documents"), similarity=0.85)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that occur earlier."""
    rows = remove_repeats(load(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and how many characters make one."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return count_tokens(docs, model).select("doc_id", "n_tokens", "n_chars", (F.col("n_chars") / F.nullif("n_tokens", F.lit(0))).alias("chars_per_token"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations of ``turns`` (conv_id, turn, role, text), and digest what reads back."""
    read = read_conversations(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of each row's text and edited_text, and how alike the text is to that and to next_text."""
    sizes = texts.withColumns({"n_chars": F.char_length(F.coalesce("text", F.lit(""))).cast("long"), "edited_sha256": F.sha2("edited_text", 256)})
    rows = add_fingerprints(sizes, {"text": "fingerprint", "edited_text": "edited_fingerprint", "next_text": "next_fingerprint"})
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"))


def unshared_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that an earlier document holds."""
    rows = remove_shared_strings(load(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(load(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors most similar to every hundredth one, by exact inner product."""
    vectors = whole_numbers(load(spark, tables_dir, "embeddings"))
    return most_similar(vectors, vectors.where(F.col("vec_id") % 100 == 0))
