"""From raw documents to training shards.

Each stage takes the documents that the one before it kept. ``run`` writes what a stage returns to
the cluster's shared folder before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.decontaminate import contamination
from gatewatch.llm.frames import store
from gatewatch.llm.language import UNKNOWN, fit, identify
from gatewatch.llm.mixing import mix_sources
from gatewatch.llm.near_dedup import near_duplicates
from gatewatch.llm.sharding import assign_shards
from gatewatch.sources.tables import load

SHARDS = 40


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts whose language is clear; ``lang`` becomes the predicted language."""
    found = identify(docs, fit(docs)).where(~F.col("ambiguous") & (F.col("lang_pred") != UNKNOWN))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share four fifths of their shingles or more."""
    kept = near_duplicates(docs, similarity=0.8).where("kept").select("doc_id").distinct()
    docs = docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
    # Rows that repeat a document come with its doc_id.
    return docs.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return contamination(docs, load(spark, tables_dir, "benchmark")).where(~F.col("contaminated")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources as often as their target weight asks."""
    return mix_sources(docs).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to shards that all hold the same mixture."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("uncontaminated", uncontaminated),
    ("mixed", mixed),
    ("sharded", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to table documents."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
