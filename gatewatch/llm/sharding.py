"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Rows are shuffled within their source, and each gets its fractional rank there: u / n for the first
of n rows, up to (n - 1 + u) / n for the last, with a random u for each source. Sorted by that fraction,
every stretch of the corpus holds each source in proportion, so cutting it into equal stretches gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.llm.frames import groups_of, leading, number_rows, set_aside


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source and others) with size, text_crc32, shard and slot.

    Shards hold equally many rows, but for one, and each source in proportion. ``slot`` numbers the
    rows of a shard from 0. ``size`` is the text's UTF-8 bytes plus 16. A null text has no bytes,
    and null sources count as one source. Equal rows may trade places.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16, "text_crc32": F.crc32(F.col("text").cast("binary"))})
    docs, columns = set_aside(docs, "doc_id", "source", "size", "text_crc32")
    total = docs.count()
    groups = groups_of(total)
    rows = docs.withColumns({"_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
                             "_draw": F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")})
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_of"))
    rows = number_rows(rows, ["_source"], leading("_draw", groups), ["_draw", "doc_id"], "_rank").join(sizes, "_source")
    # Without a shift of their own, small sources would all fall on the same places.
    shift = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / float(1 << 20)
    rows = rows.withColumn("_fraction", (F.col("_rank") + shift) / F.col("_of"))
    rows = number_rows(rows, [], F.floor(F.col("_fraction") * groups).cast("long"), ["_fraction", "_source", "_rank"], "_at")
    # Shard k starts at row ceil(k * total / shards); whole numbers keep this exact.
    rows = rows.withColumn("shard", F.expr(f"_at * {shards} div {max(total, 1)}"))
    return rows.select(*columns, F.col("shard").cast("int").alias("shard"),
                       F.expr(f"_at - (shard * {total} + {shards} - 1) div {shards}").cast("long").alias("slot"))
