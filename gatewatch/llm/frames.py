"""Moving document texts between Spark and numpy, and tables shared by the steps of a job."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.llm.words import Block, blocks

# Rows that one task numbers at a time.
GROUP_ROWS = 5_000


def map_texts(df: DataFrame, fn: Callable[[pa.RecordBatch, Block], dict], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of ``df`` a few megabytes of column ``text`` at a time.

    ``fn`` gets the rows and their texts as one ``Block`` and returns columns by name, in the
    order of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                yield pa.RecordBatch.from_pydict(fn(batch.slice(block.first, len(block)), block))

    return df.mapInArrow(run, schema)


def store(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Its last columns may be given as ``folders``: then each of their values has a folder of its own.

    Later steps reread the table instead of repeating the work, also after executors are lost.
    The shuffles behind it are of no more use; Spark deletes their files once the driver has
    collected the objects that stand for them, which on a large heap may otherwise take hours.
    """
    spark = df.sparkSession
    path = settings.run_dir(spark, name)
    df.write.partitionBy(*folders).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    gc.collect()
    for _ in range(2):  # what the first round finds holds on to the shuffles until the second
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.1)
    return stored


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b), as rows (node, root).

    ``root`` is the least node of the component and has no row of its own. Alternates the
    large-star and small-star steps, which halve the distance to the root, until nothing changes.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, seen = links.where("node > root").distinct(), None
    while True:
        links = store(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        both = links.select(F.col("node").alias("u"), F.col("root").alias("v")).union(links.select("root", "node"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select("v", "m").union(least)
        links = small.toDF("node", "root").distinct()


def groups_of(total: int) -> int:
    """Groups to number ``total`` rows in."""
    return total // GROUP_ROWS + 1


def leading(draw: str, groups: int) -> Column:
    """The group of a uniform 64-bit ``draw``; the groups split every key evenly, however large it is."""
    return F.floor((F.col(draw) / 2.0 ** 64 + 0.5) * groups).cast("long")


def number_rows(rows: DataFrame, keys: list[str], group: Column, order: list[str], name: str) -> DataFrame:
    """Number ``rows`` from 0 within ``keys`` by ``group`` and ``order``, without one task seeing a whole key.

    Each ``group`` is numbered by itself and starts behind the rows of the groups before it.
    """
    rows = rows.withColumn("_group", group)
    before = Window.partitionBy(*keys, "_part").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys, "_group").agg(F.count("*").alias("_n"))
    # The counts are summed in two steps, so that no task needs the counts of all groups either.
    counts = counts.withColumn("_part", F.floor(F.col("_group") / 1000))
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_all"))
    above = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_above", F.coalesce(F.sum("_all").over(above), F.lit(0))).drop("_all")
    starts = (counts.join(parts, [*keys, "_part"])
              .withColumn("_start", F.col("_above") + F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select(*keys, "_group", "_start"))
    place = F.row_number().over(Window.partitionBy(*keys, "_group").orderBy(*order)) - 1
    return (rows.withColumn("_place", place).join(starts, [*keys, "_group"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_group", "_place", "_start"))


def by_range(df: DataFrame, key: str, part_bytes: int) -> DataFrame:
    """``df`` with column ``part``: consecutive values of the long column ``key`` get the same number.

    Parts hold about ``part_bytes`` of column ``text`` each, and their numbers rise with ``key``.
    Null keys come first.
    """
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Cells of equally many rows, much smaller than parts, are put together by what they hold.
    cells = 8 * (size // part_bytes) + 1
    bounds = df.approxQuantile(key, [i / cells for i in range(1, cells)], 0.1 / cells) if cells > 1 else []
    bounds = np.unique(np.array(bounds, np.float64))

    def numbered(numbers: np.ndarray) -> Column:
        @F.pandas_udf("long")
        def number(keys: pd.Series) -> pd.Series:
            return pd.Series(numbers[np.searchsorted(bounds, keys.to_numpy().astype(np.float64), "right")])

        return number(F.coalesce(key, F.lit(-(1 << 63))))

    held = np.zeros(len(bounds) + 1, np.int64)
    if cells > 1:
        for cell, n in df.groupBy(numbered(np.arange(len(held)))).agg(F.sum(F.octet_length("text"))).collect():
            held[cell] = n or 0
    return df.withColumn("part", numbered((np.cumsum(held) - held) // part_bytes))


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns renamed, but for those ``used``, and the expressions that give all their names back.

    So columns that a job adds on the way don't clash with a caller's.
    """
    names = [c if c in used else f"other_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, df.columns)]
