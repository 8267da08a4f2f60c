"""Archived access-log files: one row per physical line with its file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatewatch.functions.text import strip_controls, strip_line_ends

LINE_ID = ["file", "line_no"]


def read_log_folder(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files below ``path``, or several paths, as (file, line_no, value) rows.

    Large files are read in splits: each split numbers its own lines and adds the lines of the
    file's earlier splits.
    """
    split = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = spark.read.text(path, lineSep="\n").select(split.alias("split"), "value", F.monotonically_increasing_id().alias("id"))
    ends = lines.groupBy("split").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("split.file").orderBy("split.start").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Ids rise along a split, as one task reads it from front to back.
    place = F.row_number().over(Window.partitionBy("split").orderBy("id"))
    return lines.withColumn("place", place).join(starts, "split").select(
        "split.file", (F.col("before") + F.col("place")).alias("line_no"), "value")


def new_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the paths of files as they arrive below ``path``, to be read with ``read_log_folder``."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("path")  # leaves the files closed


def stream_log_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the same rows from files as they arrive. A stream can't number lines across splits,
    so one task reads a whole file: keep rotated files below 2 GB."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    content = reader.text(path, wholetext=True).select(F.input_file_name().alias("file"), F.col("value").alias("content"))
    # A final line end does not start another line.
    lines = F.split(F.regexp_replace("content", r"\n$", ""), "\n", -1)
    return content.select("file", F.posexplode(lines).alias("pos", "value")).select(
        "file", (F.col("pos") + 1).cast("long").alias("line_no"), "value")


def log_file_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-blank lines: copies of (file, line_no) count once; trailing CR/LF removed."""
    kept = lines.filter(strip_controls(F.col("value")) != "")
    return kept.select("file", F.col("line_no").cast("long").alias("line_no"),
                       strip_line_ends(F.col("value")).alias("line")).distinct()
