"""The IP range file: ``begin end country carrier province [city]`` per line, earlier lines first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.text import strip_controls

MAX_IPV4 = 4294967295


def read_range_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, value) rows of a range file; the file is small, so it is read whole by one task
    to keep file order as line numbers."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.posexplode(F.split("value", "\n", -1)).alias("pos", "value")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


def _address(token):
    return F.when(token.rlike(r"^[0-9]+$"), token.try_cast("decimal(20,0)"))


def ip_range_table(lines: DataFrame, home_country: str = settings.HOME_COUNTRY) -> DataFrame:
    """Ordered ranges with location labels; malformed lines are dropped.

    Lines are stripped of U+0000-U+0020 and split on single spaces. Kept lines have at least five
    tokens, decimal begin and end within IPv4 and begin <= end. The priority is the line number,
    so the first line holding an address wins. Country ``*`` is an unknown country; the home
    country's rows are located by province (``*`` an unknown province), others by country.
    """
    tokens = F.split(strip_controls(F.col("value")), " ", -1)
    parsed = lines.select(
        F.col("line_no").cast("long").alias("priority"),
        F.size(tokens).alias("n"),
        _address(F.get(tokens, 0)).alias("b"),
        _address(F.get(tokens, 1)).alias("e"),
        F.get(tokens, 2).alias("country"),
        F.get(tokens, 4).alias("province"),
    )
    kept = parsed.filter(
        (F.col("n") >= 5)
        & F.col("b").isNotNull() & F.col("e").isNotNull()
        & (F.col("e") <= MAX_IPV4)
        & (F.col("b") <= F.col("e"))
    )
    home = F.col("country") == F.lit(home_country)
    location = (
        F.when(F.col("country") == "*", F.lit("unknown_country"))
        .when(home & (F.col("province") == "*"), F.lit("unknown_proc"))
        .when(home, F.col("province"))
        .otherwise(F.col("country"))
    )
    return kept.select(
        "priority",
        F.col("b").cast("long").alias("begin"),
        F.col("e").cast("long").alias("end"),
        "country",
        "province",
        location.alias("location"),
        (~home).alias("is_foreign"),
    )
