"""The payload extension point: a caller-supplied transformation of each record's bytes."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_payload(records: DataFrame, fn: Callable[[Column], Column], reason: str = "map_failed",
                ) -> tuple[DataFrame, DataFrame]:
    """Replace ``value`` by ``fn(value)``, keeping the metadata columns.

    Returns (mapped, quarantined): a record whose result is null although its payload was not is
    quarantined with ``reason`` and its original bytes. ``fn`` is any column expression; use
    ``try_*`` functions or ``safe_pandas_map`` so that a failure yields null instead of failing.
    """
    out = records.withColumn("_mapped", fn(F.col("value")))
    failed = F.col("value").isNotNull() & F.col("_mapped").isNull()
    meta = [c for c in records.columns if c != "value"]
    mapped = out.filter(~failed).select(*meta, F.col("_mapped").alias("value"))
    quarantined = out.filter(failed).select(*meta, "value", F.lit(reason).alias("reason"))
    return mapped, quarantined


def safe_pandas_map(py_fn: Callable, return_type: T.DataType) -> Callable[[Column], Column]:
    """Wrap a per-value Python function as an Arrow-batched pandas UDF that yields null (so the
    record is quarantined) where the function raises."""

    def apply(series: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            try:
                return py_fn(v)
            except Exception:
                return None

        return series.map(one)

    udf = F.pandas_udf(apply, return_type)
    return lambda col: udf(col)


def strict_utf8(value: Column) -> Column:
    """Payload bytes as text, or null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)
