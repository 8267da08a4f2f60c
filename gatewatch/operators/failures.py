"""What failing requests have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_breakdown(counts: DataFrame, attributes: list[str]) -> DataFrame:
    """Requests, errors and expected errors by day and every combination of ``attributes``.

    ``counts`` has day, the attributes, requests and errors, with any number of rows for the same values.
    Attributes that a row doesn't look at are null. ``expected`` is the number of errors that the row's
    requests would have at the day's overall rate: rows far above it point to a cause.
    """
    counts = counts.groupBy("day", *attributes).agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    subsets = [["day", *(a for i, a in enumerate(attributes) if mask >> i & 1)] for mask in range(1 << len(attributes))]
    found = counts.groupingSets([[F.col(c) for c in s] for s in subsets], "day", *attributes).agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    rates = counts.groupBy("day").agg((F.sum("errors") / F.sum("requests")).alias("rate"))
    return found.join(rates, "day").select("day", *attributes, "requests", "errors", (F.col("requests") * F.col("rate")).alias("expected"))
