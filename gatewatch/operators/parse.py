"""From raw log lines to typed requests and quarantined rejects.

The chain is narrow (no shuffle): decode, filter by method, split on the delimiter, project the
configured positions, then type the fields. Everything stays in JVM column expressions, so a whole
chain runs inside one whole-stage-codegen span next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch import settings
from gatewatch.functions.text import decode_utf8, has_bad_bytes, strip_controls
from gatewatch.functions.timeutil import parse_log_time

KAFKA_ID = ["topic", "partition", "offset"]

_INT_MAX = 2147483647


def decode_payload(records: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Payload bytes to a ``line`` string (invalid UTF-8 replaced, never failing) and ``bad_bytes``."""
    return records.select(
        *keep, decode_utf8(F.col("value")).alias("line"), has_bad_bytes(F.col("value")).alias("bad_bytes")
    )


def _fields(line: Column) -> Column:
    return F.split(line, _escape(settings.DELIMITER), -1)


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def _field(fields: Column, i: int) -> Column:
    return strip_controls(F.get(fields, i))


def method_filter(line: Column, mode: str = "substring", methods=settings.METHODS) -> Column:
    """Predicate of the request filter.

    ``substring`` keeps a line containing any method name anywhere, case-sensitively (so a path
    with ``GET`` in it passes). ``strict`` keeps a line whose request field starts with one of the
    methods as its first space-separated token.
    """
    if mode == "substring":
        cond = F.lit(False)
        for m in methods:
            cond = cond | line.contains(m)
        return cond
    if mode == "strict":
        request = _field(_fields(line), settings.POSITIONS["request"])
        return F.get(F.split(request, " ", -1), 0).isin(*methods)
    raise ValueError(f"unknown filter mode {mode!r}")


def filter_methods(lines: DataFrame, mode: str = "substring", methods=settings.METHODS) -> DataFrame:
    return lines.filter(method_filter(F.col("line"), mode, methods))


def parse_access_log(lines: DataFrame, positions: dict[str, int] | None = None,
                     keep: tuple[str, ...] = tuple(KAFKA_ID), more: dict[str, int] | None = None) -> DataFrame:
    """Split ``line`` on the delimiter; project the configured positions, and ``more``, as stripped text.

    A position beyond the last field gives null; ``n_fields`` counts the fields. The split is
    projected once and the fields are read from it, so each line is split a single time.
    """
    pos = dict(settings.POSITIONS, **(positions or {}))
    split = lines.select(*keep, _fields(F.col("line")).alias("_fields"))
    fields = F.col("_fields")
    return split.select(
        *keep,
        *[_field(fields, pos[name]).alias(name) for name in ("ip", "time", "request", "status")],
        _field(fields, pos["device"]).alias("device"),
        _field(fields, pos["latency"]).alias("latency"),
        F.size(fields).alias("n_fields"),
        *[_field(fields, i).alias(name) for name, i in (more or {}).items()],
    )


def split_request(request: Column) -> tuple[Column, Column, Column]:
    """Method, path and protocol: tokens 1, 2 and 3 of the request field split on single spaces."""
    tokens = F.split(request, " ", -1)
    return F.get(tokens, 0), F.get(tokens, 1), F.get(tokens, 2)


def with_request_parts(parsed: DataFrame, keep: tuple[str, ...] = tuple(KAFKA_ID)) -> DataFrame:
    method, path, protocol = split_request(F.col("request"))
    return parsed.select(*keep, method.alias("method"), path.alias("path"), protocol.alias("protocol"))


def _status_ok(status: Column) -> Column:
    return status.rlike("^[0-9]+$") & (status.try_cast("decimal(38,0)") <= _INT_MAX)


def reject_reason(parsed_cols: dict[str, Column]) -> Column:
    """First failing check of a parsed line, or null when the line can be typed."""
    n, status, ts = parsed_cols["n_fields"], parsed_cols["status"], parsed_cols["ts"]
    return (
        F.when(n < settings.MIN_FIELDS, F.lit("short"))
        .when(~F.coalesce(_status_ok(status), F.lit(False)), F.lit("bad_status"))
        .when(ts.isNull(), F.lit("bad_time"))
    )


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _latency(text: Column) -> Column:
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def classify(lines: DataFrame, keep: tuple[str, ...] = tuple(KAFKA_ID), arrival: str | None = "timestamp",
             positions: dict[str, int] | None = None, more: dict[str, int] | None = None) -> DataFrame:
    """Parsed, typed columns plus ``reason`` (null for a valid request) for method-filtered lines.

    ``more`` adds further fields as text, by name and position.

    One pass computes both the typed requests and the rejects, so a caller that needs both can
    persist this frame once and split it with two filters.
    """
    cols = list(keep) + ["line"] + ([arrival] if arrival and arrival not in keep else [])
    method, path, _ = split_request(F.col("request"))
    fields = parse_access_log(lines, positions, tuple(cols), more).select(
        *cols,
        parse_log_time(F.col("time")).alias("ts"),
        "ip",
        method.alias("method"),
        path.alias("path"),
        "status",
        F.when(F.col("device") == "", F.lit("-")).otherwise(F.col("device")).alias("device_id"),
        _latency(F.col("latency")).alias("latency"),
        "n_fields",
        *(more or {}),
    )
    # A filter on a plain column would be moved below the parsing and repeat it; one on the output of
    # a generator stays above.
    reason = reject_reason({c: F.col(c) for c in ("n_fields", "status", "ts")})
    judged = fields.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))
    out = [*keep, "line", "ts", "ip", "method", "path",
           F.when(F.col("reason").isNull(), F.col("status").try_cast("int")).alias("status"), "device_id", "latency", *(more or {})]
    if arrival:
        out.append(F.col(arrival).alias("arrival"))
    return judged.select(*out, "reason")


REQUEST_COLUMNS = ["ts", "ip", "method", "path", "status", "device_id", "latency"]


def typed_requests(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).drop("reason", "line")


def rejected_lines(classified: DataFrame, keep: tuple[str, ...] = tuple(KAFKA_ID)) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per record id, for a frame that holds the record id.

    Redelivered copies are exact, so every column is a function of the record and ``distinct``
    over the frame's columns drops exactly the copies: a hash aggregation with map-side partial
    de-duplication and no sort. Applied after parsing and projecting, so the shuffle carries the
    parsed columns a job outputs, not payloads.
    """
    return df.distinct()


def classify_records(records: DataFrame, mode: str = "substring") -> DataFrame:
    """Classified lines of Kafka records with a payload, once per record id."""
    lines = decode_payload(records.filter(F.col("value").isNotNull()),
                           keep=("topic", "partition", "offset", "timestamp"))
    return dedupe_records(classify(filter_methods(lines, mode)))


def requests_from_records(records: DataFrame, mode: str = "substring") -> DataFrame:
    """Typed requests of Kafka records: once per record, payload present, method-filtered."""
    return typed_requests(classify_records(records, mode))
