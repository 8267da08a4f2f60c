from pyspark.sql import functions as F

from gatewatch.operators import parse
from gatewatch.sources.kafka import read_log_records
from tests.helpers import log_line, records


def _classified(spark, lines, mode="substring"):
    recs = read_log_records(records(spark, lines))
    decoded = parse.decode_payload(recs, keep=("topic", "partition", "offset", "timestamp"))
    return parse.classify(parse.filter_methods(decoded, mode))


def test_decode_replaces_bad_bytes_and_keeps_chinese(spark):
    raw = [b"ok \xe4\xb8\xad\xe6\x96\x87", b"bad \xff\xfe end", b"cut \xe4\xb8"]
    out = parse.decode_payload(records(spark, raw)).orderBy("offset").collect()
    assert [r.line for r in out] == [v.decode("utf-8", "replace") for v in raw]
    assert [r.bad_bytes for r in out] == [False, True, True]


def test_substring_and_strict_filters(spark):
    lines = [log_line(request="HEAD /static/GETTING_STARTED.html HTTP/1.1"),
             log_line(request="get /x HTTP/1.1"),
             log_line(request="POST /b HTTP/1.1"),
             log_line(request="HEAD /a HTTP/1.1")]
    recs = parse.decode_payload(records(spark, lines))
    sub = {r.offset for r in parse.filter_methods(recs, "substring").collect()}
    strict = {r.offset for r in parse.filter_methods(recs, "strict").collect()}
    assert sub == {0, 2}
    assert strict == {2}


def test_fields_are_stripped_of_control_characters(spark):
    line = "\t 10.1.2.3 \t^^A 14/Mar/2025:08:00:05 +0800^^A GET /a HTTP/1.1 ^^A - ^^A 404\t^^A 1 ^^A - ^^A  ^^A m" \
           " ^^A - ^^A a/b ^^A - ^^A 0.250 ^^A 0.2\r"
    row = _classified(spark, [line]).first()
    assert row.reason is None
    assert (row.ip, row.status, row.device_id, row.latency) == ("10.1.2.3", 404, "-", 0.25)
    assert row.ts.isoformat().startswith("2025-03-14T00:00:05")


def test_reject_reasons_in_order(spark):
    lines = [
        log_line(fields=3),                                # short
        log_line(status="2OO"),                            # bad status
        log_line(status="abc", time="[14/Mar/2025:08:00:05 +0800]"),  # status checked first
        log_line(status="99999999999"),                    # beyond int range
        log_line(time="[14/Mar/2025:08:00:05 +0800]"),     # bad time
        log_line(time="-"),
        log_line(time="14/Mar/2025:00:00:05 +0000"),       # valid, UTC offset
        log_line(latency="-"), log_line(latency="0.1.2"), log_line(latency="NaN"),
        log_line(latency=""),
    ]
    rows = {r.offset: r for r in _classified(spark, lines).collect()}
    reasons = [rows[i].reason for i in range(len(lines))]
    assert reasons == ["short", "bad_status", "bad_status", "bad_status", "bad_time", "bad_time"] + [None] * 5
    assert all(rows[i].latency is None for i in (7, 8, 9, 10))
    assert rows[6].ts.isoformat().startswith("2025-03-14T00:00:05")


def test_split_request_tokens(spark):
    lines = [log_line(request="GET /api/%E8%8C%B6?x=1 HTTP/1.1"), log_line(request="-")]
    parsed = parse.parse_access_log(parse.decode_payload(records(spark, lines)))
    out = parse.with_request_parts(parsed).orderBy("offset").collect()
    assert (out[0].method, out[0].path, out[0].protocol) == ("GET", "/api/%E8%8C%B6?x=1", "HTTP/1.1")
    assert (out[1].method, out[1].path, out[1].protocol) == ("-", None, None)


def test_every_filtered_line_is_typed_or_rejected(spark, sf001):
    from gatewatch.plans import inputs

    c = inputs.classified(spark, sf001)
    total = parse.filter_methods(inputs.lines(spark, sf001)).count()
    typed = parse.typed_requests(c).count()
    rejected = parse.rejected_lines(c).count()
    assert typed + rejected == total
    assert c.filter(F.col("reason").isNull() & F.col("ts").isNull()).count() == 0
