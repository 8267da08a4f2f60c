import gzip

from pyspark.sql import types as T

from gatewatch.operators.payload import map_payload, safe_pandas_map, strict_utf8
from tests.helpers import records


def test_strict_decoding_quarantines_invalid_bytes(spark):
    # Made-up payloads: one valid, one with invalid UTF-8, one null.
    recs = records(spark, [b"GET /a", b"bad \xff", None])
    mapped, quarantined = map_payload(recs, strict_utf8)
    assert sorted((r.offset, r.value) for r in mapped.collect()) == [(0, "GET /a"), (2, None)]
    assert [(r.offset, r.reason) for r in quarantined.collect()] == [(1, "map_failed")]
    assert set(mapped.columns) == set(recs.columns)


def test_python_transformation_failures_are_quarantined(spark):
    # Made-up payloads: a gzip-compressed line and bytes that are not gzip.
    recs = records(spark, [gzip.compress(b"POST /b"), b"not gzip"])
    unzip = safe_pandas_map(lambda b: gzip.decompress(b).decode("utf-8"), T.StringType())
    mapped, quarantined = map_payload(recs, unzip, reason="not_gzip")
    assert [r.value for r in mapped.collect()] == ["POST /b"]
    assert [(r.offset, r.reason, bytes(r.value)) for r in quarantined.collect()] == [(1, "not_gzip", b"not gzip")]
