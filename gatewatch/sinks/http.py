"""Delivery of metric points to the monitoring endpoint as JSON arrays over HTTP.

Bodies are built per minute on the executors (``operators.metrics.metric_bodies``) and posted
from them, chunked per partition, so nothing passes through the driver. Delivery is at least
once: a non-2xx answer or an I/O error raises and fails the batch, which is then retried.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame


def post_json(url: str, body: str, timeout: float = 10.0) -> int:
    """POST one JSON body; return the HTTP status."""
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/json"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.status


def _merge(bodies: list[str]) -> str:
    """Concatenate JSON arrays into one array."""
    inner = [b.strip()[1:-1] for b in bodies if b.strip() not in ("", "[]")]
    return "[" + ",".join(inner) + "]"


def push_metrics(bodies: DataFrame, url: str, transport: Callable[[str, str], int] | None = None,
                 minutes_per_request: int = 60) -> None:
    """Send each minute's body, ``minutes_per_request`` minutes per request, from the executors.

    ``transport(url, body) -> status`` defaults to an HTTP POST; tests pass their own.
    """
    send = transport or post_json

    def deliver(rows: Iterable) -> None:
        chunk: list[str] = []
        for row in rows:
            chunk.append(row["body"])
            if len(chunk) >= minutes_per_request:
                _send(send, url, _merge(chunk))
                chunk = []
        if chunk:
            _send(send, url, _merge(chunk))

    bodies.select("body").foreachPartition(deliver)


def _send(send, url: str, body: str) -> None:
    status = send(url, body)
    if not 200 <= int(status) < 300:
        raise RuntimeError(f"metric endpoint answered {status}")
