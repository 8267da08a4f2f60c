"""Access-log metrics on Spark.

Parses gateway access logs (Kafka records or archived files) into typed requests and computes the
per-minute reports a gateway dashboard needs: request and error counts, exact and sketch-based
unique devices, latency percentiles, abnormally busy client addresses and traffic by location.
Every operator is a DataFrame-to-DataFrame function built from Spark column expressions, shared by
batch jobs and Structured Streaming jobs.
"""

__all__ = ["settings"]
