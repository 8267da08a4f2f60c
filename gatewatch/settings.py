"""Defaults shared by the operators, and the shared folder used for checkpoints and stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Literal field delimiter of the access-log line format (three characters, not byte 0x01).
DELIMITER = "^^A"

# Field positions read from a log line: client ip, request time, request line, status, device id,
# latency. Lines with fewer than MIN_FIELDS fields are rejected as short.
POSITIONS = {"ip": 0, "time": 1, "request": 2, "status": 4, "device": 7, "latency": 12}
MIN_FIELDS = 13

# Methods kept by the request filter.
METHODS = ("GET", "POST")

# Status codes with their own column in the per-minute request table.
ERROR_CODES = (400, 404, 405, 408, 499, 502, 503)
ERROR_FLOOR = 400

# Latency percentile levels of the latency table, with their column and metric names.
LEVELS = ((0.99, "pen99th"), (0.95, "pen95th"), (0.75, "pen75th"), (0.50, "pen50th"))

ABNORMAL_THRESHOLD = 50

# Local zone of the day boundaries and time labels, as a fixed UTC offset in seconds (UTC+08:00).
ZONE_OFFSET_SECONDS = 8 * 3600

# Home country of the IP range file: its rows carry a province and count as domestic.
HOME_COUNTRY = "中国"

# Precision of the distinct-device sketches (HLL++ with 2^14 registers, about 0.8% standard error).
SKETCH_LG_K = 14

# Metric point constants of the monitoring endpoint.
METRIC_ENDPOINT = "ngxmaster"
METRIC_STEP = 60
METRIC_COUNTER_TYPE = "GAUGE"
METRIC_TAGS = "_Minute"


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and stored tables: the cluster's ``spark.checkpoint.dir``.

    On a cluster the folder must be set and shared by all executors. Only a local session with
    no setting gets a fresh folder of its own, which is then recorded in the session.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="gatewatch-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where several reports read the same narrow projection: they then scan the checkpoint
    instead of re-reading and re-parsing the raw input, and a lost executor costs a re-read of
    the checkpoint rather than a recomputation from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as Parquet below the shared folder and read it back.

    Used where several reports read the same rows: each scans only the columns it needs.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
