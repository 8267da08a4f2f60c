"""Event-time parsing and time bucketing, independent of the session time zone.

Buckets are computed from epoch seconds so that minute and hour windows start on whole UTC
minutes and hours and local days follow a fixed UTC offset, whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log time: day/English month/year:hh:mm:ss, a space, then a +hhmm or -hhmm offset.
LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_log_time(text: Column) -> Column:
    """Instant stated by an access-log time, offset applied; null when the text is malformed."""
    return F.when(text.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN)))


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (window [t, t+size))."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def minute_start(ts: Column) -> Column:
    return bucket_start(ts, 60)


def hour_start(ts: Column) -> Column:
    return bucket_start(ts, 3600)


def local_day(ts: Column, offset_seconds: int) -> Column:
    """Calendar date of ``ts`` in the zone ``offset_seconds`` east of UTC."""
    local_micros = F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)
    return F.date_from_unix_date(F.floor(local_micros / F.lit(86_400_000_000)).cast("int"))


def local_label(ts: Column, offset_seconds: int) -> Column:
    """``yyyy/MM/dd HH:mm`` of ``ts`` in the zone ``offset_seconds`` east of UTC."""
    local_seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000)) + F.lit(offset_seconds)
    second_of_day = F.pmod(local_seconds, F.lit(86400))
    day = F.date_from_unix_date(F.floor(local_seconds / F.lit(86400)).cast("int"))
    return F.format_string(
        "%s %02d:%02d",
        F.date_format(day, "yyyy/MM/dd"),
        F.floor(second_of_day / 3600).cast("int"),
        F.floor(F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
