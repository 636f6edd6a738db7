"""Scalar expressions over the five wire fields of an ad event.

None of them depends on the session time zone: calendar fields are computed
from epoch seconds arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire record, in the order the ad server sends it.
WIRE_FIELDS = ("eventType", "uid", "timestamp", "ip", "impressionId")

SECONDS_PER_DAY = 86400


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_type(value: str, col: str | Column = "eventType") -> Column:
    """True when the column equals ``value`` exactly; null counts as false.

    Null-safe equality never yields null and is pushed into Parquet scans.
    """
    return _c(col).eqNullSafe(F.lit(value))


def _is_date(seconds: str | Column) -> Column:
    """Whether epoch seconds fall in the years 1 to 9999; a sender's milliseconds do not."""
    return _c(seconds).between(-62135596800, 253402300799)


def event_time(seconds: str | Column = "timestamp") -> Column:
    """Epoch seconds as a TIMESTAMP instant; null beyond the years 1 to 9999."""
    return F.when(_is_date(seconds), F.timestamp_seconds(_c(seconds)))


def minute_of_hour(seconds: str | Column = "timestamp") -> Column:
    """Minute of the hour (0-59, UTC) of epoch seconds."""
    return F.pmod(F.floor(_c(seconds) / 60), F.lit(60)).cast("int")


def calendar_minute_start(seconds: str | Column = "timestamp") -> Column:
    """Start of the calendar minute, in epoch seconds."""
    s = _c(seconds)
    return s - F.pmod(s, F.lit(60))


def utc_day(seconds: str | Column = "timestamp") -> Column:
    """UTC calendar date of epoch seconds as 'YYYY-MM-DD'; null beyond the years 1 to 9999."""
    day = F.floor(_c(seconds) / SECONDS_PER_DAY).try_cast("int")
    return F.when(_is_date(seconds), F.date_from_unix_date(day).cast("string"))


def alert_id_from_ip(ip: str | Column = "ip") -> Column:
    """Numeric alert id: the address with every '.' removed, read as a decimal long.

    Null when the address is null, nothing remains, anything other than the
    digits 0-9 remains, or the number leaves the 64-bit range. Ids collide
    ('1.11.1.1' and '11.1.1.1' both give 11111), so never join on them.
    """
    digits = F.translate(_c(ip), ".", "")
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))


def alert_line(fields=WIRE_FIELDS) -> Column:
    """The alert text: 'Alert : ' and the event as compact JSON, nulls written as null."""
    payload = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return F.concat(F.lit("Alert : "), payload)
