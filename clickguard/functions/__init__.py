"""Column expressions shared by the operators. All are JVM-side built-ins."""

from clickguard.functions.events import (
    WIRE_FIELDS,
    alert_id_from_ip,
    alert_line,
    calendar_minute_start,
    event_time,
    is_type,
    minute_of_hour,
    utc_day,
)
from clickguard.functions.payload import PAYLOAD_FIELDS, decode_payload

__all__ = [
    "WIRE_FIELDS", "PAYLOAD_FIELDS", "alert_id_from_ip", "alert_line", "calendar_minute_start",
    "decode_payload", "event_time", "is_type", "minute_of_hour", "utc_day",
]
