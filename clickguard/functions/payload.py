"""Decoding of JSON event payloads with a fixed schema.

A payload is valid when it is one JSON object holding all five wire fields,
``timestamp`` a JSON integer or null and the others JSON strings or null.
Extra fields, key order and spacing do not matter. The check runs on Spark's
VARIANT parser, which tells a missing field from a JSON null and a number
from a string, so it stays inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickguard.functions.events import WIRE_FIELDS

# Field name -> the variant type a valid value may carry besides null.
PAYLOAD_FIELDS = {
    "eventType": "STRING",
    "uid": "STRING",
    "timestamp": "BIGINT",
    "ip": "STRING",
    "impressionId": "STRING",
}
_SQL_TYPE = {"STRING": "string", "BIGINT": "bigint"}
_FIELDS = ", ".join(f"{name}: variant" for name in WIRE_FIELDS)
_VALUES = f"array<struct<{_FIELDS}, value: struct<{_FIELDS}>, `#end`: variant>>"


def parse_payload(text: Column) -> Column:
    """JSON text as an array for ``typed_payload``: its value, with each field as a variant, and an end mark."""
    # The parser stops at the end of the first value. As the first element of an array that ends in
    # a mark, the text must be one whole value for the mark to come second and last.
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',{"#end":0}]'))), "$", _VALUES)


def typed_payload(parsed: Column, unwrap_value: bool = False) -> Column:
    """``struct<ok boolean, eventType, uid, timestamp, ip, impressionId>`` of a parsed payload.

    It names ``parsed`` many times, and Spark repeats an expression wherever its name stands:
    pass a column that is already computed.
    """
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))["#end"].isNotNull()
    first = F.get(parsed, F.lit(0))
    inner = first["value"]
    values = {name: F.when(inner.isNotNull(), inner[name]).otherwise(first[name]) if unwrap_value else first[name] for name in WIRE_FIELDS}
    kinds = [F.schema_of_variant(values[name]).isin("VOID", kind) for name, kind in PAYLOAD_FIELDS.items()]
    ok = F.coalesce(reduce(and_, kinds, whole), F.lit(False))
    return F.struct(ok.alias("ok"), *[
        F.when(ok, F.try_variant_get(values[name], "$", _SQL_TYPE[PAYLOAD_FIELDS[name]])).alias(name) for name in WIRE_FIELDS])


def decode_payload(text: str | Column, unwrap_value: bool = False) -> Column:
    """Parse JSON text into ``struct<ok boolean, eventType, uid, timestamp, ip, impressionId>``.

    With ``unwrap_value`` an object whose field ``value`` is itself an object
    is read from that inner object (the enveloped dump format). For invalid
    text ``ok`` is false and every field is null. For many rows, ``typed_payload``
    on a column of ``parse_payload`` is faster.
    """
    parsed = parse_payload(F.col(text) if isinstance(text, str) else text)
    return F.element_at(F.transform(F.array(parsed), lambda value: typed_payload(value, unwrap_value)), 1)
