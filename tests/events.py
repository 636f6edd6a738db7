"""Small event tables built by the tests. All ids and addresses are made up for the tests."""

from __future__ import annotations

from clickguard.sources.tables import AD_EVENTS_SCHEMA

FIELDS = [f.name for f in AD_EVENTS_SCHEMA.fields]


def events(spark, rows):
    """rows: dicts with any of the ad_events fields; seq defaults to position."""
    full = []
    for i, r in enumerate(rows):
        rec = {"seq": i, "topic": None, "received_at": None, "eventType": None, "uid": None,
               "timestamp": None, "ip": None, "impressionId": None}
        rec.update(r)
        if rec["topic"] is None and rec["eventType"] is not None:
            rec["topic"] = "clicks" if rec["eventType"].strip().lower() == "click" else "displays"
        full.append(tuple(rec[f] for f in FIELDS))
    return spark.createDataFrame(full, AD_EVENTS_SCHEMA)
