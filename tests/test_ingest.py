"""Decoding and dump-file scanning against brute force and round trips."""

import csv
import json
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from clickguard.functions.payload import decode_payload
from clickguard.plans import ingest
from clickguard.sources.dumps import read_dump_lines, scan_csv_lines, scan_json_lines
from clickguard.sources.records import decode_records, reject_counts, valid_events

FIELDS = ["eventType", "uid", "timestamp", "ip", "impressionId"]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_json_lines_one_event_two_rejects(spark):
    # Made-up dump lines: a valid record, a broken line and a record without ip.
    ok = json.dumps({"eventType": "click", "uid": "u1", "timestamp": 5, "ip": "192.0.2.1", "impressionId": "i1"})
    no_ip = json.dumps({"eventType": "click", "uid": "u1", "timestamp": 5, "impressionId": "i1"})
    wrapped = json.dumps({"value": json.loads(ok)})
    df = lines_df(spark, [("json/a.jsonl", 1, ok), ("json/a.jsonl", 2, "{bad"), ("json/a.jsonl", 3, no_ip),
                          ("json/a.jsonl", 4, "   "), ("wrapped/b.jsonl", 1, wrapped)])
    got = {(r["file_name"], r["line_no"]): (r["status"], r["ip"]) for r in scan_json_lines(df).collect()}
    assert got == {("json/a.jsonl", 1): ("ok", "192.0.2.1"), ("json/a.jsonl", 2): ("reject", None),
                   ("json/a.jsonl", 3): ("reject", None), ("wrapped/b.jsonl", 1): ("ok", "192.0.2.1")}


def test_payload_types(spark):
    # Made-up payloads covering each rejection reason.
    texts = ['{"eventType":"c","uid":"u","timestamp":1,"ip":null,"impressionId":"i","ua":"x"}',
             '{"eventType":"c","uid":"u","timestamp":"1","ip":null,"impressionId":"i"}',
             '{"eventType":"c","uid":"u","timestamp":1.5,"ip":null,"impressionId":"i"}',
             '{"eventType":"c","uid":7,"timestamp":1,"ip":null,"impressionId":"i"}',
             '{"eventType":"c","uid":"u","timestamp":1,"ip":null}',
             '[1]', 'not json: {}', None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(decode_payload("s")["ok"]).collect()]
    assert got == [True, False, False, False, False, False, False, False]


def test_payloads_are_parsed_once_by_compiled_code(spark, sf001, capsys):
    """Spark interprets lambda functions row by row, which takes longer than the parser itself."""
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    valid_events(decode_records(records)).where("timestamp IS NOT NULL").explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1 and "lambda" not in plan


def _python_csv(lines):
    """Reference CSV reading with the standard library, header per file."""
    out = {}
    headers = {}
    for name, no, line in sorted(lines):
        if no == 1:
            headers[name] = line.split(",")
            continue
        if line == "":
            continue
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            fields = None
        header = headers[name]
        ok = fields is not None and len(fields) == 5
        if ok:
            rec = dict(zip(header, [f if f != "" else None for f in fields]))
            ts = rec["timestamp"]
            ok = ts is None or (ts.lstrip("-").isdigit())
        out[(name, no)] = ("ok", *[(int(rec[f]) if f == "timestamp" and rec[f] is not None else rec[f])
                                   for f in FIELDS]) if ok else ("reject", None, None, None, None, None)
    return out


def test_csv_matches_standard_library(spark, sf001):
    con = duckdb.connect()
    raw = con.execute(f"SELECT DISTINCT file_name, line_no, line FROM '{sf001}/dump_lines.parquet' "
                      "WHERE file_name LIKE '%.csv'").fetchall()
    # Made-up extra rows: quoted commas, doubled quotes, a short row and a quoted timestamp.
    raw += [("csv/x.csv", 1, "uid,ip,timestamp,eventType,impressionId"),
            ("csv/x.csv", 2, 'u1,"10.0.0.1, x",12,click,"i ""q"""'),
            ("csv/x.csv", 3, "u1,10.0.0.1,12,click"),
            ("csv/x.csv", 4, 'u1,10.0.0.1,"12",click,i'),
            ("csv/x.csv", 5, "u1,,,click, i ")]
    got = {(r["file_name"], r["line_no"]): (r["status"], *[r[f] for f in FIELDS])
           for r in scan_csv_lines(lines_df(spark, raw)).collect()}
    expected = _python_csv(raw)
    # A quoted integer is a string field in CSV; both readers see "12" and accept it.
    assert got == expected


def test_dump_files_round_trip(spark):
    root = tempfile.mkdtemp(prefix="dumps-")
    files = {"json/a.jsonl": ["{}", "", "x y "], "csv/b.csv": ["h1,h2", "1,2"], "empty.txt": []}
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    got = sorted(tuple(r) for r in read_dump_lines(spark, root).collect())
    expected = sorted((n, i + 1, line) for n, ls in files.items() for i, line in enumerate(ls))
    assert got == expected


def test_reject_counts_add_up(spark, sf001):
    from clickguard.sources.tables import read_table
    recs = read_table(spark, sf001, "topic_records")
    counts = reject_counts(recs).collect()
    assert sum(r["records"] for r in counts) == recs.count()
    decoded = decode_records(recs)
    assert sum(r["valid"] for r in counts) == decoded.where(F.col("status") == "ok").count()


def test_decode_writes_two_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="decoded-")
    total = ingest.decode_topic_records(spark, sf001, out).count()
    events = spark.read.parquet(f"{out}/status=ok")
    rejects = spark.read.parquet(f"{out}/status=reject")
    assert rejects.where("eventType IS NOT NULL OR timestamp IS NOT NULL").count() == 0
    assert events.count() + rejects.count() == total
