"""Dump files written for offline analysis: JSON lines (flat or wrapped under
``value``) and CSV with a header whose column order differs per file.

The scanners take a DataFrame of lines (``file_name``, ``line_no``, ``line``),
which ``read_dump_lines`` builds from the files themselves. Every non-empty line gives one row with ``status`` 'ok' or
'reject', so bad lines are quarantined with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.functions.events import WIRE_FIELDS
from clickguard.functions.payload import parse_payload, typed_payload

# A row's fields by position, and the whole row if it has more or fewer.
_CSV_ROW = ", ".join(f"_{i} string" for i in range(len(WIRE_FIELDS))) + ", _bad string"


def read_dump_text(spark: SparkSession, root: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Unnumbered lines of every file under ``root``, with the file and the part of it that they come from.

    Spark reads a large file in parts, each by its own task. As a stream, files are picked
    up as they appear and each is read once.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root_tail = root.rstrip("/") + "/"
    if root_tail.startswith("file:"):
        root_tail = "/" + root_tail[len("file:"):].lstrip("/")
    path = F.col("_metadata.file_path")
    rel = F.substring(path, F.locate(root_tail, path) + len(root_tail), F.length(path))
    return reader.load(root).select(rel.alias("file_name"), F.col("_metadata.file_block_start").alias("_part"),
                                    F.regexp_replace("value", "\r$", "").alias("line"))


def number_lines(text: DataFrame) -> DataFrame:
    """``file_name``, the 1-based ``line_no`` within the file, and ``line``.

    Lines are numbered within their part of the file; the lines of the parts before it,
    counted in a table with one row for each part, are added.
    """
    before = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = text.groupBy("file_name", "_part").agg(F.count(F.lit(1)).alias("_lines")).select(
        "file_name", "_part", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file_name", "_part").orderBy("_order")
    numbered = text.withColumn("_order", F.monotonically_increasing_id()).withColumn("_no", F.row_number().over(within))
    return numbered.join(parts, ["file_name", "_part"]).select("file_name", (F.col("_before") + F.col("_no")).alias("line_no"), "line")


def read_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of every file under ``root``.

    Line ends (\\n or \\r\\n) are removed and nothing else is changed.
    """
    return number_lines(read_dump_text(spark, root))


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit("ok")).otherwise(F.lit("reject"))


def scan_json_lines(lines: DataFrame) -> DataFrame:
    """Typed events from JSON-lines dumps; flat or wrapped is decided per line."""
    rows = lines.where(F.col("file_name").endswith(".jsonl") & (F.trim(F.col("line")) != ""))
    parsed = rows.withColumn("_v", F.explode(F.array(parse_payload(F.col("line")))))
    decoded = parsed.withColumn("_p", typed_payload(F.col("_v"), unwrap_value=True))
    return decoded.select("file_name", "line_no", _status(F.col("_p.ok")).alias("status"),
                          *[F.col(f"_p.{f}").alias(f) for f in WIRE_FIELDS])


def scan_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed events from CSV dumps, columns matched by each file's header.

    Line 1 of a file is its header. A row is 'ok' when it splits into exactly
    five fields (quoted fields may hold commas and doubled quotes, unquoted
    ones stay as they are) and timestamp is empty or an integer. The
    per-file headers are a table with one row per file, joined on file name.
    """
    csv = lines.where(F.col("file_name").endswith(".csv"))
    headers = csv.where(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("line"), ",", -1).alias("_header"))
    row = F.from_csv("line", _CSV_ROW, {
        "quote": '"', "escape": '"', "columnNameOfCorruptRecord": "_bad", "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"})
    rows = (csv.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .join(headers, "file_name", "left").withColumn("_row", row)
            .withColumn("_tokens", F.array(*[F.col(f"_row._{i}") for i in range(len(WIRE_FIELDS))])))
    header_ok = F.coalesce(F.size("_header") == len(WIRE_FIELDS), F.lit(False))
    for f in WIRE_FIELDS:
        header_ok = header_ok & F.coalesce(F.array_contains("_header", f), F.lit(False))
    fields = rows.select(
        "file_name", "line_no", (header_ok & F.col("_row._bad").isNull()).alias("_shape_ok"),
        *[F.try_element_at(F.col("_tokens"), F.array_position(F.col("_header"), f).cast("int")).alias(f"_{f}")
          for f in WIRE_FIELDS])
    ts_text = F.col("_timestamp")
    ts_ok = ts_text.isNull() | (ts_text.rlike(r"\A-?[0-9]+\z") & ts_text.try_cast("bigint").isNotNull())
    ok = F.col("_shape_ok") & ts_ok
    typed = [F.when(ok, ts_text.try_cast("bigint") if f == "timestamp" else F.col(f"_{f}")).alias(f)
             for f in WIRE_FIELDS]
    return fields.select("file_name", "line_no", _status(ok).alias("status"), *typed)
