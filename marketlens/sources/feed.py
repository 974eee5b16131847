"""The landed event feed: files of JSON lines, one event object per line.

Lines are parsed with ``from_json`` against an all-text schema, so a field of an unexpected
JSON type never spoils its record; values are then cast with ``try_cast``. A line is
quarantined when it is not blank and is not one JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import csvfiles

CORRUPT = "_corrupt_record"
# Top-level fields read from each event object (all as raw text first).
FEED_FIELDS = ("event_uid", "eventtime", "visitor", "event_name", "page_url", "value", "consent", "device")
_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS] + [T.StructField(CORRUPT, T.StringType())])

PARSED_COLUMNS = [
    "object_key",
    "line_no",
    "event_uid",
    "eventtime",
    "visitor",
    "event_name",
    "page_url",
    "value",
    "consent",
    "device_os",
    "app_version",
]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``is_blank``, ``is_bad`` and the parsed struct ``_ev`` to raw feed lines
    (object_key, last_modified_utc, line_no, line)."""
    parsed = F.from_json("line", _TEXT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})
    blank = F.col("line").rlike(r"^\s*$")
    out = lines.withColumn("is_blank", blank).withColumn("_ev", F.when(~blank, parsed))
    # The parser stops after the first object; as the only element of a list, nothing may follow it.
    alone = F.col("line").rlike(r"(?s)^\s*\{.*\}\s*$") & F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))).eqNullSafe(1)
    bad = ~F.col("is_blank") & (F.col("_ev").isNull() | F.col(f"_ev.{CORRUPT}").isNotNull() | ~alone)
    return out.withColumn("is_bad", bad)


def _integer_text(text) -> F.Column:
    """A JSON integer or a text of digits as bigint; anything else NULL."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def parsed_events(classified: DataFrame) -> DataFrame:
    """Typed event records of the lines that are neither blank nor bad."""
    ev = classified.where(~F.col("is_blank") & ~F.col("is_bad"))
    return ev.select(
        "object_key",
        "line_no",
        F.col("_ev.event_uid").alias("event_uid"),
        _integer_text(F.col("_ev.eventtime")).alias("eventtime"),
        F.col("_ev.visitor").alias("visitor"),
        F.col("_ev.event_name").alias("event_name"),
        F.col("_ev.page_url").alias("page_url"),
        F.col("_ev.value").try_cast("double").alias("value"),
        F.col("_ev.consent").try_cast("boolean").alias("consent"),
        F.get_json_object("_ev.device", "$.os").alias("device_os"),
        F.get_json_object("_ev.device", "$.app_version").alias("app_version"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with their file key and line number."""
    return classified.where(F.col("is_bad")).select("object_key", "line_no", "line")


def read_event_feed(lines: DataFrame) -> DataFrame:
    """Typed event records of raw feed lines (bad lines dropped; see ``quarantined``)."""
    return parsed_events(classify_lines(lines))


def feed_files(lines: DataFrame) -> DataFrame:
    """Distinct (object_key, last_modified_utc) of the landed lines."""
    return lines.select("object_key", "last_modified_utc").distinct()


def stage_csv(events: DataFrame, stage_dir: str, name_col: str = "staged_name") -> None:
    """Write events as headed CSV, one dataset per feed file under its staged name.

    Each feed file's rows go to one task (a landed file is bounded by its producer's batch),
    so every staged name holds one CSV part. Columns that are NULL in every row of a file are
    still written (as NULL), which loads back the same as an absent column.
    """
    (
        csvfiles.escape_text(events)
        .repartition(name_col)
        .write.mode("errorifexists")
        .partitionBy(name_col)
        .options(**csvfiles.options())
        .csv(stage_dir)
    )


def load_csv(spark, stage_dir: str, target_schema: T.StructType) -> DataFrame:
    """Read staged CSVs by header name into ``target_schema``; absent columns become NULL."""
    raw = (
        spark.read.options(**csvfiles.options())
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(stage_dir)
    )
    return csvfiles.typed(raw, target_schema)


def list_feed_files(spark, landing_dir: str, after: str | None = None, prefix: str | None = None) -> DataFrame:
    """Files under ``landing_dir`` (recursively) as (object_key, last_modified_utc), keeping
    keys that sort after ``after``. The ``binaryFile`` source is asked only for path and
    modification time, so no file content is read. ``object_key`` is the path relative to
    ``prefix`` (default: the landing folder's parent, so keys start with its name)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", F.col("modificationTime").alias("last_modified_utc"))
    )
    base = (prefix if prefix is not None else landing_dir.rstrip("/").rsplit("/", 1)[0]).rstrip("/") + "/"
    keyed = files.select(F.substring_index("path", base, -1).alias("object_key"), "last_modified_utc")
    return keyed if after is None else keyed.where(F.col("object_key") > F.lit(after))


def read_feed_files(spark, paths: list[str], landing_dir: str, prefix: str | None = None) -> DataFrame:
    """Raw lines of landed feed files (gzip or plain JSON lines) as
    (object_key, last_modified_utc, line_no, line).

    Lines are numbered within their file: a gzip file is never split, and within a file the
    text source yields lines in order, so the row position inside the file's task gives the
    line number. Blank lines are kept (the parser classifies them).
    """
    base = (prefix if prefix is not None else landing_dir.rstrip("/").rsplit("/", 1)[0]).rstrip("/") + "/"
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.substring_index(F.col("_metadata.file_path"), base, -1).alias("object_key"),
        F.col("_metadata.file_modification_time").alias("last_modified_utc"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = F.row_number().over(Window.partitionBy("object_key").orderBy("_pos"))
    return raw.select("object_key", "last_modified_utc", numbered.cast("int").alias("line_no"), "line")
