"""Lossless CSV conventions shared by feed staging and snapshot export.

NULL is written as ``\\N`` and a backslash inside text as ``\\\\`` (the COPY text convention),
so NULL, empty text and the literal text ``\\N`` all come back as they went out. Quotes,
delimiters and line breaks are handled by CSV quoting, white space is never trimmed, and
instants keep microseconds and their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def options(sep: str = ",") -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_TEXT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }


def _map_text(df: DataFrame, old: str, new: str) -> DataFrame:
    cols = [
        F.replace(F.col(f.name), F.lit(old), F.lit(new)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def escape_text(df: DataFrame) -> DataFrame:
    """Double every backslash in text columns before writing."""
    return _map_text(df, "\\", "\\\\")


def unescape_text(df: DataFrame) -> DataFrame:
    """Undo ``escape_text`` after reading."""
    return _map_text(df, "\\\\", "\\")


def typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns read by header name as those of ``schema``; absent ones become NULL."""
    raw, columns = unescape_text(raw), []
    for field in schema.fields:
        column = F.col(field.name) if field.name in raw.columns else F.lit(None)
        if isinstance(field.dataType, T.TimestampType):
            column = F.to_timestamp(column.cast("string"), TIMESTAMP_FORMAT)
        columns.append(column.cast(field.dataType).alias(field.name))
    return raw.select(*columns)
