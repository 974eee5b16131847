"""Scalar column expressions: UTM parsing, surrogate keys, month and hour arithmetic,
time-zone conversion, flag normalisation and data-test name parsing.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so that it stays in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import PACIFIC, UTC

# The five campaign parameters of a landing URL, in the order the touch tables list them.
UTM_FIELDS = ("source", "campaign", "medium", "content", "term")

# Text standing in for NULL inside a surrogate key, so NULL and '' hash differently.
NULL_MARKER = "␀null␀"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def looks_like_utm(query_string) -> Column:
    """True when the query string holds 'utm' followed by at least one more character.

    This is the SQL pattern ``%utm_%``: the underscore is a single-character wildcard, so
    ``ref=xutmost`` qualifies and ``UTM_SOURCE=`` (upper case) does not. NULL gives NULL.
    """
    return _col(query_string).like("%utm_%")


def query_param(query_string, name: str) -> Column:
    """Text after the first occurrence of ``name=`` up to the next '&' or the end.

    NULL when the string is NULL, lacks ``name=`` or the text is empty. Case-sensitive and not
    URL-decoded; the first occurrence may sit inside a longer name (``x_utm_source=``).
    """
    qs = _col(query_string)
    token = f"{name}="
    pos = F.instr(qs, token)
    rest = F.substr(qs, pos + F.lit(len(token)))
    value = F.substring_index(rest, "&", 1)
    return F.when(pos > 0, F.nullif(value, F.lit("")))


def utm_fields(query_string) -> list[Column]:
    """``utm_source``, ``utm_campaign``, ``utm_medium``, ``utm_content``, ``utm_term``."""
    return [query_param(query_string, f"utm_{f}").alias(f"utm_{f}") for f in UTM_FIELDS]


def surrogate_key(*cols) -> Column:
    """MD5 hex over the columns cast to text, NULL replaced by a fixed marker, joined by '-'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def month_start(ts) -> Column:
    """First day of the month of a date, timestamp or wall-clock timestamp (session zone UTC)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_index(ts) -> Column:
    """Whole hours since the epoch of an instant; the difference of two values counts the hour
    boundaries crossed (10:59 to 10:01 the next day is 24)."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)).cast("long")


def epoch_ms_to_utc(ms) -> Column:
    """Epoch milliseconds to an instant; NULL stays NULL."""
    return F.timestamp_millis(_col(ms))


def parse_utc_text(text) -> Column:
    """ISO-8601 text to an instant; missing or unparseable text gives NULL."""
    return _col(text).try_cast("timestamp")


def to_pacific(ts) -> Column:
    """An instant as US Pacific wall-clock time (``timestamp_ntz``); NULL stays NULL."""
    utc_wall = _col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(UTC), F.lit(PACIFIC), utc_wall)


def pattern_key(x, tx, n) -> Column:
    """The ``x_tx_n`` label of a purchase pattern."""
    return F.concat_ws("_", _col(x).cast("string"), _col(tx).cast("string"), _col(n).cast("string"))


def normalize_flags(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Whole-cell 't' and 'f' become 'true' and 'false' in string columns (all by default)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not cols:
        return df
    return df.replace({"t": "true", "f": "false"}, subset=cols)


# Generated data-test name prefixes and the test type each one stands for.
TEST_TYPES = (
    ("unique_", "Unique"),
    ("not_null_", "Not Null"),
    ("accepted_values_", "Accepted Values"),
    ("relationships_", "Relationships"),
)


def test_type(name) -> Column:
    """Test type from the name's prefix; any other name is 'Custom'."""
    name = _col(name)
    out = F.lit("Custom")
    for prefix, label in reversed(TEST_TYPES):
        out = F.when(name.startswith(prefix), F.lit(label)).otherwise(out)
    return out


def _regex_literal(text: Column) -> Column:
    """Quote text so that a Java regular expression matches it literally."""
    return F.concat(F.lit("\\Q"), F.replace(text, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def tested_table(name, column_name) -> Column:
    """Table a generated data test checks.

    Custom tests keep their name. Otherwise every occurrence of the prefix is removed, then
    ``_<column>`` (taken literally) where it is followed by ``__`` or ends the text is removed
    together with everything after it. A NULL column removes nothing more.
    """
    name, column = _col(name), _col(column_name)
    stripped = F.lit(None).cast("string")
    for prefix, _ in reversed(TEST_TYPES):
        stripped = F.when(name.startswith(prefix), F.replace(name, F.lit(prefix), F.lit(""))).otherwise(stripped)
    pattern = F.concat(F.lit("_"), _regex_literal(column), F.lit("(__|$)(?s:.*)"))
    cut = F.when(column.isNull(), stripped).otherwise(F.regexp_replace(stripped, pattern, F.lit("")))
    return F.when(stripped.isNull(), name).otherwise(cut)
