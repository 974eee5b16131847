"""Exact duplicates by most-significant-digit radix partitioning of the texts.

Documents start in one group. Each pass splits every group by the next stretch of text, each
longer than the last, and drops groups of one; a group whose texts have ended is a group of
copies. Texts are compared character by character, so no digest can make two of them equal. Only
what is left of the texts that go on to the next pass is moved.
"""

from __future__ import annotations

import hashlib
import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm.common import documents, join_few, stage, with_row_key
from marketlens.session import ship_package

FIRST_STRETCH = 256
LONGEST_STRETCH = 1 << 20


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, ``keep_id`` (largest id with an equal text), ``group_size``,
    ``kept``, and the ``carry`` columns.

    Texts are equal when identical after lower-casing A-Z. A NULL text counts as empty. Of rows
    that repeat an id and a text, exactly one is kept; a NULL id is smaller than any other.
    """
    docs, row = with_row_key(docs, id_col)
    rows = docs.select(
        F.col(row).alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *[F.col(c).alias(f"carried_{c}") for c in carry]
    )
    texts = rows.select("row", "id", "text", F.lit(0).cast("long").alias("group"))
    width, copies = FIRST_STRETCH, None
    while True:
        digits = texts.select(
            "row",
            "id",
            "group",
            lower_ascii(F.substring("text", 1, width)).alias("digit"),
            (F.char_length("text") <= width).alias("ended"),
        )
        # Counted before the join: a common text reaches the shuffle once per task.
        groups = stage(
            digits.groupBy("group", "digit", "ended")
            .agg(F.count("*").alias("group_size"), F.max("row").alias("keep_row"), F.max_by("id", "row").alias("keep_id"))
            .where("group_size > 1"),
            "radix-groups",
        )
        members = stage(digits.join(groups, ["group", "digit", "ended"]).drop("group", "digit", "id"), "radix-members")
        found = members.where("ended").drop("ended")
        copies = found if copies is None else copies.unionByName(found)
        going_on = members.where("NOT ended").select("row", F.col("keep_row").alias("group"))
        if going_on.isEmpty():
            break
        rest = texts.select("row", "id", F.expr(f"substring(text, {width + 1})").alias("text"))
        texts = stage(join_few(rest, going_on, "row"), "radix-texts")
        width = min(width * 16, LONGEST_STRETCH)
    return rows.drop("text").join(copies, "row", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("keep_row").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_row", "row") == F.col("row")).alias("kept"),
        *[F.col(f"carried_{c}").alias(c) for c in carry],
    )


@F.pandas_udf(StringType())
def folded_sha256(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text in UTF-8 with A-Z in lower case (``bytes.lower`` touches only those)."""
    return texts.map(lambda t: hashlib.sha256((t or "").encode().lower()).hexdigest())


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every document stays, with a digest of its case-folded text."""
    ship_package(spark)
    docs = documents(spark, tables_dir).withColumn("text_sha256", folded_sha256("text"))
    return exact_duplicates(docs, carry=("text_sha256",))
