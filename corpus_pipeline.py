"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is written to the shared
folder and read back as the next stage's documents. All stages but the last return documents.
Documents without an id pass the duplicate stages as documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, free_name, join_few, stage, with_row_key
from marketlens.llm.exact_dedup import exact_duplicates
from marketlens.llm.near_dedup import near_duplicates
from marketlens.llm.packing import pack_documents
from marketlens.llm.pii import personal_data, redact
from marketlens.llm.tokens import read_definition
from marketlens.llm.toxicity import score_toxicity, training_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, training_labels(spark, tables_dir), score_col=score).where(F.col(score) < 0.5).drop(score)


def _keep(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``find`` does not keep."""
    keyed, row = with_row_key(docs, "doc_id")
    name = free_name(keyed, "dropped")
    dropped = stage(find(keyed, row).where("NOT kept").select(row, F.lit(True).alias(name)), "dropped")
    return join_few(keyed, dropped, row, "left").where(F.col(name).isNull()).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _keep(docs, lambda keyed, row: exact_duplicates(keyed, id_col=row))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more."""
    return _keep(docs, lambda keyed, row: near_duplicates(keyed, id_col=row))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    keyed, row = with_row_key(docs, "doc_id")
    name = free_name(keyed, "spans")
    spans = personal_data(keyed, id_col=row).where(F.size("spans") > 0).select(row, F.col("spans").alias(name))
    found = join_few(keyed, stage(spans, "spans"), row, "left")
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(name)))
    redacted = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast(docs.schema["n_chars"].dataType))
        redacted = redacted.withColumn("n_chars", changed)
    return redacted.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_documents(docs, read_definition())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("redact personal data", redact_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, tables_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
