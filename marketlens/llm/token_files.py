"""Token files: all ids of a corpus in document order, with Elias-Fano coded boundaries.

A file is a Parquet dataset, so Spark's own writer commits it on any store. Each row is a block:
the ids of consecutive documents in one array, and the ends of the documents in it as an
Elias-Fano sequence, about two bits and the low bits of the mean length per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents, with_row_key
from marketlens.llm.tokens import read_definition, word_tokenizer
from marketlens.session import fresh_dir, ship_package

BLOCK_TOKENS = 1 << 21
SAMPLE = 64

BLOCK_SCHEMA = (
    "part int, block int, start long, n_tokens long, doc_ids array<long>, ids binary, id_bytes int, "
    "low_bits int, low binary, high binary, samples binary"
)


@dataclass
class EliasFano:
    """A non-decreasing sequence of numbers in near-minimal space.

    The low bits of each number lie side by side. The high parts are a bit string in which the
    i-th one stands at ``high part + i``; the positions of every ``SAMPLE``-th one are kept, so
    that ``select`` reads only the bits between two of them.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = np.asarray(numbers, np.int64)
        n = len(numbers)
        low_bits = max(int(numbers[-1]) // n, 1).bit_length() - 1 if n else 0
        ones = (numbers >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low = (numbers[:, None] >> np.arange(low_bits)) & 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(low_bits, pack(low), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th number."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left = i % SAMPLE
        while True:
            byte = self.high[at // 8] >> (at % 8)
            if byte.bit_count() > left:
                break
            left -= byte.bit_count()
            at = at // 8 * 8 + 8
        while left or not byte & 1:
            left -= byte & 1
            byte, at = byte >> 1, at + 1
        first, size = i * self.low_bits, self.low_bits
        low = int.from_bytes(self.low[first // 8 : (first + size + 7) // 8], "little") >> (first % 8) & ((1 << size) - 1)
        return (at - i) << size | low

    def all(self, n: int) -> np.ndarray:
        """The first ``n`` numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: n * self.low_bits]
        low = (bits.reshape(n, self.low_bits).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return (ones - np.arange(n)) << self.low_bits | low


def _blocks(batches: Iterable[pd.DataFrame], definition: str, end: int) -> Iterator[pd.DataFrame]:
    tokenizer, part = word_tokenizer(definition), TaskContext.get().partitionId()
    block, start, docs, ids, size = 0, 0, [], [], 0

    def row() -> pd.DataFrame:
        joined, ends = np.concatenate(ids), np.cumsum([len(x) for x in ids])
        width = 2 if joined.max() < 1 << 16 else 4
        coded = EliasFano.of(ends)
        values = (part, block, start, size, docs, joined.astype(f"<u{width}").tobytes(), width, coded.low_bits, coded.low, coded.high, coded.samples)
        return pd.DataFrame([values], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    for batch in batches:
        for first in range(0, len(batch), 256):
            few = batch.iloc[first : first + 256]
            for key, own in zip(few["id"], tokenizer.encode(few["text"], end)):
                docs.append(None if pd.isna(key) else int(key))
                ids.append(own)
                size += len(own)
            if size >= BLOCK_TOKENS:
                yield row()
                block, start, docs, ids, size = block + 1, start + size, [], [], 0
    if size:
        yield row()


def write_token_files(docs: DataFrame, path: str, definition: str, end: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, close each with ``end`` and write them to ``path`` in order of id.

    A NULL text counts as empty. Rows that repeat an id are all written, NULL ids first.
    """
    ship_package(docs.sparkSession)
    docs, row = with_row_key(docs, id_col)
    rows = docs.select(F.col(row).alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("row").sortWithinPartitions("row")
    ordered.mapInPandas(lambda x: _blocks(x, definition, end), BLOCK_SCHEMA).write.parquet(path)


def _documents(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for x in batch.itertuples():
            ends = EliasFano(x.low_bits, x.low, x.high, x.samples).all(len(x.doc_ids))
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(x.ids, f"<u{x.id_bytes}")
            own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]
            yield pd.DataFrame({"doc_id": pd.array(x.doc_ids, "Int64"), "start": x.start + x.before + starts, "ids": own})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the files at ``path``: ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per writing task: blocks know their start within the task's part.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").mapInPandas(_documents, "doc_id long, start long, ids binary")


def index_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and report where each document lies in them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), path, read_definition(tokenizer))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
