"""Packing documents into training sequences of several lengths, without padding.

Each task packs its own documents as they are encoded, so no ids are shuffled. A document fills
whole windows of the longest context first. What remains of it is routed to the shortest tier
that holds it; tiers are packed from the longest down, and the gap behind a document is filled
with the longest pieces of shorter tiers that fit, the last one cut to size.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents
from marketlens.llm.tokens import read_definition, word_tokenizer
from marketlens.session import ship_package, small_batches

LONGEST = 4096
SHORTEST = 512
STEP_TOKENS = 1 << 16
POOL_TOKENS = 1 << 20

# A piece is (length, document, start): ``length`` ids of the document from ``start``.
Piece = tuple[int, int, int]


def pack_windows(pieces: Iterable[Piece], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exact tier lengths, and the pieces left for the next call.

    With ``last`` nothing is left: the ids that fill no tier go into windows of smaller powers
    of two.
    """
    windows, rest = [], []
    for length, doc, start in pieces:
        while length >= LONGEST:
            windows.append([(LONGEST, doc, start)])
            length, start = length - LONGEST, start + LONGEST
        if length:
            rest.append((length, doc, start))
    rest.sort()
    while rest:
        window = [rest.pop()]
        gap = max(SHORTEST, 1 << (window[0][0] - 1).bit_length()) - window[0][0]
        while gap and rest:
            fits = bisect_right(rest, (gap + 1,)) - 1
            piece = rest.pop(max(fits, 0))
            if piece[0] > gap:
                length, doc, start = piece
                insort(rest, (length - gap, doc, start + gap))
                piece = (gap, doc, start)
            window.append(piece)
            gap -= piece[0]
        if not gap:
            windows.append(window)
        elif last:
            windows += _powers_of_two(window)
        else:
            return windows, window
    return windows, []


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces cut into windows whose lengths are the powers of two in their total."""
    total, windows = sum(p[0] for p in pieces), []
    queue = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, window = total & (1 << bit), []
        while room:
            length, doc, start = queue.pop()
            if length > room:
                queue.append((length - room, doc, start + room))
                length = room
            window.append((length, doc, start))
            room -= length
        if window:
            windows.append(window)
    return windows


def _packed(batches: Iterable[pd.DataFrame], definition: str, end: int) -> Iterator[pd.DataFrame]:
    tokenizer, task = word_tokenizer(definition), TaskContext.get().partitionId() << 40
    ids: dict[int, tuple[object, np.ndarray]] = {}
    waiting: list[Piece] = []
    sequences, tokens, seen = 0, {}, 0

    def rows(windows: list[list[Piece]]) -> pd.DataFrame:
        nonlocal sequences
        out = []
        for window in windows:
            size, offset = sum(p[0] for p in window), 0
            step = tokens.get(size, 0) // STEP_TOKENS
            tokens[size] = tokens.get(size, 0) + size
            for length, doc, start in window:
                key, own = ids[doc]
                out.append((key, start, length, own[start : start + length].tobytes(), len(own), task + sequences, offset, size, task + step))
                offset += length
            sequences += 1
        columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step"]
        return pd.DataFrame(out, columns=columns).astype({"id": "Int64"})

    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.iloc[first : first + 256]
            for key, own in zip(part["id"], tokenizer.encode(part["text"], end)):
                ids[seen] = (key, own)
                waiting.append((len(own), seen, 0))
                seen += 1
            if sum(p[0] for p in waiting) >= POOL_TOKENS:
                windows, waiting = pack_windows(waiting, last=False)
                yield rows(windows)
                ids = {doc: ids[doc] for _, doc, _ in waiting}
    yield rows(pack_windows(waiting, last=True)[0])


def pack_documents(docs: DataFrame, definition: str, end: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: id, ``start`` and ``length`` in the document's ids, the
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` there,
    ``window`` (the sequence's length) and ``step``.

    ``end`` closes each document, so a NULL or empty text is that one id. Sequences of one step
    have the same length and together ``STEP_TOKENS`` ids, so steps cost the same. Rows that
    repeat an id are documents of their own.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long"
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(lambda x: _packed(x, definition, end), schema).withColumnRenamed("id", id_col)


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in the packed training sequences."""
    packed = pack_documents(documents(spark, tables_dir), read_definition(tokenizer))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
