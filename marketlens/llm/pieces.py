"""Encoding and decoding with a merge-type SentencePiece model, exactly as its own library does.

Merging symbols pair by pair is replaced by a search from left to right. The longest piece at each
place is tried first; two neighbours fit if merging their joint text anew gives the same two pieces
again. A place from which no piece leads on is marked as failed, and the search steps back. When
all neighbours fit, the pieces are those that merging the whole text gives.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm.common import documents, kept, read_bytes
from marketlens.session import ship_package

SPACE = "▁"  # stands for a space inside pieces
LETTERS = "A-Za-z\u00c0-\u024f"  # Latin, with accents
WORDS_KEPT = 600_000
PAIRS_KEPT = 500_000


class Pieces(NamedTuple):
    """A model's vocabulary: texts by id, scores of the pieces that merging can give, ids of the 256 bytes."""

    texts: list[str]
    scores: dict[str, float]
    byte_ids: list[int]
    begin: int
    end: int


def read_pieces(spark: SparkSession, path: str) -> Pieces:
    """The vocabulary of a model file.

    Only models that merge, fall back to bytes, and change nothing but spaces before encoding are
    supported; others raise ValueError.
    """
    model = SentencePieceProcessor(model_proto=read_bytes(spark, path))
    every = range(model.vocab_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    probe = "  ﬁ ①　é\t x "
    if not all(map(model.is_byte, byte_ids)) or model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
        raise ValueError(f"{path} is no model with byte fallback that leaves texts as they are")
    texts = [model.id_to_piece(i) for i in every]
    special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    scores = {texts[i]: model.get_score(i) for i in every if i not in special}
    for i in special:
        texts[i] = ""
    for value, i in enumerate(byte_ids):
        texts[i] = bytes([value]).decode("ascii", "surrogateescape")
    return Pieces(texts, scores, byte_ids, model.bos_id(), model.eos_id())


class _Words(dict):
    """Ids of words, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode(word)
        return ids


class PieceEncoder:
    def __init__(self, pieces: Pieces):
        self._scores = pieces.scores
        self._ids = {text: np.array([i], "<u4").tobytes() for i, text in enumerate(pieces.texts) if text in pieces.scores}
        self._byte_ids = np.array(pieces.byte_ids, "<u4")
        self._matches = ahocorasick.Automaton()
        for piece in pieces.scores:
            if len(piece) > 1:
                self._matches.add_word(piece, len(piece))
        self._matches.make_automaton()
        self._first, self._last = (np.array([i], "<u4").tobytes() for i in (pieces.begin, pieces.end))
        self._cut = _cuts(pieces.scores)
        self._known = _Words(self._encode_word)
        self._fit: dict[tuple[str, str], bool] = {}
        self._next: dict[tuple[str, str], str] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the definition: the best-scored neighbours merge first, leftmost on a tie."""
        parts = list(text)
        while True:
            pairs = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (nothing, at the start of a text)."""
        pair = left, right
        if pair not in self._fit:
            if len(self._fit) > PAIRS_KEPT:
                self._fit.clear()
            self._fit[pair] = self.merge(left + right) == [part for part in pair if part]
        return self._fit[pair]

    def _follow(self, left: str, text: str) -> str:
        """The longest start of ``text`` that is a piece and can follow ``left``; empty if none is."""
        if len(self._next) > PAIRS_KEPT:
            self._next.clear()
        lengths = range(len(text), 0, -1)
        piece = next((text[:n] for n in lengths if (n == 1 or text[:n] in self._scores) and self._fits(left, text[:n])), "")
        self._next[left, text] = piece
        return piece

    def split(self, text: str) -> list[str]:
        """The pieces of a text of any length; a character outside the vocabulary is one of its own."""
        known = self._next.get
        longest = [1] * len(text)
        for last, length in self._matches.iter(text):
            if length > longest[last - length + 1]:
                longest[last - length + 1] = length
        failed = bytearray(len(text) // 8 + 1)
        parts, left, at = [], "", 0
        rest = text[: longest[0]] if text else ""
        while at < len(text):
            piece = known((left, rest))
            if piece is None:
                piece = self._follow(left, rest)
            end = at + len(piece)
            if not piece:  # nothing leads on from here: step back and try shorter pieces before
                failed[at >> 3] |= 1 << (at & 7)
                rest = parts.pop()[:-1]
                at -= len(rest) + 1
                left = parts[-1] if parts else ""
            elif failed[end >> 3] >> (end & 7) & 1:
                rest = piece[:-1]
            else:
                parts.append(piece)
                left, at = piece, end
                rest = text[at : at + longest[at]] if at < len(text) else ""
        return parts

    def _encode_word(self, word: str) -> bytes:
        return b"".join([self._ids.get(piece) or self._byte_ids[list(piece.encode())].tobytes() for piece in self.split(word)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        words = self._cut.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if len(self._known) > WORDS_KEPT:
            self._known.clear()
        return b"".join([self._first, *map(self._known.__getitem__, words), self._last])


def _cuts(pieces: Iterable[str]) -> re.Pattern:
    """A pattern for the parts of a text that no piece spans, so that each distinct one is encoded once.

    That depends on the vocabulary: most keep letters apart from other characters, and spaces only lead.
    """
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return re.compile("(?s).+")
    if any(re.search(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}][{LETTERS}]", piece.lstrip(SPACE)) for piece in pieces):
        return re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
    return re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+")


codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def decode_ids(ids: bytes, texts: list[str]) -> bytes:
    """The text of some ids in UTF-8, without the space put before it; each invalid byte gives U+FFFD."""
    text = "".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    data = text.removeprefix(SPACE).replace(SPACE, " ").encode("utf-8", "surrogateescape")
    return data.decode("utf-8", "each_byte").encode()


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, with begin and end ids, as unsigned 32-bit integers.

    NULL and empty texts have only those two. Ids of rows may repeat or be NULL. Nothing is
    shuffled; the vocabulary, whose size does not depend on the data, is broadcast.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    key = ("pieces", hash(tuple(pieces.texts)))

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(kept(key, lambda: PieceEncoder(shared.value)).encode)

    return docs.select(id_col, encoded(text_col).alias("ids"))


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``bytes``: the text of ``ids`` in UTF-8."""
    ship_package(encoded.sparkSession)
    texts = encoded.sparkSession.sparkContext.broadcast(pieces.texts)

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: decode_ids(x, texts.value))

    return encoded.withColumn("bytes", decoded("ids"))


def round_trip_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded with begin and end ids and decoded again."""
    pieces = read_pieces(spark, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode(encode(documents(spark, tables_dir), pieces), pieces).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
