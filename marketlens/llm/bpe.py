"""Byte-level BPE over a corpus, encoding each distinct word once.

Blocks of documents send their distinct words to the task that owns the word; it encodes the word
once for the whole corpus and returns the ids to the blocks that asked. There they take the
words' positions in the texts. Words travel in compressed lists, one per block and owner.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, with_offsets, with_row_key
from marketlens.session import ship_package, small_batches

# How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_DOCS = 4096
WORDS_AT_ONCE = 1_000_000
CHUNK_BYTES = 1 << 16
LEVEL = 6  # of compression
BYTES_AT_ONCE = 1 << 22

_OTHER_SPACE = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_CUT = re.compile(r"(?<=\S)(?= \S)")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a vocabulary file (base64 and rank by line)."""
    if "://" in path:
        lines = bytes(spark.read.format("binaryFile").load(path).first()["content"]).splitlines()
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def words_of(text: str) -> list[str]:
    """``text`` cut before single spaces, where no token of the split pattern can span the cut."""
    if "\0" in text or "  " in text or "\n \n" in text or text.endswith(" ") or any(c in text for c in _OTHER_SPACE):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


def _pack(words: Iterable[bytes]) -> bytes:
    """The words compressed together, after their number and the first, second, ... bytes of all lengths."""
    words = list(words)
    lengths = np.fromiter(map(len, words), "<u4", len(words)).view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(struct.pack("<I", len(words)) + lengths + b"".join(words), LEVEL)


def _unpack(payload: bytes) -> list[bytes]:
    data = zstandard.decompress(payload)
    n = struct.unpack_from("<I", data)[0]
    lengths = np.frombuffer(data, np.uint8, 4 * n, 4).reshape(4, n).T.copy().view("<u4").ravel()
    ends = (4 + 4 * n + np.cumsum(lengths, dtype=np.int64)).tolist()
    return [data[a:b] for a, b in zip([4 + 4 * n, *ends], ends)]


def _block_starts(rows: DataFrame, row: str) -> np.ndarray:
    """The least key of each block but the first, where a block is ``BLOCK_DOCS`` rows in key order.

    Rows are counted, as keys may lie anywhere among the 64-bit integers. Only every
    ``BLOCK_DOCS``-th key is collected.
    """
    keys = rows.select(F.col(row).alias("row"), F.lit(1).alias("rows"), F.lit(0).alias("all"))
    numbered = with_offsets(keys, "all", "row", "rows", "number")
    starts = numbered.where((F.col("number") > 0) & (F.col("number") % BLOCK_DOCS == 0)).select("row").toPandas()
    return np.sort(starts["row"].to_numpy(np.int64))


def _blocks(rows: pd.Series, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, rows.to_numpy(np.int64), side="right")


def _requests(batches: Iterable[pd.DataFrame], starts: np.ndarray, owners: int) -> Iterator[pd.DataFrame]:
    """Distinct words of each block in this task, by owner."""

    def flush() -> pd.DataFrame:
        out = []
        for block, words in wanted.items():
            by_owner = defaultdict(list)
            for word in sorted(map(str.encode, words)):
                by_owner[zlib.crc32(word) % owners].append(word)
            out += [(owner, block, _pack(own)) for owner, own in by_owner.items()]
        wanted.clear()
        return pd.DataFrame(out, columns=["owner", "block", "payload"])

    wanted: dict[int, set[str]] = defaultdict(set)
    for batch in batches:
        for block, text in zip(_blocks(batch["row"], starts).tolist(), batch["text"]):
            wanted[block].update(words_of(text))
        if sum(map(len, wanted.values())) > WORDS_AT_ONCE:
            yield flush()
    yield flush()


def _replies(batches: Iterable[pd.DataFrame], ranks: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    known: dict[bytes, bytes] = {}
    for batch in batches:
        out = []
        for payload in batch["payload"]:
            words = _unpack(payload)
            for word in words:
                if word not in known:
                    known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
            out.append(_pack([*words, *[known[w] for w in words]]))
            if len(known) > WORDS_AT_ONCE:
                known.clear()
        yield pd.DataFrame({"block": batch["block"], "texts": False, "payload": out})


def _reassemble(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of each text, from rows in the order of blocks, each led by its words."""
    at, ids, out, size = None, {}, [], 0
    for batch in batches:
        for block, texts, payload in zip(batch["block"], batch["texts"], batch["payload"]):
            if block != at:
                at, ids = block, {}
            both = _unpack(payload)
            half = len(both) // 2
            if not texts:
                ids.update(zip(map(bytes.decode, both[:half]), both[half:]))
                continue
            for key, text in zip(both[:half], both[half:]):
                out.append((key.decode() or None, b"".join(map(ids.__getitem__, words_of(text.decode())))))
                size += len(out[-1][1])
                if size > BYTES_AT_ONCE:
                    yield pd.DataFrame(out, columns=["id", "ids"])
                    out, size = [], 0
    yield pd.DataFrame(out, columns=["id", "ids"])


def _compressed(batches: Iterable[pd.DataFrame], starts: np.ndarray) -> Iterator[pd.DataFrame]:
    """Texts of the same block with their ids, some ``CHUNK_BYTES`` in a row, as they compress better together."""
    for batch in batches:
        out, at, keys, texts, size = [], None, [], [], 0
        for block, key, text in zip(_blocks(batch["row"], starts).tolist(), batch["id"], batch["text"]):
            if keys and (block != at or size > CHUNK_BYTES):
                out.append((at, True, _pack([*keys, *texts])))
                keys, texts, size = [], [], 0
            at = block
            keys.append((key or "").encode())
            texts.append(text.encode())
            size += len(texts[-1])
        if keys:
            out.append((at, True, _pack([*keys, *texts])))
        yield pd.DataFrame(out, columns=["block", "texts", "payload"])


def _by_block(docs: DataFrame, ranks: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """The texts of each block after the ids of all its words, as ``_reassemble`` takes them."""
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    docs, row = with_row_key(docs, id_col)
    rows = docs.select(
        F.col(row).alias("row"),
        # As text, since pandas would round large integers in a column that also has NULLs.
        F.col(id_col).cast("long").cast("string").alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = spark.sparkContext.broadcast(ranks)
    starts = spark.sparkContext.broadcast(_block_starts(docs, row))
    schema = "block long, texts boolean, payload binary"
    asked = rows.select("row", "text").mapInPandas(lambda x: _requests(x, starts.value, owners), "owner long, block long, payload binary")
    replies = asked.repartition(owners, "owner").mapInPandas(lambda x: _replies(x, vocabulary.value), schema)
    texts = rows.mapInPandas(lambda x: _compressed(x, starts.value), schema)
    return replies.unionByName(texts).repartition("block").sortWithinPartitions("block", "texts")


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``ids``, its tokens as little-endian unsigned 32-bit integers.

    No string stands for a special token. A NULL text counts as empty, and an empty text has no
    ids. ``ranks`` is the vocabulary, whose size does not depend on the data.
    """
    encoded = _by_block(docs, ranks, id_col, text_col).mapInPandas(_reassemble, "id string, ids binary")
    return encoded.select(F.col("id").cast("long").alias(id_col), "ids")


def _decoded(ids: pd.Series, tokens: dict[int, bytes]) -> pd.Series:
    return ids.map(lambda x: b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``bytes``: the bytes of the tokens in ``ids``, looked up in the vocabulary and joined."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    return encoded.withColumn("bytes", F.pandas_udf(lambda ids: _decoded(ids, tokens.value), "binary")("ids"))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``decode(encode(docs))``, with both in one Python worker for each task instead of two."""
    tokens = docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def both(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _reassemble(batches):
            yield part.assign(bytes=_decoded(part["ids"], tokens.value))

    rows = _by_block(docs, ranks, id_col, text_col).mapInPandas(both, "id string, ids binary, bytes binary")
    return rows.select(F.col("id").cast("long").alias(id_col), "ids", "bytes")


def round_trip_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    ranks = read_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return round_trip(documents(spark, tables_dir), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
