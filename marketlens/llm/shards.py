"""Sharding as vector bin packing: shards with equal bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, stage, with_offsets, with_row_key

LOTS_PER_SHARD = 512
MEASURES = ("bytes", "tokens", "rows")


def place(lots: np.ndarray, texts: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each lot (one row of measures each), with the lots of a text (a number per lot)
    in as few shards as hold them, largest texts first.

    A text goes where the dot product of its measures with what is left of the shard's capacity
    (an equal share of every measure) is highest, among the shards that it fits into. Where no
    shard has room for all of its lots, the roomiest takes what it can and the rest goes on.
    """
    share = lots / np.maximum(lots.sum(axis=0), 1)
    left = np.full((n_shards, lots.shape[1]), 1 / n_shards)
    shards = np.zeros(len(lots), np.int32)
    by_text = np.argsort(texts, kind="stable")
    members = np.split(by_text, np.flatnonzero(np.diff(texts[by_text])) + 1)
    weights = np.array([share[own].sum(axis=0).max() for own in members])
    for i in np.argsort(-weights, kind="stable"):
        own = members[i]
        while len(own):
            filled = share[own].cumsum(axis=0)
            room = left @ filled[-1]
            fits = (left >= filled[-1] - 1e-9).all(axis=1)
            taken = len(own)
            if fits.any():
                shard = np.where(fits, room, -np.inf).argmax()
            elif taken == 1:
                shard = room.argmax()
            else:
                counts = [(filled <= free + 1e-9).all(axis=1).sum() for free in left]
                shard = np.argmax(counts) if max(counts) else room.argmax()
                taken = max(*counts, 1)
            shards[own[:taken]] = shard
            left[shard] -= filled[taken - 1]
            own = own[taken:]
    return shards


def even_out(lots: np.ndarray, shards: np.ndarray, n_shards: int, close: float = 1e-4, slack: float = 0.01) -> np.ndarray:
    """Swap lots between the largest and the smallest shard, or move one, while that brings their bytes closer.

    ``close`` is the share of a shard that bytes may be off. The spread of the other measures does
    not grow, except within ``slack`` of their mean.
    """
    size = lots[:, 0]
    unit = size.sum() / n_shards
    none = len(lots)  # stands for no lot in return
    lots = np.vstack([lots, np.zeros(lots.shape[1])])
    totals = np.stack([np.bincount(shards, measure, n_shards) for measure in lots[:none].T], axis=1)
    while True:
        high, low = totals[:, 0].argmax(), totals[:, 0].argmin()
        half = (totals[high, 0] - totals[low, 0]) / 2
        if half <= close * unit:
            return shards
        ours, theirs = np.flatnonzero(shards == high), np.flatnonzero(shards == low)
        theirs = np.append(none, theirs[np.argsort(size[theirs], kind="stable")])
        wanted = size[ours] - half
        best = theirs[np.minimum(np.searchsorted(lots[theirs, 0], wanted), len(theirs) - 1)]
        error = np.abs(lots[best, 0] - wanted)
        change = lots[ours] - lots[best]
        mean = totals.mean(axis=0)
        least, most = np.minimum(totals.min(axis=0), (1 - slack) * mean), np.maximum(totals.max(axis=0), (1 + slack) * mean)
        after = np.stack([totals[high] - change, totals[low] + change])[:, :, 1:]
        error[((after < least[1:]) | (after > most[1:])).any(axis=(0, 2))] = np.inf
        i = error.argmin()
        if half - error[i] < 1e-5 * unit:
            return shards
        shards[ours[i]] = low
        if best[i] != none:
            shards[best[i]] = high
        totals[high] -= change[i]
        totals[low] += change[i]


def _shards_of(sums: pd.DataFrame, n_shards: int) -> np.ndarray:
    """The shard of each part of a lot.

    What a shard holds of a lot is swapped as one piece. If that leaves the bytes uneven, the other
    measures give way, and at last single parts of lots that are split anyway move too.
    """
    lots, texts = sums[list(MEASURES)].to_numpy(float), pd.factorize(sums["lot"])[0]
    shards = place(lots, texts, n_shards)
    for close, slack, whole in ((1e-4, 0.01, True), (2e-3, 0.2, True), (1e-2, np.inf, False)):
        pieces = texts * n_shards + shards
        if not whole:
            split = pd.Series(shards).groupby(texts).transform("nunique").to_numpy() > 1
            pieces = np.where(split, -1 - np.arange(len(lots)), pieces)
        _, first, of = np.unique(pieces, return_index=True, return_inverse=True)
        sizes = np.stack([np.bincount(of, measure) for measure in lots.T], axis=1)
        shards = even_out(sizes, shards[first], n_shards, close, slack)[of]
    return shards


def assign_shards(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (its place in the shard, from 0, in id order).

    Equal texts share a shard, so later passes find copies locally; only a text whose copies do not
    fit into one is split, over as few as hold it. The table is dealt by text into
    ``LOTS_PER_SHARD`` lots per shard; a text whose copies outweigh such a lot has lots of its own,
    dealt by row. The lots placed are thus bounded by the number of shards, not by the data. A NULL
    text has no bytes.
    """
    docs, row = with_row_key(docs, id_col)
    text = F.coalesce(text_col, F.lit(""))
    rows = stage(
        docs.select(
            F.col(row).alias("row"),
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("bytes"),
            (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "sizes",
    )
    total = rows.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
    n_lots = n_shards * LOTS_PER_SHARD
    weight = lambda: F.greatest(*[F.col(m) / F.lit(float(total[m] or 1)) for m in MEASURES])
    key = ["text_hash", "text_crc32"]
    heavy = (
        rows.groupBy(*key)
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
        .where(weight() > 1 / n_lots)
        .select(*key, F.ceil(weight() * n_lots).cast("long").alias("parts"))
    )
    # At most one text per lot and measure can be heavy, which bounds the broadcast.
    lots = rows.join(F.broadcast(heavy), key, "left").select(
        *rows.columns,
        F.when(F.col("parts").isNull(), F.pmod("text_hash", F.lit(n_lots)).cast("string")).otherwise(F.concat_ws("/", *key)).alias("lot"),
        F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0)).alias("part"),
    )
    sums = lots.groupBy("lot", "part").agg(*[F.sum(m).alias(m) for m in MEASURES]).orderBy("lot", "part").toPandas()
    sums["shard"] = _shards_of(sums, n_shards) if len(sums) else pd.Series(dtype="int32")
    placed = rows.sparkSession.createDataFrame(sums[["lot", "part", "shard"]], "lot string, part long, shard int")
    sharded = lots.join(F.broadcast(placed), ["lot", "part"]).select("row", "id", "bytes", "rows", "text_crc32", "shard")
    return with_offsets(sharded, "shard", "row", "rows", "slot").select(
        F.col("id").alias(id_col), F.col("bytes").alias("size"), "text_crc32", "shard", "slot"
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents to 16 training shards of near-equal size."""
    return assign_shards(documents(spark, tables_dir)).select(
        "*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    )
