"""Exact top-k search by inner product with a pivot-distance index.

With one more component, which lifts all vectors to the same length, the largest inner products
are the smallest distances. Vectors are keyed by their nearest pivot and sorted by the distance
to it, in blocks that each cover an annulus. Queries go through the annuli around them first; the
k-th score found bounds, by the triangle inequality, which other annuli can hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stage
from marketlens.session import ship_package
from marketlens.sources.tables import read_table

PIVOTS = 64
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 256
SCALE = 256
SLACK = 1e-6  # for rounding in distances; scores are exact

_KEYED = "vec_id long, vector binary, pivot int, distance double, ranges array<double>"
_BLOCKS = "pivot int, low double, high double, near array<double>, far array<double>, ids binary, vectors binary"


def _quantized(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for key, vector in zip(batch["vec_id"], batch["vector"]):
            x = None if vector is None else np.floor(SCALE * np.asarray(vector, np.float64))
            if not pd.isna(key) and x is not None and len(x) and np.isfinite(x).all():
                out.append((key, x.tobytes(), len(x), float(x @ x)))
        yield pd.DataFrame(out, columns=["vec_id", "vector", "width", "square"])


def _matrix(vectors: Iterable[bytes], width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    rows = [np.frombuffer(v) for v in vectors]
    out = np.zeros((len(rows), width))
    for row, x in zip(out, rows):
        row[: len(x)] = x
    return out


def _distances(x: np.ndarray, pivots: np.ndarray, square: float, queries: bool) -> np.ndarray:
    """Distances of lifted vectors to lifted pivots; queries are not lifted."""
    lift = lambda m: np.sqrt(np.maximum(square - (m * m).sum(axis=1), 0))
    if queries:
        squares = (x * x).sum(axis=1)[:, None] + square - 2 * x @ pivots.T
    else:
        squares = 2 * (square - x @ pivots.T - np.outer(lift(x), lift(pivots)))
    return np.sqrt(np.maximum(squares, 0))


def _keyed(batches: Iterable[pd.DataFrame], pivots: np.ndarray, square: float, queries: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            x = _matrix(batch["vector"], pivots.shape[1])
            d = _distances(x, pivots, square, queries)
            nearest = d.argmin(axis=1)
            ranges = list(d) if queries else None
            yield pd.DataFrame(
                {"vec_id": batch["vec_id"], "vector": [r.tobytes() for r in x], "pivot": nearest, "distance": d[np.arange(len(d)), nearest], "ranges": ranges}
            )


def _blocks(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Blocks of neighbours from rows sorted by pivot and distance."""

    def block(rows: pd.DataFrame) -> tuple:
        rows = rows.sort_values("vec_id")
        near = far = None
        if rows["ranges"].iloc[0] is not None:
            ranges = np.stack(rows["ranges"])
            near, far = ranges.min(axis=0), ranges.max(axis=0)
        ids = rows["vec_id"].to_numpy("<i8").tobytes()
        return rows["pivot"].iloc[0], rows["distance"].min(), rows["distance"].max(), near, far, ids, b"".join(rows["vector"])

    left = None
    columns = [c.split()[0] for c in _BLOCKS.split(", ")]
    for batch in batches:
        left = batch if left is None else pd.concat([left, batch])
        out, kept = [], []
        for pivot, rows in left.groupby("pivot", sort=True):
            whole = len(rows) if pivot != left["pivot"].iloc[-1] else len(rows) // size * size
            out += [block(rows.iloc[i : min(i + size, whole)]) for i in range(0, whole, size)]
            kept.append(rows.iloc[whole:])
        left = pd.concat(kept) if kept else None
        yield pd.DataFrame(out, columns=columns)
    if left is not None and len(left):
        yield pd.DataFrame([block(left)], columns=columns)


def _best(batches: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best vectors of one block for each query of another."""
    for batch in batches:
        out = []
        for x in batch.itertuples():
            queries, ids = np.frombuffer(x.query_ids, "<i8"), np.frombuffer(x.ids, "<i8")
            q = np.frombuffer(x.queries).reshape(len(queries), -1)
            scores = q @ np.frombuffer(x.vectors).reshape(len(ids), -1).T
            scores[queries[:, None] == ids] = -np.inf
            least = np.partition(scores, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
            for query, own, bound in zip(queries, scores, least):
                found = np.flatnonzero((own >= bound) & np.isfinite(own))
                found = found[np.argsort(-own[found], kind="stable")][:k]
                out += [(x.pack, query, ids[i], int(own[i])) for i in found]
        yield pd.DataFrame(out, columns=["pack", "query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each query the ``k`` largest
    inner products with vectors of other ids, ties to the smaller id.

    Both tables have vec_id and vector. Components x count as floor(256 x); scores are exact below
    2^53. Shorter vectors count as filled up with zeros. Rows whose id or vector is NULL, empty or
    not finite take no part. Repeated rows are vectors of their own.
    """
    ship_package(vectors.sparkSession)
    schema = "vec_id long, vector binary, width int, square double"
    data = stage(vectors.select("vec_id", "vector").mapInPandas(_quantized, schema), "vectors")
    one = F.min(F.struct("vector", "width", "square")).alias("x")
    asked = queries.select("vec_id", "vector").mapInPandas(_quantized, schema).groupBy("vec_id").agg(one)
    asked = stage(asked.select("vec_id", "x.*"), "queries")
    sizes = data.unionByName(asked).agg(F.max("width"), F.max("square")).first()
    width, square = sizes[0] or 1, sizes[1] or 0.0
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = _matrix([bytes(r["vector"]) for r in sample], width) if sample else np.zeros((1, width))

    def indexed(df: DataFrame, size: int, own: bool) -> DataFrame:
        keyed = df.mapInPandas(lambda x: _keyed(x, pivots, square, own), _KEYED)
        # The id parts vectors at one distance, so that a common vector fills many blocks.
        ordered = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
        return ordered.mapInPandas(lambda x: _blocks(x, size), _BLOCKS).withColumn("block", F.monotonically_increasing_id())

    annuli = stage(indexed(data, BLOCK_VECTORS, False), "annuli")
    packs = stage(
        indexed(asked, BLOCK_QUERIES, True).select(
            F.col("block").alias("pack"), F.col("pivot").alias("home"), "near", "far", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
        ),
        "query-blocks",
    )
    # Which blocks to visit is settled on their outlines alone.
    outline = annuli.select("block", "pivot", "low", "high")
    reach = packs.select("pack", "home", "near", "far", (F.octet_length("query_ids") / 8).alias("n"))
    near, far = F.get("near", F.col("pivot")), F.get("far", F.col("pivot"))

    def search(visits: DataFrame) -> DataFrame:
        visits = stage(visits.select("pack", "block"), "visits")
        both = visits.join(packs, "pack").join(annuli, "block").select("pack", "query_ids", "queries", "ids", "vectors")
        return stage(both.mapInPandas(lambda x: _best(x, k), "pack long, query_id long, vec_id long, score long"), "neighbours")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    around = (F.col("home") == F.col("pivot")) & (F.col("low") <= far) & (F.col("high") >= near)
    first = search(reach.join(outline, around))
    # How far the k-th neighbour found lies from its query, at most, in each block of queries.
    distance = F.sqrt(F.greatest(F.col("square") + square - 2 * F.col("score"), F.lit(0.0)))
    reached = (
        first.withColumn("rank", rank)
        .where(F.col("rank") == k)
        .join(asked.select(F.col("vec_id").alias("query_id"), "square"), "query_id")
        .groupBy("pack")
        .agg(F.max(distance).alias("radius"), F.count("*").alias("full"))
    )
    reach = reach.join(reached, "pack", "left").withColumn(
        "radius", F.when(F.col("full") == F.col("n"), F.col("radius") * (1 + SLACK) + SLACK).otherwise(F.lit(float("inf")))
    )
    more = search(reach.join(outline, ~around & (F.col("low") - F.col("radius") <= far) & (F.col("high") + F.col("radius") >= near)))
    best = first.unionByName(more).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
