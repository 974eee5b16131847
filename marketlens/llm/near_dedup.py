"""Near-duplicates by a chosen-path set similarity join over word shingles.

Every distinct shingle set walks down ``TREES`` independent trees: at each node, the node itself
chooses which of the set's minwise tokens names the branch to take. Similar sets take the same
branches with a probability that is high at every step and made near certain by the number of
trees. Once a node is small, its sets are compared exhaustively. Nodes that stay large hold groups
of near copies; they are compared with a growing number of leaders until every set outside the
node's main component has been a leader, so nothing is dropped. A parity sketch bounds from below in
how many shingles two sets differ, which rules out most pairs without losing a link. The remaining
candidates are confirmed on the full sets of shingles.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents, join_few, stage, with_row_key
from marketlens.llm.graph import components
from marketlens.session import ship_package, small_batches

TREES = 12
DEPTH = 3
TOKENS = 64
PARITIES = 512
SMALL_NODE = 32
ELEMENTS_AT_ONCE = 1 << 14

_ODD = np.random.default_rng(11).integers(1, 1 << 63, 2 * TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, with A-Z in lower case.

    Words are parted by ASCII white space. A shorter text is one shingle; without words, none.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashes))
    if not width:
        return hashes
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mix(runs + hashes[i : i + len(runs)])
    return np.unique(runs)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders of all shingles, the first one in the set."""
    tokens = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), ELEMENTS_AT_ONCE):
        part = shingles[i : i + ELEMENTS_AT_ONCE, None]
        tokens = np.minimum(tokens, ((part ^ _ODD[TOKENS:]) * _ODD[:TOKENS]).min(axis=0))
    return tokens


def paths(tokens: np.ndarray) -> np.ndarray:
    """Node keys of one set, by tree and depth; a node's key chooses the token to branch on."""
    node = _mix(np.arange(1, TREES + 1, dtype=np.uint64))
    steps = []
    for _ in range(DEPTH):
        node = _mix(node + tokens[node % np.uint64(TOKENS)])
        steps.append(node)
    return np.stack(steps, axis=1)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` classes of shingles, whether the set holds an odd number, as bits.

    Two sets whose sketches differ in n bits differ in at least n shingles.
    """
    classes = (shingles % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=PARITIES).astype(np.uint8) & 1).view(np.int64)


def _sketches(batches: Iterable[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    place = np.arange(0, 64, 4, dtype=np.uint64)
    for batch in batches:
        out = []
        for row, text in zip(batch["row"], batch["text"]):
            shingles = shingle_set(text, words)
            if len(shingles):
                tokens = minwise_tokens(shingles)
                digits = (_mix(tokens) & np.uint64(15)).reshape(-1, 16) << place
                bits = digits.sum(axis=1, dtype=np.uint64).astype(np.int64)
                same = xxhash.xxh3_128_digest(shingles.tobytes())
                out.append((row, len(shingles), same, bits, parities(shingles), paths(tokens).astype(np.int64).ravel()))
            else:
                out.append((row, 0, None, None, None, None))
        yield pd.DataFrame(out, columns=["row", "size", "same", "bits", "parity", "paths"])


def _confirmed(batches: Iterable[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        left, shingles, good = None, None, []
        for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
            if a != left:
                left, shingles = a, shingle_set(text_a, words)
            other = shingle_set(text_b, words)
            common = len(np.intersect1d(shingles, other, assume_unique=True))
            good.append(100 * common >= percent * (len(shingles) + len(other) - common))
        yield batch.loc[good, ["a", "b"]]


def _differing(a: str, b: str) -> Column:
    """In how many of their four-bit digits two sketches differ."""

    def digits(i: int) -> Column:
        x = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    return reduce(operator.add, map(digits, range(TOKENS // 16)))


def _fewest_differences(a: str, b: str) -> Column:
    """In how many shingles two sets differ at least, by their parities."""
    return reduce(operator.add, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PARITIES // 64)))


def _confirm(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stage(pairs.distinct(), "candidates")
    ids = stage(pairs.select("a").union(pairs.select("b")).distinct().toDF("row"), "candidate-ids")
    texts = stage(join_few(rows, ids, "row"), "candidate-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return stage(both.mapInPandas(lambda x: _confirmed(x, words, percent), "a long, b long"), "links")


def _nodes(sketches: DataFrame) -> DataFrame:
    """(node, members, row): the small nodes, and the large ones at the last depth."""
    entries = sketches.select("row", F.posexplode("paths").alias("at", "node"))
    trees = entries.where(F.col("at") % DEPTH == 0)
    done = None
    for depth in range(DEPTH):
        counts = stage(trees.groupBy("node").agg(F.count("*").alias("members")).where("members > 1"), "node-sizes")
        inner = stage(trees.join(counts, "node"), "nodes")
        last = depth == DEPTH - 1
        leaves = inner if last else inner.where(F.col("members") <= SMALL_NODE)
        done = leaves.drop("at") if done is None else done.unionByName(leaves.drop("at"))
        if last:
            return done
        below = inner.where(F.col("members") > SMALL_NODE).select("row", (F.col("at") + 1).alias("at")).distinct()
        trees = entries.join(below, ["row", "at"])


def _links(rows: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Components (node, component) of the distinct sets, or None when no two are similar."""
    nodes = _nodes(sketches)
    # Sets that stay in many large nodes lie in the middle of their group: they lead.
    central = nodes.where(F.col("members") > SMALL_NODE).groupBy("row").agg(F.count("*").alias("central"))
    nodes = nodes.join(central, "row", "left").fillna(0, ["central"])
    nodes = stage(nodes.join(sketches.select("row", "size", "bits", "parity"), "row"), "nodes")
    # Four bits of each minwise token differ for 15 of 16 tokens that do. A pair at the threshold
    # differs in more than ``most`` of them once in 30,000 times.
    differ = (1 - percent / 100) * 15 / 16
    most = math.floor(TOKENS * differ + 4 * math.sqrt(TOKENS * differ * (1 - differ))) + 1
    leaders, found = 1, None
    while True:
        state = nodes.withColumn("component", F.col("row"))
        if found is not None:
            known = found.toDF("row", "known")
            state = nodes.join(known, "row", "left").withColumn("component", F.coalesce("known", "row")).drop("known")
        main = state.groupBy("node").agg(
            F.max_by("component", F.struct("central", -F.col("row"))).alias("main"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
        )
        open_nodes = stage(main.where("low != high").drop("low", "high"), "open-nodes")
        if open_nodes.isEmpty():
            return found
        state = stage(state.join(open_nodes, "node"), "open")
        # The first pass compares with the middle of the node, later ones with what it leaves out.
        outside = F.col("component") != F.col("main")
        rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("central"), "row"))
        chosen = stage(
            state.where(outside if leaders > 1 else ~outside)
            .withColumn("rank", rank)
            .where(F.col("rank") <= leaders)
            .select("node", *[F.col(c).alias(f"leader_{c}") for c in ("row", "size", "bits", "parity", "component")]),
            "leaders",
        )
        pairs = state.join(chosen, "node").where(
            (F.col("component") != F.col("leader_component"))
            & (100 * F.least("size", "leader_size") >= percent * F.greatest("size", "leader_size"))
            & ((100 + percent) * _fewest_differences("parity", "leader_parity") <= (100 - percent) * (F.col("size") + F.col("leader_size")))
            & (_differing("bits", "leader_bits") <= most)
        )
        new = _confirm(pairs.select(F.least("row", "leader_row").alias("a"), F.greatest("row", "leader_row").alias("b")), rows, words, percent)
        if not new.isEmpty():
            # The components so far stand for all earlier links.
            found = stage(components(new if found is None else found.toDF("a", "b").unionByName(new)), "components")
        if leaders > 1 and state.where(outside).groupBy("node").count().where(F.col("count") > leaders).isEmpty():
            return found
        leaders = SMALL_NODE if leaders == 1 else leaders * 8


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles
    is at least ``percent`` hundredths; ``component_id`` is the smallest id reachable over links,
    and the document that bears it is kept. Texts that are NULL or without words are linked with
    nothing. Of rows that repeat an id, one can be kept.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    docs, row = with_row_key(docs, id_col)
    rows = docs.select(F.col(row).alias("row"), F.col(text_col).alias("text"))
    schema = "row long, size long, same binary, bits array<long>, parity array<long>, paths array<long>"
    sketches = stage(rows.mapInPandas(lambda x: _sketches(x, words), schema), "sketches")
    # Documents with equal sets count as one from here on.
    sets = sketches.where("same IS NOT NULL").groupBy("same").agg(F.min("row").alias("set"), F.count("*").alias("n"))
    copies = stage(sets.where("n > 1").select("same", "set"), "equal-sets")
    member = stage(
        sketches.drop("paths").join(copies, "same", "left").select("row", "size", F.coalesce("set", "row").alias("set")), "members"
    )
    extra = member.where("row != set").select("row")
    found = _links(rows, sketches.where("size > 0").drop("same").join(extra, "row", "left_anti"), words, percent)
    if found is not None:
        member = member.join(found.toDF("set", "component"), "set", "left")
    else:
        member = member.withColumn("component", F.lit(None).cast("long"))
    member = member.select("row", "size", F.coalesce("component", "set").alias("component"))
    ids = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"))
    named = member.join(ids.toDF("component", "component_id"), "component")
    return named.join(ids, "row").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", (F.col("row") == F.col("component")).alias("kept")
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), words=3, percent=85)
