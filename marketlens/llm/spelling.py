"""Spelling variants: words of a corpus that differ by one character, grouped under the common form.

Prefixes and suffixes of all words are the nodes of two tries, whose nodes are numbered. Two words
differ by one replaced character exactly when they agree in the node before a skipped position
and the node after it; by one inserted character, when a word with a position skipped meets one with
nothing skipped. So neighbours are found by an equality join on pairs of integers, without
comparing words, and its keys are shared by at most one word per letter of the alphabet.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stage
from marketlens.session import ship_package

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS_AT_ONCE = 200_000
SHARED = 1 << 39  # nodes that a block of words shares with later blocks; below are its own


def _count_runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(RUN.findall(text.translate(LOWER)))
            if len(counts) > WORDS_AT_ONCE:
                yield pd.DataFrame(counts.items(), columns=["word", "n"])
                counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of Latin letters (A-Z in lower case) occurs in all texts: word, n."""
    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    return texts.mapInPandas(_count_runs, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _number_block(block: int, words: list[str], lasts: list[str]) -> list[list[int]]:
    """The trie nodes of each word's prefixes, from none to all of it, for one block of sorted words.

    A prefix of the block's last word may go on in later blocks, and one of its first word may have
    begun in earlier ones. Such a node is numbered by the first block that holds it and its depth.
    """

    def number(prefix: str) -> int:
        nonlocal fresh
        owner = bisect_left(lasts, prefix)
        if owner < block or lasts[block].startswith(prefix):
            return owner << 40 | SHARED | len(prefix)
        fresh += 1
        return block << 40 | fresh

    fresh, before, nodes, out = 0, "", [], []
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        nodes = nodes[: same + 1]
        nodes += [number(word[:depth]) for depth in range(len(nodes), len(word) + 1)]
        out.append(nodes)
        before = word
    return out


def trie_nodes(words: DataFrame, name: str) -> DataFrame:
    """Add ``name`` to distinct ``word``s: the numbers of their prefixes in the trie of all words."""
    spark = words.sparkSession
    blocks = stage(words.repartitionByRange("word").withColumn("_block", F.spark_partition_id()), "trie-blocks")
    # One word per block, so their number depends on the partitions and not on the data.
    ends = {r["_block"]: r["last"] for r in blocks.groupBy("_block").agg(F.max("word").alias("last")).collect()}
    number = {block: i for i, block in enumerate(sorted(ends))}
    lasts = spark.sparkContext.broadcast([ends[block] for block in sorted(ends)])
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in words.schema)}, `{name}` array<long>"

    def numbered(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("word")
        nodes = _number_block(number[rows["_block"].iloc[0]], rows["word"].tolist(), lasts.value)
        return rows.drop(columns="_block").assign(**{name: nodes})

    return blocks.groupBy("_block").applyInPandas(numbered, schema)


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of ``words`` (distinct, not NULL) that differ by exactly one inserted,
    deleted or replaced character; each pair appears once in either direction."""
    ship_package(words.sparkSession)
    forward = trie_nodes(words.select("word"), "before")
    backward = trie_nodes(words.select(F.reverse("word").alias("word")), "after").select(F.reverse("word").alias("word"), "after")
    both = stage(forward.join(backward, "word"), "trie-pairs")
    length = F.char_length("word")
    skipped = both.select("word", F.posexplode(F.expr("slice(before, 1, char_length(word))")).alias("at", "before"), "after").select(
        "word",
        "before",
        F.col("after")[length - 1 - F.col("at")].alias("after"),
        # Skipping any character of a run gives the same text, so only the last one counts there.
        (F.expr("substring(word, at + 1, 1)") != F.expr("substring(word, at + 2, 1)")).alias("ends_run"),
    )
    whole = both.select("word", F.posexplode("before").alias("at", "before"), "after").select(
        "word", "before", F.col("after")[length - F.col("at")].alias("after")
    )
    skipped = stage(skipped, "skipped-positions")
    other = skipped.select(F.col("word").alias("near"), "before", "after", "ends_run")
    replaced = skipped.drop("ends_run").join(other.drop("ends_run"), ["before", "after"]).where("word != near").select("word", "near")
    longer = whole.join(other.where("ends_run"), ["before", "after"]).select("word", "near")
    return replaced.unionByName(longer).unionByName(longer.select(F.col("near").alias("word"), F.col("word").alias("near")))


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of at least ``letters`` characters and ``least`` occurrences in all texts.

    ``n`` counts its occurrences and ``n_near`` the words one character away. ``form`` is the most
    frequent of them (on a tie, the smallest) if it is at least ``ratio`` times as frequent, with
    ``form_n``; else both are NULL. ``root`` is the end of the chain of forms, the word itself if it
    has none. NULL and empty texts have no words; rows may repeat and need no id.
    """
    ship_package(docs.sparkSession)
    words = stage(count_words(docs, text_col).where((F.char_length("word") >= letters) & (F.col("n") >= least)), "words")
    near = near_pairs(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The most frequent comes first, and of equals the smallest word.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best")["col1"]).alias("form_n"))
    usual = F.col("form_n") >= F.col("n") * ratio
    linked = stage(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _chain_ends(linked.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(steps: DataFrame) -> DataFrame:
    """Follow (word, root) steps to their last word, doubling their reach in each pass.

    Counts grow by a factor at each step, so chains are short and free of circles.
    """
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stage(steps.join(on, "root", "left"), "chains")
        if further.where("further IS NOT NULL").isEmpty():
            return steps
        steps = further.select("word", F.coalesce("further", "root").alias("root"))
