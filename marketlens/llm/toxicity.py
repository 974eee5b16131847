"""Toxic documents, by a lexicon that tolerates misspellings and a reading of the context.

The lexicon is learnt from labelled documents: words, and word stems, that toxic ones hold far more
often than others. A trie of it is intersected with a Levenshtein automaton, which finds entries
up to one edit away in one pass over a word. A hit inside a quotation counts apart from one in
the author's own voice. A logistic model weighs the counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, kept, stage
from marketlens.session import ship_package, small_batches
from marketlens.sources.tables import read_table

LABELLED_DOCS = 20_000  # the classifier is fitted on a random sample of at most so many
STEM_LETTERS = range(3, 9)
SHORTEST_MISSPELT = 5
WINDOW = 10
WORDS_KEPT = 500_000

_OPENING, _CLOSING = "\"'“‘«„", "\"'”’»“"
_EDGES = "\"'“”‘’«»„.,;:!?()[]{}<>*#$%&|-_…"


class Lexicon:
    """A trie of words and stems (ending in ``*``) that runs as a Levenshtein automaton.

    A state is the set of (trie node, edits) reachable after the letters read; states and their
    transitions are made when first needed. Stems and short words allow no edits.
    """

    def __init__(self, entries: Iterable[str]):
        self._next: list[dict[str, int]] = [{}]  # trie
        self._exact, self._stems, self._loose, self._near = set(), set(), set(), set()
        for entry in sorted(entries):
            node, trail = 0, [0]
            for letter in entry.rstrip("*"):
                if letter not in self._next[node]:
                    self._next.append({})
                    self._next[node][letter] = len(self._next) - 1
                node = self._next[node][letter]
                trail.append(node)
            (self._stems if entry.endswith("*") else self._exact).add(node)
            if not entry.endswith("*") and len(entry) >= SHORTEST_MISSPELT:
                self._loose.update(trail)  # nodes that lead to an entry which allows an edit
                self._near.add(node)
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._steps: list[dict[str, int]] = []
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The state for some places, with those that skip a letter of the lexicon."""
        skipped = {(child, 1) for node, edits in places if not edits for child in self._next[node].values() if child in self._loose}
        found = frozenset(places | skipped)
        if found not in self._states:
            self._states[found] = len(self._sets)
            self._sets.append(found)
            self._steps.append({})
        return self._states[found]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self._sets[state]:
            if letter in self._next[node]:
                child = self._next[node][letter]
                if not edits or child in self._loose:
                    places.add((child, edits))
            if not edits:
                places.update((child, 1) for child in self._next[node].values() if child in self._loose)
                if node in self._loose:
                    places.add((node, 1))
        self._steps[state][letter] = found = self._state(places)
        return found

    def match(self, word: str) -> int:
        """2 when the word or its stem is an entry, 1 when a word is one edit away, else 0."""
        state = self._start
        for letter in word:
            after = self._steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            places = self._sets[state]
            if not places:
                return 0
            if any(not edits and node in self._stems for node, edits in places):
                return 2
        if any(not edits and node in self._exact for node, edits in self._sets[state]):
            return 2
        return int(bool(word) and any(node in self._near for node, _ in self._sets[state]))


class _Hits(dict):
    """Matches by word as it stands in the text, remembered."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self._lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) > WORDS_KEPT:
            self.clear()
        self[word] = found = self._lexicon.match(word.strip(_EDGES))
        return found


def _hits(lexicon: tuple[str, ...]) -> _Hits:
    """The matches of a lexicon, kept for later tasks of the same worker."""
    return kept(lexicon, lambda: _Hits(Lexicon(lexicon)))


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens at or shortly before a word and closes at or after it."""
    before, after = words[max(at - WINDOW, 0) : at + 1], words[at : at + WINDOW + 1]
    opened = next((True for w in reversed(before) if w[0] in _OPENING), False)
    return opened and any(w.rstrip(".,;:!?")[-1:] in tuple(_CLOSING) for w in after)


def features(text: str | None, hits: _Hits) -> tuple[float, ...]:
    """Logarithms of 1 plus: hits in the author's voice, quoted hits, misspelt hits, and the most
    hits in a window of words."""
    words = (text or "").lower().split()
    found = [(i, h) for i, h in enumerate(map(hits.__getitem__, words)) if h]
    own = quoted = misspelt = most = first = 0
    for n, (i, hit) in enumerate(found):
        if hit == 1:
            misspelt += 1
        elif _quoted(words, i):
            quoted += 1
        else:
            own += 1
        while found[first][0] < i - WINDOW:
            first += 1
        most = max(most, n - first + 1)
    return tuple(np.log1p([own, quoted, misspelt, most]).tolist())


def _stem_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and other documents by word and stem, for the documents of one task."""
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            words = {w.strip(_EDGES) for w in (text or "").lower().split()}
            stems = {f"{w[:n]}*" for w in words for n in STEM_LETTERS if len(w) > n}
            (toxic if label else other).update(words | stems)
    yield pd.DataFrame([(k, n, other.get(k, 0)) for k, n in toxic.items()] + [(k, 0, n) for k, n in other.items() if k not in toxic], columns=["entry", "toxic", "other"])


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Entries from labelled documents (text, toxic).

    An entry occurs in at least five toxic documents and 0.4 % of them, and its share there is over
    20 times that in others. Of a stem and its longer forms in as many documents, the longest stays.
    """
    n = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, other = n[0] or 0, n[1] or 0
    counts = labelled.mapInPandas(_stem_counts, "entry string, toxic long, other long").groupBy("entry")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(
        (F.col("toxic") >= max(5, 0.004 * toxic)) & (F.col("toxic") * (other + 1) > 20 * (F.col("other") + 0.5) * (toxic + 1))
    )
    # At most 250 words can each be in 0.4 % of the documents per word in them: a short list.
    found = {r["entry"]: r["toxic"] for r in counts.collect() if r["entry"].strip("*")}
    longer = Counter()
    for entry, docs in found.items():
        stem = entry.rstrip("*")
        for i in range(1, len(stem) + (not entry.endswith("*"))):
            longer[f"{stem[:i]}*"] = max(longer[f"{stem[:i]}*"], docs)
    return sorted(e for e, docs in found.items() if docs > 0.95 * longer.get(e, 0))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the first for the constant) of a ridge-penalized logistic regression, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing (a fifth of them, by checksum of the id)."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``, a score from 0 to 1 for each text.

    ``labels`` (doc_id, toxic 0 or 1) supplies the examples; at most ``LABELLED_DOCS`` of them are
    used, chosen at random by id. NULL labels are ignored; without labels of both kinds every score
    is 0. NULL and empty texts have no hits and get the lowest score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    sample = stage(known.orderBy(F.xxhash64("id"), "id").limit(LABELLED_DOCS), "label-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = stage(texts.join(F.broadcast(sample), "id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    lexicon = tuple(learn_lexicon(labelled))

    def examples(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = _hits(lexicon)
        for batch in batches:
            yield pd.DataFrame({"x": [features(t, seen) for t in batch["text"]], "toxic": batch["toxic"]})

    counted = labelled.mapInPandas(examples, "x array<double>, toxic int").toPandas()
    weights = None
    if counted["toxic"].nunique() == 2:
        weights = fit_logistic(np.stack(counted["x"]), counted["toxic"].to_numpy(float))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = _hits(lexicon)
        for part in parts:
            x = np.array([features(t, seen) for t in part]).reshape(len(part), 4)
            yield pd.Series(np.zeros(len(part)) if weights is None else 1 / (1 + np.exp(-weights[0] - x @ weights[1:])))

    return docs.withColumn(score_col, score(text_col))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document, learnt from the labels not held out."""
    scored = score_toxicity(documents(spark, tables_dir).select("doc_id", "text"), training_labels(spark, tables_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
