"""Toxicity scores on made-up texts; the insults are harmless stand-ins."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import toxicity
from tests.llm.conftest import make_docs

WORDS = ["blorkish", "snarfle", "grump"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="abc", max_size=8), st.lists(st.text(alphabet="abc", min_size=1, max_size=7), min_size=1, max_size=5))
def test_automaton_finds_words_one_edit_away(word, entries):
    want = 2 if word in entries else int(bool(word) and any(edits(word, e) <= 1 for e in entries if len(e) >= toxicity.SHORTEST_MISSPELT))
    assert toxicity.Lexicon(entries).match(word) == want


def test_stems_match_longer_words():
    lexicon = toxicity.Lexicon(["blork*", "snarfle"])
    assert [lexicon.match(w) for w in ("blork", "blorkish", "blor", "snarfl", "xsnarfle", "snarfles", "snarflesx", "")] == [2, 2, 0, 1, 1, 1, 0, 0]


def test_quoted_hits_count_apart():
    hits = toxicity._Hits(toxicity.Lexicon(WORDS))
    plain, quoted = toxicity.features("you snarfle!", hits), toxicity.features('they wrote "you snarfle!" to us', hits)
    assert plain[0] > 0 == plain[1] and quoted[1] > 0 == quoted[0]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(40)]
        if toxic := i % 4 == 0:
            for at in rng.sample(range(40), 3):
                words[at] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, spark.createDataFrame([*labels, (None, 1), (3, None), (4, 1)], "doc_id long, toxic int")


def test_scores_follow_the_labels(spark, corpus):
    rows, labels = corpus
    odd = [(1000, None), (1001, ""), (1002, "snarfel blorkisch grump snarfle"), (None, "fine"), (1000, "fine"), (1003, "ok " * 100_000)]
    scored = toxicity.score_toxicity(make_docs(spark, rows + odd), labels.where("doc_id < 400"))
    found = [(r.doc_id, r.toxicity >= 0.5) for r in scored.collect()]
    assert len(found) == len(rows) + len(odd)
    assert all(bad == (i is not None and (i % 4 == 0 if i < 600 else i == 1002)) for i, bad in found)


def test_no_labels_and_no_documents(spark, corpus, no_docs):
    rows, labels = corpus
    assert {r.toxicity for r in toxicity.score_toxicity(make_docs(spark, rows[:9]), labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = toxicity.read_table(spark, tables, "labels").select("doc_id", "toxic")
    rows = toxicity.rate_documents(spark, tables).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    caught = [r.predicted for r in rows if r.toxic]
    assert right > 0.97 and sum(caught) / len(caught) > 0.85
