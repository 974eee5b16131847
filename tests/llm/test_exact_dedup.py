"""Exact duplicates against a dictionary of case-folded texts."""

from __future__ import annotations

import string
from collections import defaultdict

import pytest

from marketlens.llm import exact_dedup
from tests.llm.conftest import rows_moved

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    return sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)


def result(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows)


def test_matches_brute_force(odd_docs):
    assert result(odd_docs) == brute_force([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_texts_that_differ_late(spark):
    """Made-up texts that part only after several stretches, at their ends or at a stretch's edge."""
    head = "x" * 5000
    texts = [head, head, head + "a", head + "b", head + "A", "y" * 256, "y" * 256, "y" * 257, "é" * 300, "É" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert result(docs) == brute_force(enumerate(texts))


def test_moves_only_texts_that_share_their_first_stretch(spark, no_broadcasts, monkeypatch):
    """Made-up texts longer than the first stretch, of which two are equal."""
    moved, stage = [], exact_dedup.stage

    def watched(df, name):
        if name == "radix-texts":
            moved.append(rows_moved(df))
        return stage(df, name)

    monkeypatch.setattr(exact_dedup, "stage", watched)
    texts = [f"{i} " * 200 for i in range(3000)] + ["7 " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert result(docs) == brute_force(enumerate(texts))
    assert moved and max(moved) < 300


def test_repeated_ids_keep_one_row(repeated_docs):
    rows = exact_dedup.exact_duplicates(repeated_docs).collect()
    assert len(rows) == repeated_docs.count()
    texts = {(r.text or "").translate(FOLD) for r in repeated_docs.collect()}
    assert sum(r.kept for r in rows) == len(texts)


def test_no_documents(no_docs):
    assert result(no_docs) == []


@pytest.mark.parametrize("text, digest", [(None, "e3b0c442"), ("Ab", "fb8e20fc")])
def test_digest_folds_ascii_case(spark, text, digest):
    df = spark.createDataFrame([(text,)], "text string").select(exact_dedup.folded_sha256("text"))
    assert df.first()[0].startswith(digest)
