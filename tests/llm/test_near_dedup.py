"""Near-duplicates against all pairs of made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm import graph, near_dedup
from marketlens.llm.common import stage
from marketlens.llm.graph import components
from tests.llm.conftest import make_docs


def brute_force(rows, words, percent):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()

    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def result(docs, words=3, percent=85):
    rows = near_dedup.near_duplicates(docs, words, percent).collect()
    return sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows)


def edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_odd_documents(odd_docs, words, percent):
    assert result(odd_docs, words, percent) == brute_force([(r.doc_id, r.text) for r in odd_docs.collect()], words, percent)


def test_groups_at_the_edge_of_similarity(spark):
    """Made-up groups whose members differ from their base by up to about the threshold, some in a
    group too large for exhaustive comparison, where many are linked only through the base."""
    rng = random.Random(3)
    texts = []
    for size in [2] * 30 + [3] * 10 + [12, 150]:
        base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        texts += [" ".join(base)] + [edited(rng, base, rng.randint(1, 5)) for _ in range(size - 1)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert result(make_docs(spark, rows)) == brute_force(rows, 3, 85)


def test_many_near_copies_just_below_the_threshold(spark):
    """Made-up copies of one text: some linked with it, the others similar to all but linked with few."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(140)]
    rows = list(enumerate(edited(rng, base, rng.choice([1, 2, 3, 5, 7, 8])) for _ in range(400)))
    assert result(make_docs(spark, rows)) == brute_force(rows, 3, 85)


def test_parities_never_overstate_the_differences():
    rng = np.random.default_rng(4)
    for size in (1, 40, 900, 20_000):
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        b = np.union1d(a[rng.random(len(a)) < 0.9], rng.integers(0, 1 << 63, size // 10, np.uint64))
        bits = sum(int(x).bit_count() for x in (near_dedup.parities(a) ^ near_dedup.parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_repeated_ids_and_no_documents(repeated_docs, no_docs):
    assert near_dedup.near_duplicates(repeated_docs).count() == repeated_docs.count()
    assert result(no_docs) == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(7, 7), (29, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 30)}


def test_components_of_stars_need_no_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "stage", lambda df, name: written.append(name) or stage(df, name))
    found = components(spark.createDataFrame([(1, 5), (7, 1), (2, 3), (4, 4)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert written == ["edges"]
