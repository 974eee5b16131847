"""Spelling variants against plain comparisons of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlens.llm import spelling
from tests.llm.conftest import make_docs


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, letters=6, least=5, ratio=5):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        form = form if form and counts[form] >= ratio * n else None
        rows[word] = (form, n, len(near), counts.get(form))
    out = []
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.append((word, form, root, n, n_near, form_n))
    return sorted(out)


def found(docs, **settings):
    rows = spelling.spelling_variants(docs, **settings)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("partitions", ["2", "13"])
def test_variants_of_made_up_words(spark, partitions):
    """Words over a small alphabet, so that many are near, with runs of equal letters."""
    rng = random.Random(4)
    words = list({"".join(rng.choices("abÀé", k=rng.randint(3, 7))) for _ in range(600)})
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(60)]
    texts += [None, "", "Straßen, STRASSEN 12", "x" * 40_000]
    docs = make_docs(spark, list(enumerate(texts))).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert found(docs, letters=3, least=2, ratio=2) == expected(texts, 3, 2, 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("docs", ["repeated_docs", "no_docs"])
def test_variants_of_odd_texts(request, docs):
    docs = request.getfixturevalue(docs)
    assert found(docs, letters=2, least=1) == expected([r.text for r in docs.collect()], 2, 1)


def test_forms_are_followed_to_the_root(spark):
    # made-up misspellings of misspellings
    text = "colour " * 500 + "colours " * 90 + "coloours " * 10 + "harbour " * 7
    rows = {r[0]: r[1:] for r in found(make_docs(spark, [(1, text)]))}
    assert rows["coloours"] == ("colours", "colour", 10, 1, 90)
    assert rows["harbour"] == (None, "harbour", 7, 0, None)


def test_nodes_are_the_distinct_prefixes_whatever_the_blocks():
    words = sorted({"".join(random.Random(i).choices("ab", k=i % 7)) for i in range(300)} | {"b" * 50, "b" * 51})
    for size in (1, 2, 5, 1000):
        blocks = [words[i : i + size] for i in range(0, len(words), size)]
        lasts = [b[-1] for b in blocks]
        nodes = {}
        for i, block in enumerate(blocks):
            for word, numbers in zip(block, spelling._number_block(i, block, lasts)):
                for depth, node in enumerate(numbers):
                    assert nodes.setdefault(word[:depth], node) == node
        assert len(set(nodes.values())) == len(nodes)
