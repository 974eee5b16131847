"""Collocations against plain counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.llm import phrases


def expected(rows, least=30, longest=4, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in candidates.items():
            for length in range(2, len(p)):
                for i in range(len(p) - length + 1):
                    held[p[i : i + length]] = max(held[p[i : i + length]], a)
        ranked = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * held[p] < 80 * a:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def found(docs, **settings):
    rows = phrases.collocations(docs, **settings)
    assert rows.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(map(tuple, rows.collect()))


def made_up_rows(seed):
    """Texts of few words, so that many phrases are frequent, in three languages and none."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcÉé", k=rng.randint(1, 4))) for _ in range(60)] + ["New york city", "a a a a", "x\t y", " ", "\x1f"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for _ in range(150):
        text = "".join(w + rng.choice([" "] * 9 + [". ", "\n", "  ", ",", "\r\n"]) for w in rng.choices(words, weights, k=rng.randint(0, 300)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return [*rows, ("en", None), ("fr", ""), ("fr", "one two"), rows[0], rows[0]]


@pytest.mark.parametrize("sample", [0.0, 0.2, 1.0])
def test_collocations_do_not_depend_on_the_sample(spark, sample, monkeypatch):
    monkeypatch.setattr(phrases, "CHARS_AT_ONCE", 5000)
    rows = made_up_rows(3)
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, n int").repartition(4)
    assert found(docs, sample=sample) == expected(rows)
    assert found(docs, sample=sample, least=5, longest=3, top=10) == expected(rows, 5, 3, 10)


def test_a_full_bit_array_only_counts_more(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BITS", 1 << 15)
    real = phrases.phrase_bits
    monkeypatch.setattr(phrases, "phrase_bits", lambda x: real(x) | np.uint8(0b10110111))
    rows = made_up_rows(5)
    assert found(spark.createDataFrame(rows, "lang string, text string").repartition(3)) == expected(rows)


def test_empty_tables_have_no_phrases(spark, no_docs):
    assert found(no_docs, lang_col="group") == []


def test_the_score_is_exact_beyond_64_bits(spark, no_docs, monkeypatch):
    """Made-up counts whose product does not fit a long."""
    a = 5_000_000_000_001
    rows = [("en", None, 4 * a), ("en", "p", a + 1), ("en", "q", a), ("en", "p q", a)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, n long"))
    assert found(no_docs, lang_col="group") == [("en", 1, "p q", a, a + 1, a, 4 * a, 2_000_000 * a // (2 * a + 1))]
