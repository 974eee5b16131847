"""Shards are equally large, hold equal texts together and number their documents."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from marketlens.llm.shards import assign_shards
from tests.llm.conftest import make_docs


def test_shards_hold_every_document_once(odd_docs):
    rows = assign_shards(odd_docs, 4).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_balanced_and_copies_stay_together(spark):
    texts = [f"text {i % 3000} " + "word " * (i % 3000 % 50) for i in range(4000)]
    rows = assign_shards(make_docs(spark, enumerate(texts)), 8).collect()
    sizes, counts, places = Counter(), Counter(), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r["size"]
        counts[r.shard] += 1
        places[texts[r.doc_id]].add(r.shard)
    assert max(sizes.values()) < 1.001 * min(sizes.values())
    assert max(counts.values()) < 1.1 * min(counts.values())
    assert all(len(p) == 1 for p in places.values())


def test_text_with_a_third_of_all_rows_is_split(spark):
    texts = ["the same text " * 5 if i % 3 == 0 else f"text {i} " * 6 for i in range(3000)]
    sizes = Counter()
    for r in assign_shards(make_docs(spark, enumerate(texts)), 8).collect():
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_large_groups_of_copies_stay_whole_where_they_fit(spark):
    """One text has nearly a shard of copies, one half a shard and one two and a half shards."""
    copies = {"most of a shard": 450, "half of a shard": 250, "more than 2 shards": 1250}
    texts = [t for t, n in copies.items() for _ in range(n)]
    texts += [f"{i:04} and another one" for i in range(4000 - len(texts))]
    sizes, places = Counter(), defaultdict(set)
    for r in assign_shards(make_docs(spark, enumerate(texts)), 8).collect():
        sizes[r.shard] += r["size"]
        places[texts[r.doc_id]].add(r.shard)
    assert {t: len(places[t]) for t in copies} == {"most of a shard": 1, "half of a shard": 1, "more than 2 shards": 3}
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_repeated_rows_and_no_rows(repeated_docs, no_docs):
    assert assign_shards(repeated_docs, 3).count() == repeated_docs.count()
    assert assign_shards(no_docs, 3).count() == 0
