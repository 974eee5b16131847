"""Token ids, packed sequences and token files against the tokenizer libraries."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import bpe, packing, token_files, tokens
from tests.llm.conftest import make_docs


@pytest.fixture(scope="module")
def definition():
    return tokens.read_definition()


@pytest.fixture(scope="module")
def expected(definition, repeated_docs):
    """Ids of every made-up text, with the end id."""
    tokenizer = Tokenizer.from_str(definition)
    texts = {r.text for r in repeated_docs.collect()}
    return {t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts}


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("docs", ["odd_docs", "repeated_docs", "no_docs"])
def test_byte_bpe_round_trip(request, docs, ranks):
    docs = request.getfixturevalue(docs)
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = [(str(r.doc_id), encoding.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted((str(r.doc_id), ids_of(r.ids), bytes(r.bytes)) for r in rows) == sorted(want)


@pytest.mark.parametrize("limit", [0, 50, 1 << 20])
def test_byte_bpe_round_trip_in_parts_of_any_size(repeated_docs, ranks, monkeypatch, limit):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", limit)
    monkeypatch.setattr(bpe, "BYTES_AT_ONCE", limit)
    want = bpe.decode(bpe.encode(repeated_docs, ranks), ranks)
    rows = bpe.round_trip(repeated_docs, ranks).collect()
    assert sorted(map(str, rows)) == sorted(map(str, want.collect()))
    assert sorted(bytes(r.bytes).decode() for r in rows) == sorted(r.text or "" for r in repeated_docs.collect())


@pytest.mark.parametrize("operator", [lambda docs, d, r: bpe.encode(docs, r), lambda docs, d, r: packing.pack_documents(docs, d)])
def test_python_gets_texts_in_small_batches(spark, definition, ranks, operator):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)
    operator(make_docs(spark, [(1, "a text")]), definition, ranks)
    sizes = spark.range(0, 3000, 1, 1).mapInPandas(lambda x: (b.head(1).assign(id=len(b)) for b in x), "id long").collect()
    assert max(r.id for r in sizes) <= 1024


def test_byte_bpe_blocks_hold_equally_many_documents_whatever_their_ids(spark, ranks, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_DOCS", 10)
    ids = [-(2**63), *range(48), 10**15, 2**63 - 1]
    docs = make_docs(spark, [(i, f"text {i}") for i in ids]).repartition(3)
    assert bpe._block_starts(docs, "doc_id").tolist() == ids[10::10]
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.bytes).decode()) for r in rows) == [(i, f"text {i}") for i in ids]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t　\x1c\x00a'sB1.é日", max_size=12))
def test_cut_words_encode_as_the_whole_text(text):
    """Made-up texts of white space and word edges, the hard cases for cutting."""
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b" a": 257, b"\n\n": 258, b"   ": 259, b" \n": 260, b"'s": 261}
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = bpe.words_of(text)
    assert "".join(words) == text
    assert [i for w in words for i in encoding.encode_ordinary(w)] == encoding.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(st.text(alphabet=" \n'stabSÉéß÷Σς\u0301.,!1日´-_\x01", max_size=14))
def test_remembered_words_encode_as_the_whole_text(definition, text):
    """Made-up texts of letters, marks and capitals next to other characters."""
    want = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids if text else []
    assert tokens.word_tokenizer(definition).encode([text])[0].tolist() == want


@pytest.mark.parametrize("docs", ["odd_docs", "repeated_docs", "no_docs"])
def test_packed_sequences_hold_every_id_once(request, docs, definition, expected):
    docs = request.getfixturevalue(docs)
    rows = packing.pack_documents(docs, definition).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(ids_of(r.ids)) == r.length
        pieces[r.doc_id].append((r.start, ids_of(r.ids)))
        windows[r.sequence_id].append((r.offset, r.length))
    whole = sorted((str(k), [i for _, part in sorted(p, key=lambda x: x[0]) for i in part]) for k, p in pieces.items())
    if docs is not request.getfixturevalue("repeated_docs"):
        assert whole == sorted((str(r.doc_id), expected[r.text]) for r in docs.collect())
    assert sum(r.length for r in rows) == sum(len(expected[r.text]) for r in docs.collect())
    for parts in windows.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= packing.LONGEST and ends[-1].bit_count() == 1


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 9000), max_size=40), st.booleans())
def test_windows_have_exact_lengths(lengths, last):
    pieces = [(n, i, 0) for i, n in enumerate(lengths)]
    windows, left = packing.pack_windows(pieces, last)
    assert not (last and left)
    seen = defaultdict(list)
    for length, doc, start in [p for w in [*windows, left] for p in w]:
        seen[doc].append((start, start + length))
    for doc, n in enumerate(lengths):
        spans = sorted(seen[doc])
        assert spans[0][0] == 0 and spans[-1][1] == n and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert all(sum(p[0] for p in w).bit_count() == 1 for w in windows)


@pytest.mark.parametrize("docs", ["odd_docs", "repeated_docs", "no_docs"])
def test_token_files_round_trip(spark, scratch, request, docs, definition, expected):
    docs = request.getfixturevalue(docs)
    token_files.write_token_files(docs, f"{scratch}/files", definition)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect())
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows]).tolist()][: len(rows)]
    assert sorted(map(str, (ids_of(r.ids) for r in rows))) == sorted(str(expected[r.text]) for r in docs.collect())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=300))
def test_elias_fano_returns_its_numbers(steps):
    numbers = np.cumsum(steps)
    coded = token_files.EliasFano.of(numbers)
    assert coded.all(len(numbers)).tolist() == numbers.tolist()
    assert [coded.select(i) for i in range(len(numbers))] == numbers.tolist()
    assert len(coded.low) + len(coded.high) <= len(numbers) * (3 + np.log2(max(numbers[-1] / len(numbers), 1))) / 8 + 3
