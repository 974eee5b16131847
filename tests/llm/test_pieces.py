"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketlens.llm import pieces as pc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces(spark):
    return pc.read_pieces(spark, MODEL)


@pytest.fixture(scope="module")
def encoder(pieces):
    return pc.PieceEncoder(pieces)


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("docs", ["odd_docs", "repeated_docs", "no_docs"])
def test_round_trip_equals_the_library(request, docs, pieces, library):
    docs = request.getfixturevalue(docs)
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        want.append((str(r.doc_id), ids, library.decode(ids)))
    rows = pc.decode(pc.encode(docs, pieces), pieces).collect()
    assert sorted((str(r.doc_id), ids_of(r.ids), bytes(r.bytes).decode()) for r in rows) == sorted(want)


@settings(max_examples=2000, deadline=None)
@given(st.one_of(st.text(max_size=30), st.text(alphabet=" ▁aeinrst.,;\n\r\t(){}=0123日é", max_size=60)))
def test_any_text_encodes_as_in_the_library(encoder, pieces, library, text):
    ids = library.encode(text, add_bos=True, add_eos=True)
    assert ids_of(encoder.encode(text)) == ids
    assert pc.decode_ids(encoder.encode(text), pieces.texts).decode() == library.decode(ids)


@pytest.mark.parametrize("alphabet", ["a", " ", "ab", "-=", "aeinrst"])
def test_long_runs_without_a_place_to_cut(encoder, library, alphabet):
    text = "".join(random.Random(2).choices(alphabet, k=20_000))
    assert ids_of(encoder.encode(text)) == library.encode(text, add_bos=True, add_eos=True)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 31_999), max_size=12))
def test_any_ids_decode_as_in_the_library(pieces, library, ids):
    """Also ids of bytes that are no valid UTF-8 together."""
    assert pc.decode_ids(np.array(ids, "<u4").tobytes(), pieces.texts).decode() == library.decode(ids)


def test_texts_cut_nowhere_when_pieces_hold_inner_spaces(pieces, library):
    """A made-up vocabulary with one more piece that spans a space."""
    changed = pieces._replace(texts=[*pieces.texts, "a▁b"], scores={**pieces.scores, "a▁b": -1e9})
    assert pc.PieceEncoder(changed)._cut.findall("▁a▁b") == ["▁a▁b"]
