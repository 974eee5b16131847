"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm.tokens import read_definition
from tests.llm.conftest import rows_moved

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], COLUMNS)


def test_stages_keep_clean_documents(spark, scratch):
    clean = [(i, " ".join(f"word{i * j % 97}x{j}" for j in range(1, 60))) for i in range(2, 40)]
    toxic = [(i, f"a{i} snarfle b{i} grumpish c{i} snarfle d{i}") for i in range(100, 130)]
    odd = [(200, clean[0][1]), (201, clean[1][1] + " tail"), (202, None), (None, "no id"), (203, "mail me at a@b.cd please"), (203, "same id"), (203, "same id")]
    documents(spark, clean + toxic + odd).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= 100)) for i, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = corpus_pipeline.documents(spark, scratch)
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, scratch), "test")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    kept = sorted(map(str, ((r.doc_id, r.text) for r in docs.collect())))
    want = [*clean[1:], (200, clean[0][1]), (202, None), (None, "no id"), (203, "mail me at <email> please"), (203, "same id")]
    assert kept == sorted(map(str, want))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    tokenizer = Tokenizer.from_str(read_definition())
    tokens = sum(len(tokenizer.encode(t or "").ids) + 1 for _, t in want)
    assert sum(len(np.frombuffer(r.ids, "<u4")) for r in packed) == tokens


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES[:-1]], ids=lambda s: s.__name__)
def test_stages_take_empty_tables_and_keep_columns_named_as_their_own(spark, scratch, step):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    schema = "doc_id long, text string, toxicity string, spans int, kept boolean, _row string"
    rows = [(1, "mail a@b.cd or call", "mine", 5, False, "r"), (2, None, None, 6, None, None)]
    done = step(spark, spark.createDataFrame(rows, schema), scratch)
    assert done.columns == ["doc_id", "text", "toxicity", "spans", "kept", "_row"]
    assert sorted(r[2:] for r in done.collect() if r.doc_id == 1) == [rows[0][2:]]
    assert done.count() == 2
    assert step(spark, spark.createDataFrame([], schema), scratch).collect() == []


@pytest.mark.parametrize("step", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.redact_personal_data])
def test_stages_leave_unchanged_documents_where_they_are(spark, scratch, no_broadcasts, step):
    """Made-up texts, of which two are equal and hold an address."""
    texts = [f"a{i} b{i} c{i} d{i} e{i} f{i}" for i in range(2000)] + ["write to a@b.cd for more of this"] * 2
    documents(spark, list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    assert rows_moved(step(spark, corpus_pipeline.documents(spark, scratch), scratch)) < 200
