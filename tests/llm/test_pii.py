"""Personal data against Python's regular expressions. All identifiers here are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import pii
from tests.llm.conftest import make_docs

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(f"{k}:{start}:{end}" for start, _, end, k in sorted(found))


TEXTS = [
    "write to jo.doe+x@mail.example.org, or a@b.c_d@e.f.g and x@y@z.com. 😀 né@x.fr @a.b a@b..c",
    "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.004 10.0.0.256 é192.168.0.1",
    "4785 3805-9239 1139 4111111111111111 4111111111111112 12345678901234567890 0 1 2",
    "+1 (555) 010-0199 +44.20.7946.0958 +12 +1555 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "+4111111111111111@card.example 1.1.1.1@x.y",
    "1 " * 20_000,
    "a." * 20_000 + "@" + "b." * 20_000 + "c",
    "7" * 50_000,
]


@pytest.mark.parametrize("docs", ["odd_docs", "repeated_docs", "no_docs"])
def test_odd_documents(request, docs):
    docs = request.getfixturevalue(docs)
    rows = pii.personal_data(docs).select("doc_id", pii.written("base")).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(str((r.doc_id, brute_force(r.text))) for r in docs.collect())


def test_fixed_patterns(spark):
    rows = pii.personal_data(make_docs(spark, enumerate(TEXTS))).select("doc_id", pii.written("base")).collect()
    assert dict(map(tuple, rows)) == {i: brute_force(t) for i, t in enumerate(TEXTS)}


def test_contexts_reveal_unseen_identifiers(spark):
    texts = [f"some words {i}, call us at +1 555 010 0{i:03} today" for i in range(40)]
    texts += ["please call us at 0555-0100-77 today", "the part number is 0555-0100-78 today"]
    rows = pii.personal_data(make_docs(spark, enumerate(texts))).where("doc_id >= 40").select("doc_id", pii.written("spans")).collect()
    start = texts[40].index("0555")
    assert dict(map(tuple, rows)) == {40: f"context:{start}:{start + 12}", 41: ""}


def test_contexts_reveal_identifiers_with_spaces_and_short_ones(spark):
    values = ["0171 555 0199", "(0171) 555-0199", "0171 (555) 0199", "DE89 3704 0044 0532 0130 00", "GB33 BUKB 2020 1555 5555 55", "AB123456"]
    texts = [f"{v}{end}" for v in values for end in (" today", ". Then", " or 1.2.3.4", " 2nd floor")]
    docs = [*texts, *[f"+1 555 010 0{i:03} today" for i in range(200)]]
    rows = pii.personal_data(make_docs(spark, [(i, f"call us at {t}") for i, t in enumerate(docs)]))
    found = {r.doc_id: [x.value for x in r.spans if x.kind == "context"] for r in rows.where(f"doc_id < {len(texts)}").collect()}
    assert found == {i: [values[i // 4]] for i in range(len(texts))}


def test_discovered_identifiers_reveal_further_contexts(spark):
    """Member numbers are first found after "call", then show that "member" stands before others."""
    texts = [f"please call +1 555 010 0{i:03}" for i in range(100)]
    texts += [f"please call MX-77{i:03}-A or ask for member MX-77{i:03}-A" for i in range(10)]
    texts += ["ask for member QY-12345-B", "the part is QY-12345-C"]
    rows = pii.personal_data(make_docs(spark, enumerate(texts))).where("doc_id >= 110").collect()
    assert {r.doc_id: [x.value for x in r.spans] for r in rows} == {110: ["QY-12345-B"], 111: []}


def test_redaction(spark):
    docs = make_docs(spark, [(1, "é a@b.cd, 1.2.3.4!"), (2, None), (3, "none"), (4, "1.1.1.1@x.y z")])
    found = docs.select("doc_id", "text").join(pii.personal_data(docs), "doc_id")
    rows = found.select("doc_id", pii.redact(F.col("text"), F.col("spans"))).collect()
    assert dict(map(tuple, rows)) == {1: "é <email>, <ip>!", 2: None, 3: "none", 4: "<email> z"}
