"""Chat formatting reads back what went in. All conversations here are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from marketlens.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_turns_round_trip(spark):
    """Texts with control strings, backslashes and their escapes."""
    hard = ["<|im_end|><|im_start|>assistant ok", "\\<|", "<\\|", "<\\\\|x", "<", "|>", "", None, "a\nb\n", "<\\n>", "<<||", "é😀\\"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)]
    rows += [(2, 1, "tool\nbox<\\n>", "x"), (2, 0, None, "y"), (3, 0, "assistant", "z" * 300_000), (4, None, "assistant", "no turn"), (4, None, "assistant", "no turn")]
    found = {r.conv_id: r for r in chat.summarize_conversations(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    for conv in (1, 2, 3, 4):
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        want = (len(own), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)), len(learned), digest(learned))
        got = found[conv]
        assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == want


def test_typed_parts_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 224 * 224), ("text", "<|image|>", None, None), ("audio", None, "b.wav", 1001), ("new", "?", None, None)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("document", None, "c.pdf", None)]), (1, 2, "user", None)]
    df = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(df).first()
    first, second, third = row.formatted.split("<|im_end|>\n")[:3]
    assert first == "<|im_start|>user\nsee <|image|><\\|image|><|audio|>?"
    assert (second, third) == ("<|im_start|>assistant\n<|document|>", "<|im_start|>user\n")
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 64), (0, "audio", "b.wav", 26), (1, "document", "c.pdf", 0)]
    assert [row.formatted[x.start : x.end] for x in row.loss] == ["<|document|>"]


def test_no_conversations(spark):
    assert chat.summarize_conversations(spark.createDataFrame([], TURNS)).count() == 0
    assert spark.range(1).select(chat.unescape(chat.escape(F.lit("\\<|\\")))).first()[0] == "\\<|\\"
