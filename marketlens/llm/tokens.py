"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once per task."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable

import numpy as np

from marketlens.llm.common import kept

WORDS_KEPT = 600_000
WORDS_AT_ONCE = 1000
MARK = "\x01"
_LETTERS = "a-zÀ-ÖØ-öø-ÿ"
_PARTS = re.compile(f"[{_LETTERS}]+|[^ {_LETTERS}][^ ]*")
_OTHER = re.compile(f"[^\\x00-\\x7f{_LETTERS}]")


class WordTokenizer:
    """Encodes texts with a tokenizer whose tokens never span white space.

    Words between ASCII spaces and line ends are remembered, since most texts repeat them. If the
    tokenizer takes capitals as small letters, and letters apart from what follows them, so are
    the words remembered, which leaves fewer to encode.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        mark = self._tokenizer.encode(MARK, add_special_tokens=False).ids
        self._mark = mark[0] if len(mark) == 1 else None
        same = lambda pairs: all(a.tolist() == b.tolist() for a, b in zip(*map(self._encode_each, zip(*pairs))))
        others = string.digits + string.punctuation
        self._folds = same([(f"x{c}x", f"x{c.lower()}x") for c in string.ascii_uppercase])
        self._parts = self._folds and same([(f"ab{c}s{c}", f"ab {c}s{c}") for c in others])

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoding many as one text with a mark after each."""
        alone = words if self._mark is None else [w for w in words if MARK in w]
        self._known.update((word, ids.tobytes()) for word, ids in zip(alone, self._encode_each(alone)))
        words = [w for w in words if w not in self._known]
        groups = [words[i : i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        texts = ["".join(f"{word} {MARK} " for word in group) for group in groups]
        for group, ids in zip(groups, self._encode_each(texts)):
            ends, data = (np.flatnonzero(ids == self._mark) * 4).tolist(), ids.tobytes()
            starts = [0, *[end + 4 for end in ends]]
            self._known.update((word, data[a:b]) for word, a, b in zip(group, starts, ends))

    def _words(self, text: str) -> list[str]:
        text = text.replace("\n", " ")
        if self._folds:
            text = text.encode().lower().decode()  # A-Z only
        # Letters and marks of other scripts could belong to the letters before them.
        return text.split(" ") if not self._parts or _OTHER.search(text) else _PARTS.findall(text)

    def encode(self, texts: Iterable[str | None], end: int | None = None) -> list[np.ndarray]:
        """Ids (uint32) of each text, followed by ``end`` when given; NULL counts as empty."""
        last = b"" if end is None else np.array([end], "<u4").tobytes()
        words = [self._words(text) if text else [] for text in texts]
        if len(self._known) > WORDS_KEPT:
            self._known.clear()
        self._learn(list(set().union(*words).difference(self._known)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, w)) + last, "<u4") for w in words]


def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer for a definition (the JSON text of its file), kept for later tasks."""
    return kept(definition, lambda: WordTokenizer(definition))


def read_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file (default: the word-level BPE below $TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
