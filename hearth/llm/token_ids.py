"""Token ids of whole texts, as bytes of little-endian unsigned 32-bit ids.

A byte-level tokenizer starts a new token at every space that a visible
character follows, so the ids of a text are the ids of its words joined.
A worker remembers the ids of the words it has met and asks the tokenizer
only about new ones, which makes long runs several times cheaper than
encoding every text from its first character.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

#: Words a worker remembers within a task, about 150 bytes each, and how many
#: of them it keeps for its next one: the first it met, which are the frequent ones.
REMEMBERED_WORDS, KEPT_WORDS = 600_000, 150_000
#: Longer words are encoded each time rather than remembered.
REMEMBERED_CHARS = 64

#: Marks that end a word and are a unit of their own behind letters.
_ENDS = frozenset(".,;:!?")
_SPACE_RUN = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")


def read_spec(path: str) -> str:
    """The content of a tokenizer file, read where the job is started and
    sent along with the tasks, so that workers need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _splits_at_spaces(spec: dict) -> bool:
    pre = spec.get("pre_tokenizer") or {}
    return (pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
            and pre.get("use_regex", True) and not spec.get("normalizer"))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Word after a space -> ids as bytes; encodes a word when first met."""

    def __init__(self, tokenizer):
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._space = self._bytes.pre_tokenize_str(" ")[0][0]
        self._ends = {mark: self.plain(mark) for mark in _ENDS}

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            # Letters after a space are one unit, which goes straight to the model.
            # There a space is written as its own letter, and so is every other byte.
            unit = self._space + word if word.isascii() else self._bytes.pre_tokenize_str(" " + word)[0][0]
            ids = _packed([token.id for token in self._model.tokenize(unit)])
        elif word[-1:] in _ENDS and word[:-1].isalpha():
            ids = self[word[:-1]] + self._ends[word[-1]]
        else:
            ids = self.plain(" " + word)
        if len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids

    def plain(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def shrink(self) -> None:
        first = list(islice(self.items(), KEPT_WORDS))
        self.clear()
        self.update(first)


class TextEncoder:
    """Encodes texts with a tokenizer given by the content of its file.

    A special token's name in a text becomes that token, as the tokenizer does
    by itself; with ``names_as_text`` it is text like any other, so that a
    document can't forge an end mark. NULL and empty texts have no ids.
    """

    def __init__(self, spec: str, names_as_text: bool = False):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.encode_special_tokens = names_as_text
        self._by_word = _splits_at_spaces(json.loads(spec))
        self._words = _Words(tokenizer)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._by_word:
            return self._words.plain(text)
        if _SPACE_RUN.search(text):
            first, *rest = _WORD_START.split(text)
        else:
            first, *rest = text.split(" ")
        if len(self._words) > REMEMBERED_WORDS:
            self._words.shrink()
        head = self._words.plain(first) if first else b""
        return head + b"".join(map(self._words.__getitem__, rest))


    def shrink(self) -> None:
        """Lets go of all but the words met first."""
        if len(self._words) > KEPT_WORDS:
            self._words.shrink()


_ENCODERS: dict[tuple[int, bool], TextEncoder] = {}


@contextmanager
def encoder(spec: str, names_as_text: bool = False) -> Iterator[TextEncoder]:
    """The worker's encoder for a tokenizer, built once per process and lent to one task at a time."""
    key = hash(spec), names_as_text
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(spec, names_as_text)
    try:
        yield _ENCODERS[key]
    finally:
        _ENCODERS[key].shrink()
