"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from array import array

import tiktoken

#: How the vocabulary splits texts before merging: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Text that the vocabulary takes as one token, wherever it stands.
SPECIAL = {"<|endoftext|>": 50256}
#: Words whose ids a worker remembers before it starts anew; about 150 MB.
REMEMBERED = 600_000


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file of ``folder`` (default: the one TOKENIZER_DIR names), read once, to be sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class _Odd(Exception):
    """A text has white space next to a blank, so its words can't be encoded one by one."""


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids.

    A blank between two other characters always begins a token. So a text is
    cut there, and the ids of each word with its blank are remembered.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(x): int(y) for x, y in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Odd
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def _ids(self, text: str) -> bytes:
        if any(x in text for x in SPECIAL):
            return array("I", self._encoding.encode(text, allowed_special="all", disallowed_special=())).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def ids(self, text: str) -> bytes:
        first, blank, rest = text.partition(" ")
        if not blank or not first or first[-1].isspace():
            return self._ids(text)
        try:
            return self._ids(first) + b"".join(map(self.__getitem__, rest.split(" ")))
        except _Odd:
            return self._ids(text)


_encoders: dict[int, Encoder] = {}


def encoder(ranks: bytes) -> Encoder:
    """The worker's encoder for a vocabulary; it lives on between tasks, with what it remembers."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders[key] = Encoder(ranks)
    return _encoders[key]
