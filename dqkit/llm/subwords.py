"""Subword ids of texts, word by word, with a memory of words already seen."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Words the rank encoder handles: printable ASCII and the letters of Latin-1, where normalising is plain lower-casing.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_WORD_END = "</w>"
_REMEMBERED = 250_000


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file, read on the driver so that executors need no such file.

    ``folder`` defaults to the one the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordEncoder(dict):
    """Ids of white-space-separated words, as bytes of little-endian unsigned 16-bit numbers.

    For a lower-casing BPE vocabulary with word ends, whose tokens never span
    white space: the ids of a text are those of its words in a row. Common
    words are looked up; new ones made of plain characters go through the same
    merges in rank form, which is an order of magnitude faster, and all others
    through the tokenizer itself.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        special = {t["content"] for t in json.loads(spec)["added_tokens"]}
        byte_of, ranks = _byte_of(), {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                end = token.endswith(_WORD_END)
                ranks[bytes(byte_of[c] for c in (token[: -len(_WORD_END)] if end else token)) + b"\0" * end] = number
        self.ranks = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if _PLAIN.fullmatch(text) and "<|" not in text:
            ids = self.ranks.encode_ordinary("\0 ".join(_PIECES.findall(text.lower())) + "\0")
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found = np.array(ids, "<u2").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


_encoders: dict[int, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer, made once per Python process."""
    if hash(spec) not in _encoders:
        _encoders[hash(spec)] = WordEncoder(spec)
    return _encoders[hash(spec)]
