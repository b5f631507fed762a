"""Byte-level BPE vocabularies, and the split of a text into pieces that encode on their own."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import regex

# White space as Unicode defines it.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_split = regex.compile(SPLIT_PATTERN)
_loose_space = re.compile(r" (?:\s|$)")
_tight_space = re.compile(r" (?=\S)")
MAX_CACHED_PIECES = 250_000


def default_tokenizer_path() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Tokens by bytes, merges by rank, and special tokens, read from a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        told = json.loads(tokenizer_json)
        byte_of = printable_bytes()
        self.ids = {bytes(byte_of[c] for c in token): k for token, k in told["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        self.merges = [tuple(bytes(byte_of[c] for c in part) for part in pair) for pair in pairs]
        self.special = {t["content"]: t["id"] for t in told.get("added_tokens", []) if t["special"]}
        self.token_bytes = {k: token for token, k in self.ids.items()}
        self.token_bytes |= {k: text.encode() for text, k in self.special.items()}


def pretokens(text: str) -> list[str]:
    """The parts of a text that BPE merges separately."""
    return _split.findall(text)


class Pieces(dict):
    """Encoded pieces by their text; a missing one is encoded, and a full table starts anew."""

    def __init__(self, encode: Callable[[str], bytes], lead: str = ""):
        super().__init__()
        self.encode, self.lead = encode, lead

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        ids = self.encode(self.lead + piece)
        if len(piece) <= 100:
            self[piece] = ids
        return ids


class TextEncoder:
    """Encode whole texts piece by piece, remembering the pieces that come again.

    A space before a visible character always begins a new pretoken, so the text between two
    such spaces encodes the same wherever it stands. ``encode_piece`` gives the ids of one
    piece as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], special: dict[str, int]):
        self.first = Pieces(encode_piece)
        self.spaced = Pieces(encode_piece, " ")
        self.special = {text: token.to_bytes(4, "little") for text, token in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.cut is None or not self.cut.search(text):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.cut.split(text))

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        pieces = _tight_space.split(text) if _loose_space.search(text) else text.split(" ")
        head = self.first[pieces[0]] if pieces[0] else b""
        return head + b"".join(map(self.spaced.__getitem__, pieces[1:]))
