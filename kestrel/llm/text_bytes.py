"""Words and word hashes of whole Arrow string columns, computed with NumPy over the raw bytes.

A column arrives as one UTF-8 buffer with offsets, so finding and hashing words needs no
Python loop over words. Work goes in slices of a quarter megabyte, which bounds memory
whatever the batch size; one longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
# An odd base has an inverse modulo 2**64, so a hash can be shifted back to its word's start.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20130107).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
# Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LETTERS = _LETTERS[LOWER]
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


@dataclass
class TextSlice:
    """Rows ``first_row`` and up of a column: their bytes, and where each row begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows; a null text counts as empty."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if len(chunk) == 0:
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(chunk))
            cut = offsets[first : last + 1]
            yield TextSlice(row + first, data[cut[0] : cut[-1]], cut - cut[0])
            first = last
        row += len(chunk)


def byte_table(is_word_byte) -> np.ndarray:
    """A 256-entry truth table of the bytes that belong to words."""
    return np.array([bool(is_word_byte(b)) for b in range(256)])


# Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
NOT_BLANK = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())


def word_spans(part: TextSlice, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of words before each row (rows + 1 long)."""
    inside = word_bytes[part.data]
    n = len(inside)
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.searchsorted(starts, part.offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        back = np.full(size, _BASE_INVERSE, np.uint64)
        back[0] = 1
        _powers, _inverse_powers = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverse_powers


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix all 64 bits, so that any part of the result is a hash of its own."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased; equal words get equal hashes anywhere."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_LETTERS[part.data] * powers[: len(part.data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(words: np.ndarray, gaps: tuple[int, ...]) -> np.ndarray:
    """Hash the word at each place together with those ``gaps`` places on (0 is the word itself).

    The result is as much shorter than ``words`` as the largest gap.
    """
    n = len(words) - max(gaps)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, len(gaps), np.uint64)
    for k, gap in enumerate(gaps):
        total += words[gap : gap + n] * np.uint64(((2 * k + 3) * _BASE | 1) % (1 << 64))
    return scramble(total)
