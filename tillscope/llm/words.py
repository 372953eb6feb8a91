"""Words of whole texts as numpy arrays: places and 64-bit codes, read straight from Arrow buffers.

Texts of a batch are taken in slices of about 256 KB, so a worker's memory depends on the
longest single text and not on the batch. Words are runs of allowed bytes of the UTF-8 text; as
all separators are ASCII, this is exact for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = 0xD1342543DE82EF95
_INVERSE = pow(_ODD, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Alphabet(NamedTuple):
    """allowed: which bytes belong to words. codes: a random number for each byte, the same for bytes that count as equal."""

    allowed: np.ndarray
    codes: np.ndarray


def alphabet(separators: bytes, lower: bool) -> Alphabet:
    """Words of all bytes but ``separators``; with ``lower``, A-Z count as a-z."""
    allowed = np.ones(256, bool)
    allowed[np.frombuffer(separators, np.uint8)] = False
    codes = _CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    return Alphabet(allowed, codes)


WHITE_SPACE = b"\t\n\v\f\r "
#: Words between white space, as written and in lower case.
SPACED = alphabet(WHITE_SPACE, lower=False)
SPACED_LOWER = alphabet(WHITE_SPACE, lower=True)
#: Runs of ASCII letters, digits and all characters beyond ASCII, in lower case.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


class Texts(NamedTuple):
    """Some neighbouring rows of a batch: their numbers, all their bytes, and where each text begins (one more entry than rows)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in order. starts and ends: bytes; first: number of each text's first word, with one entry more."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def texts(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of a string column of about ``size`` bytes; a longer text makes a slice of its own. NULL is an empty text."""
    if len(column) == 0:
        return
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Texts(slice(at, to), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
    # A worker lives on after its task, and Arrow would keep for it what its largest batches took.
    pa.default_memory_pool().release_unused()


_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        table = np.empty((2, max(n, SLICE_BYTES + 1)), np.uint64)
        table[:, 0] = 1
        table[0, 1:], table[1, 1:] = _ODD, _INVERSE
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Codes whose every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_ODD)
    return x ^ (x >> np.uint64(32))


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for each span of ``values``, equal for equal spans wherever they stand."""
    powers = _power_table(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[0, :len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1, starts] + (ends - starts).astype(np.uint64))


def spans(allowed: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run ends where its text ends."""
    if not len(allowed):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.concatenate(([False], allowed[:-1]))
    before[offsets[:-1][offsets[:-1] < len(allowed)]] = False
    after = np.concatenate((allowed[1:], [False]))
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(allowed & ~before), np.flatnonzero(allowed & ~after) + 1


def words(part: Texts, letters: Alphabet) -> Words:
    starts, ends = spans(letters.allowed[part.data], part.offsets)
    return Words(starts, ends, span_codes(letters.codes[part.data], starts, ends), np.searchsorted(starts, part.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` words and the number of each one's text. A text of fewer words, but not none, is one run."""
    counts = np.diff(found.first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + found.first[text]
    return span_codes(found.codes, starts, np.minimum(starts + size, found.first[text + 1])), text


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text, whose values begin at ``first``."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]
