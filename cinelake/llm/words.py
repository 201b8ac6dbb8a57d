"""Words and word n-grams of Arrow text batches as 64-bit hashes, computed column-wise.

A text column is one byte buffer.  Word bounds come from byte classes, and the hash of a
word is a difference of running sums over that buffer, so no Python code runs per row or
per word.  Hashes depend on the word's bytes alone: they are equal in every task, batch
and run, and can be shuffled, joined and stored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_ODD))

# A word runs between ASCII white space.
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
BETWEEN_SPACES = ~_SPACES
# A word is made of ASCII letters and digits and of all characters beyond ASCII.
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = _ALNUM[128:] = True
LETTERS_AND_DIGITS = _ALNUM


class Words(NamedTuple):
    """The words of a run of rows, in order."""

    row: np.ndarray  # the row of each word
    start: np.ndarray  # its first byte in `data`
    end: np.ndarray
    hash: np.ndarray
    counts: np.ndarray  # words of each row
    first: np.ndarray  # index of each row's first word
    data: np.ndarray  # the rows' bytes
    row_start: np.ndarray  # each row's first byte


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        base = _ODD if which == "up" else pow(_ODD, -1, 1 << 64)
        steps = np.full(max(n, 1 << 20), base & _MASK, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def text_runs(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) for runs of whole texts of about `size` bytes, at least one row each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    begin = np.cumsum(lengths) - lengths
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(begin, begin[low] + size)))
        yield low, texts.slice(low, high - low)
        low = high


def byte_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text array; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """A hash of the bytes start..end of every span; `fold` takes A-Z for a-z."""
    values = _BYTE_VALUES[FOLDED] if fold else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", len(data) + 1)[start])


def split_words(texts: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES, fold: bool = True) -> Words:
    """The words of every row: runs of `word_bytes`, hashed by span_hashes."""
    data, at = byte_rows(texts)
    inside = word_bytes[data]
    filled = at[1:] > at[:-1]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge, last = at[:-1][filled], at[1:][filled] - 1
    opens[edge], closes[last] = inside[edge], inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    counts = np.diff(np.searchsorted(start, at))
    hashed = span_hashes(data, start, end, fold)
    return Words(np.repeat(np.arange(len(at) - 1), counts), start, end, hashed, counts, np.cumsum(counts) - counts, data, at[:-1])


def take_runs(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs values[first : first + length], one after the other."""
    ends = np.cumsum(length)
    step = np.arange(ends[-1] if len(ends) else 0)
    return values[step + np.repeat(first - (ends - length), length)]


def gram_hashes(words: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of every run of `n` words within one row."""
    size = max(len(words) - n + 1, 0)
    total = np.zeros(size, np.uint64)
    factor = 1
    for k in range(n):
        factor = factor * 0xD1342543DE82EF95 & _MASK
        total += words[k : k + size] * np.uint64(factor)
    at = np.flatnonzero(row[:size] == row[n - 1 : n - 1 + size]) if size else np.zeros(0, np.int64)
    return at, mix(total[at])
