"""Split batches of texts into words and hash them, as whole NumPy arrays.

A word is a run of bytes of one class, other than the class 0 of separators.  All separators used
here are ASCII, so the runs are the same whether a text is read as characters or as UTF-8 bytes.
Hashes are 64 bits wide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words between ASCII white space.
WHITE_SPACE = np.ones(256, np.uint8)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = 0

#: Words of digits, letters and everything beyond ASCII.
PUNCTUATION = np.ones(256, np.uint8)
PUNCTUATION[:128] = [chr(c).isalnum() for c in range(128)]

#: Words as above, and runs of punctuation as words of their own.
TOKENS = np.where(PUNCTUATION == 1, 1, 2 * WHITE_SPACE).astype(np.uint8)

_PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; sorting is much faster here than np.unique's hash table."""
    keys = np.sort(keys)
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first]


@dataclass
class Words:
    """The words of a batch: hash, row of the text, and first and last-plus-one byte in `data`."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    n_rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)


def split_words(texts: pa.Array, classes: np.ndarray = WHITE_SPACE, fold: bool = True) -> Words:
    """The words of every text in order; a null text has none.  `fold` hashes A-Z as a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & (kind > 0))
    ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Words(hash_runs(data, starts, ends, _FOLDED if fold else _BYTE), rows, starts, ends, data, n)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """A hash of data[start:end] for each run; memory stays bounded however many runs there are."""
    power = np.cumprod(np.full(int((ends - starts).max(initial=0)) + 1, _STEP, np.uint64))
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _PIECE, side="right")))
        lengths = ends[a:b] - starts[a:b]
        ahead = np.cumsum(lengths) - lengths
        inner = np.arange(int(lengths.sum())) - np.repeat(ahead, lengths)
        taken = data[inner + np.repeat(starts[a:b], lengths)]
        out[a:b] = np.add.reduceat(values[taken] * power[inner], ahead)
        a = b
    return mix(out)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of `n` words within one text; overlaps included."""
    count = max(0, len(words.hashes) - n + 1)
    h = np.zeros(count, np.uint64)
    for k in range(n):
        h = mix(h + words.hashes[k : k + count]) * _STEP
    whole = words.rows[:count] == words.rows[n - 1 : n - 1 + count]
    return h[whole], words.rows[:count][whole]
