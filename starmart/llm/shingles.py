"""Word shingles of documents, and signatures that any two similar shingle sets share.

Sets A and B are similar if 100 * |A & B| >= percent * |A | B|.  Seen from the empty set as a pivot, |A| is
A's distance under the symmetric difference, so by the triangle inequality similar sets have sizes in
the same or the next band.  Within a band at most `d` shingles tell them apart.  Cut by hash into `d` + 1 parts and a few
spare ones, similar sets therefore agree exactly on more parts than there are spare ones, and one
signature per non-empty part finds them unless more parts than the spare ones are empty.  A set with
so many empty parts is cut again by another hash, until a cut is good; two sets meet under the first
cut that is good for either.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from starmart.llm.words import distinct, mix, ngrams, split_words

#: Words of a shingle, unless told otherwise.
SHINGLE = 4
#: Similar means an intersection of at least this percentage of the union, unless told otherwise.
PERCENT = 85

_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _bands(percent: int) -> np.ndarray:
    """Lowest set size of each band; two neighbouring bands hold all sizes that can be similar."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


@cache
def _spare(percent: int) -> int:
    """Spare parts per hundred differing shingles, so that a cut seldom leaves more parts empty.

    The smallest sets of a band have the fewest shingles for their parts.
    """
    most = (100 - percent) * 100 / percent**2
    for spare in range(2, 100, 2):
        parts = 1 + spare / 100
        if parts * np.exp(-1 / (most * parts)) <= 0.7 * spare / 100:
            return spare
    raise ValueError(f"sets that share only {percent} % have no common signature")


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of `size` words in a row of each text, and the first place of each text's hashes.

    A text with fewer words than a shingle has one shingle of all its words, and none without words.
    """
    words = split_words(texts)
    hashes, rows = ngrams(words, size)
    counts = words.per_row()
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.cumsum(counts) - counts
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = k < counts[short]
        whole[more] = mix(whole[more] + words.hashes[first[short][more] + k]) * _STEP
    hashes = np.concatenate([hashes, whole + np.uint64(1)])
    rows = np.concatenate([rows, short])
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def set_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit number per set, equal for equal sets; 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    return mix(total[starts[1:]] - total[starts[:-1]]).view(np.int64)


def size_bands(sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The band of each set size, -1 for empty sets."""
    return np.searchsorted(_bands(percent), sizes, side="right") - 1


def signatures(
    hashes: np.ndarray, starts: np.ndarray, percent: int = PERCENT
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signature, row and band for every non-empty part of every set, in its own band and the one below."""
    sizes = np.diff(starts)
    bands = _bands(percent)
    own = size_bands(sizes, percent)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for lower in (0, 1):
        band = own - lower
        apart = (bands[np.maximum(band, 0) + 1] - 1) * (100 - percent) // percent
        left = np.flatnonzero((band >= 0) & (apart > 0))
        cut = 0
        while len(left):
            spare = 2 + apart[left] * _spare(percent) // 100
            parts = apart[left] + 1 + spare
            length = sizes[left]
            ahead = np.cumsum(length) - length
            taken = hashes[np.arange(length.sum()) + np.repeat(starts[left] - ahead, length)]
            base = np.cumsum(parts) - parts
            draw = mix(taken * _STEP + np.uint64(cut))
            part = ((draw >> np.uint64(32)).astype(np.int64) * np.repeat(parts, length)) >> 32
            slot = part + np.repeat(base, length)
            content = np.zeros(int(parts.sum()), np.uint64)
            np.add.at(content, slot, draw | np.uint64(1))
            full = np.flatnonzero(np.bincount(slot, minlength=len(content)))
            owner = np.repeat(np.arange(len(left)), parts)[full]
            label = (full - base[owner]).astype(np.uint64) + (band[left][owner].astype(np.uint64) << np.uint64(40)) + np.uint64(cut << 56)
            found.append((mix(content[full] + mix(label)), left[owner], band[left][owner]))
            empty = parts - np.bincount(owner, minlength=len(left))
            left = left[empty > spare]
            cut += 1
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    signature, rows, band = (np.concatenate(c) for c in zip(*found))
    return signature, rows, band
