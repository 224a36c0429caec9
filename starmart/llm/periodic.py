"""Periodic runs: stretches of a text that repeat the same few words over and over.

Every word carries match lengths on diagonals: how many words in a row, up to this one, equal the word a
fixed lag earlier.  An earlier occurrence opens a lag's diagonal, the match grows while the words agree,
and a diagonal that ends long enough is a run.  Opening one for every earlier occurrence of a frequent
word would take time that grows with the square of a text.  A run repeats its period at least
`LEAST_REPEATS` times, so it holds a window of words, no shorter than the period and starting at a multiple
of half its own length, whose last occurrence lies exactly one period back.  Only such windows open a
diagonal, and a diagonal that is followed already isn't opened again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.batches import add_columns
from starmart.llm.words import Words, mix, split_words

SHORTEST_RUN = 6
LEAST_REPEATS = 4
_SHORTEST_WINDOW = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _openings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where diagonals open, in order of the words, and their lags.

    Windows double in length; one can only occur again if both of its halves do.
    """
    size, places = 1, np.arange(len(words.hashes))
    grams = mix(words.hashes + mix(words.rows.astype(np.uint64)))
    found = [(places[:0], places[:0])]
    while len(places):
        second = np.minimum(np.searchsorted(places, places + size), len(places) - 1)
        whole = (places[second] == places + size) & (words.rows[places] == words.rows[places[second]])
        grams = mix(grams[whole] * _STEP + grams[second[whole]])
        places, size = places[whole], 2 * size
        if size < _SHORTEST_WINDOW:
            continue
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        before, after = order[:-1][same], order[1:][same]
        lags = places[after] - places[before]
        near = (lags <= size) & ((lags > size // 2) | (size == _SHORTEST_WINDOW)) & (places[after] % (size // 2) == 0)
        found.append((places[after][near], lags[near]))
        repeated = np.zeros(len(places), bool)
        repeated[before] = repeated[after] = True
        grams, places = grams[repeated], places[repeated]
    at, lags = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(at, kind="stable")
    return at[order], lags[order]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words of two stretches are equal."""
    done, step = 0, 64
    while done < len(left):
        differs = left[done : done + step] != right[done : done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, min(4 * step, 1 << 16)
    return len(left)


def runs_of(words: Words) -> Iterator[tuple[int, int, int, int]]:
    """Row of the text, first word, length and period of every run; words are numbered over the batch."""
    bounds = np.concatenate([[0], np.cumsum(words.per_row())])
    h = words.hashes
    followed: dict[int, int] = {}
    for at, lag in zip(*(a.tolist() for a in _openings(words))):
        if at < followed.get(lag, 0):
            continue
        row = int(words.rows[at])
        low, high = int(bounds[row]), int(bounds[row + 1])
        end = at + _agreeing(h[at:high], h[at - lag : high - lag])
        start = at - lag - _agreeing(h[low + lag : at][::-1], h[low : at - lag][::-1])
        followed[lag] = end
        if end - start >= max(SHORTEST_RUN, LEAST_REPEATS * lag):
            yield row, start, end - start, lag


def _join_words(piece: bytes) -> bytes:
    piece = piece.translate(_TO_SPACE)
    while b"  " in piece:
        piece = piece.replace(b"  ", b" ")
    return piece


def _runs_and_rest(texts: pa.Array) -> list:
    words = split_words(texts, fold=False)
    bounds = np.concatenate([[0], np.cumsum(words.per_row())]).tolist()
    runs: list[list] = [[] for _ in range(len(texts))]
    for row, start, length, period in runs_of(words):
        runs[row].append((start - bounds[row], period, length))
    rest = []
    for row, found in enumerate(runs):
        found.sort()
        pieces, done = [], bounds[row]
        # From the first kept word on: the words up to each run's second period, then on behind the run.
        for a, b in [*sorted((s + p + bounds[row], s + n + bounds[row]) for s, p, n in found), (bounds[row + 1],) * 2]:
            if a > done:
                pieces.append(_join_words(words.data[words.starts[done] : words.ends[a - 1]].tobytes()))
            done = max(done, b)
        rest.append(b" ".join(pieces))
    listed = [[{"start": s, "length": n, "period": p} for s, p, n in found] for found in runs]
    return [listed, pc.cast(pa.array(rest, pa.binary()), pa.string())]


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the periodic runs of each text, and the text with each run cut to its first period.

    A run is a stretch of at least six words, and of at least four times its smallest period, that no
    neighbouring word prolongs.  `runs` lists them by first word, then period; words are numbered from 0,
    are separated by ASCII white space and compared exactly.  `collapsed` holds the words that no run
    repeats, joined by one space.  A null, empty or blank text has no runs and collapses to an empty one.
    A column of either name is replaced; repeated rows stay, and each is treated alone.
    """
    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_columns(docs, [text], schema, lambda: _runs_and_rest)
