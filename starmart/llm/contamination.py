"""Find benchmark passages in training documents with suffix arrays.

Each task sorts the word suffixes of its share of the documents, looks up every window of every
benchmark item by binary search, and extends what it finds to the longest verbatim match.  A window
is `WINDOW` consecutive item words; an item with fewer words, but not none, is one window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns
from starmart.llm.words import PUNCTUATION, split_words

WINDOW = 10
#: Item text held at once by a task; more items are searched for in further passes.
BLOCK_BYTES = 32 << 20

MATCH_COLUMNS = (
    "n_words long, n_hit long, item_ids array<string>, matches array<struct<start: int, words: int>>"
)


def _text_ids(rows: np.ndarray, ids: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of all texts with a 0 after each text and at the end, and where each word went."""
    where = np.arange(len(ids)) + rows
    out = np.zeros(len(ids) + n_rows + WINDOW, np.int64)
    out[where] = ids
    return out, where


def _compare(left: np.ndarray, at: np.ndarray, right: np.ndarray, to: np.ndarray, most: np.ndarray) -> tuple:
    """Length of the common prefix (`most` words at most) of suffix pairs, and the sign of their order."""
    same, sign = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    live = np.flatnonzero(most > 0)
    while len(live):
        a, b = left[at[live] + same[live]], right[to[live] + same[live]]
        sign[live] = np.where(a == b, np.where(a == 0, -1, 0), np.sign(a - b))
        live = live[sign[live] == 0]
        same[live] += 1
        live = live[same[live] < most[live]]
    return same, sign


def _bound(order: np.ndarray, text: np.ndarray, queries: np.ndarray, at: np.ndarray, most: np.ndarray, after: bool):
    """Binary search: the first place in `order` whose suffix is not below (or is above) each query."""
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        _, sign = _compare(text, order[middle], queries, at[open_], most[open_])
        up = (sign <= 0) if after else (sign < 0)
        low[open_[up]] = middle[up] + 1
        high[open_[~up]] = middle[~up]
    return low


def _sorted_suffixes(text: np.ndarray, where: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places `where` of all words in the order of what follows them; `left` words remain in each one's item.

    Suffixes are ranked by their first word, then by two, four and so on, from the ranks before.
    """
    rank, end, known = text, where + left, 1
    while known < left.max(initial=0):
        first, second = rank[where], rank[np.minimum(where + known, end)]
        order = np.lexsort([second, first])
        new = np.ones(len(order), np.int64)
        new[1:] = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
        rank = np.zeros_like(text)
        rank[where[order]] = np.cumsum(new)
        known = 2 * known if not new.all() else len(text)
    return where[np.argsort(rank[where], kind="stable")]


class Items:
    """Benchmark items as word ids, their sorted suffixes, and their distinct windows."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.names = np.array([i for i, _ in items], object)
        words = split_words(pa.array([t for _, t in items], pa.string()), PUNCTUATION)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        self.text, where = _text_ids(words.rows, ids + 1, len(items))
        length = words.per_row()
        first = np.cumsum(length) - length
        left = (length + first)[words.rows] - np.arange(len(ids))
        size = np.minimum(length, WINDOW)[words.rows]
        whole = left >= size
        starts, size, owner = where[whole], size[whole], words.rows[whole]
        padded = np.zeros((len(starts), WINDOW), np.int64)
        for k in range(WINDOW):
            padded[:, k] = np.where(k < size, self.text[starts + np.minimum(k, size - 1)], 0)
        _, chosen, group = np.unique(padded, axis=0, return_index=True, return_inverse=True)
        self.windows, self.sizes = starts[chosen], size[chosen]
        by_group = np.argsort(group.ravel(), kind="stable")
        self.owners = np.split(owner[by_group], np.cumsum(np.bincount(group.ravel()))[:-1]) if len(starts) else []
        self.order = _sorted_suffixes(self.text, where, left)

    def longest(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Words that the suffix at each place has in common with the item suffix most like it."""
        most = np.full(len(at), len(self.text))
        place = _bound(self.order, self.text, text, at, most, after=False)
        best = np.zeros(len(at), np.int64)
        for near in (place - 1, place):
            inside = np.flatnonzero((near >= 0) & (near < len(self.order)))
            same, _ = _compare(text, at[inside], self.text, self.order[near[inside]], most[inside])
            best[inside] = np.maximum(best[inside], same)
        return best

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """Per text: number of words, verbatim matches as (first word, words), and items found."""
        words = split_words(texts, PUNCTUATION)
        counts = words.per_row()
        matches: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        found: list[set[str]] = [set() for _ in range(len(texts))]
        if not len(self.windows) or not len(words.hashes):
            return counts, matches, found
        near = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[near] == words.hashes, near + 1, 0)
        text, where = _text_ids(words.rows, ids, len(texts))
        stop = np.where(text == 0, np.arange(len(text)), len(text))
        run = np.minimum.accumulate(stop[::-1])[::-1] - np.arange(len(text))
        suffixes = np.flatnonzero(run >= self.sizes.min())  # no other suffix can hold a whole window
        keys = [np.where(run[suffixes] > k, text[suffixes + np.minimum(k, run[suffixes])], 0) for k in range(WINDOW)]
        order = suffixes[np.lexsort(keys[::-1])]
        low = _bound(order, text, self.text, self.windows, self.sizes, after=False)
        high = _bound(order, text, self.text, self.windows, self.sizes, after=True)
        reach = np.zeros(len(text), np.int64)
        row_of = np.zeros(len(text), np.int64)
        row_of[where] = words.rows
        for window in np.flatnonzero(high > low):
            at = order[low[window] : high[window]]
            reach[at] = np.maximum(reach[at], self.sizes[window])
            names = self.names[self.owners[window]]
            for row in np.unique(row_of[at]):
                found[row].update(names)
        hits = np.flatnonzero(reach)
        long = hits[reach[hits] == WINDOW]
        reach[long] = self.longest(text, long)
        first = np.cumsum(counts) - counts
        end = np.maximum.accumulate(np.concatenate([[0], hits + reach[hits]]))[:-1]
        for at in hits[hits + reach[hits] > end]:
            row = row_of[at]
            matches[row].append((int(at - row - first[row]), int(reach[at])))
        return counts, matches, found


def covered(matches: list[tuple[int, int]]) -> int:
    """Words inside any match."""
    total = done = 0
    for start, words in sorted(matches):
        total += max(0, start + words - max(done, start))
        done = max(done, start + words)
    return total


def _search(items: list[tuple[str, str | None]], again: bool) -> Callable[[], Callable]:
    def task():
        index = Items(items)

        def compute(texts, *before):
            counts, matches, found = index.find(texts)
            if again:
                for row, (old_ids, old) in enumerate(zip(*(b.to_pylist() for b in before))):
                    found[row].update(old_ids)
                    matches[row] = sorted({*matches[row], *((m["start"], m["words"]) for m in old)})
            return [
                counts,
                [covered(m) for m in matches],
                [sorted(f) for f in found],
                [[{"start": s, "words": w} for s, w in m] for m in matches],
            ]

        return compute

    return task


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `MATCH_COLUMNS`: words, words inside benchmark windows, items found, longest matches.

    `items` has `item_id` and `text`.  Item ids are returned as text, sorted, each once; an item
    without an id goes by the empty text.  Null, empty and wordless texts match nothing, and an empty
    item table leaves all documents clean.  Any number of items works: each pass over the documents
    looks for a block of them whose size is bounded.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        rows = [tuple(r) for r in block.collect()]
        docs = add_columns(docs, [text, *(["item_ids", "matches"] if k else [])], MATCH_COLUMNS, _search(rows, k > 0))
    return docs


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    names = docs.columns
    return find_contamination(docs, items).where("n_hit = 0").select(*names)
